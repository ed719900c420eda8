"""Scans of the source tables: one Parquet dataset per table, read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import apply_job_conf, run_folder
from tallyhouse.sources.schemas import PURCHASES, SOURCES


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def source_scan(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one source table with its declared schema.

    Columns are cast to the declared types so a source written with a wider or
    narrower type still yields the warehouse's types; Catalyst prunes unused
    columns and pushes filters into the Parquet scan.
    """
    schema = SOURCES[table]
    df = spark.read.parquet(source_path(source_dir, table))
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"source table {table} lacks columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def by_delivery(purchases: DataFrame) -> DataFrame:
    """The same purchases, stored once more with a folder for each delivery.

    A filter on ``extracted_at`` then reads the files of its delivery only. In the source it reads every row, because
    Parquet scans skip nothing by times without a zone. Jobs that take many deliveries one by one start here.
    """
    spark = purchases.sparkSession
    path = run_folder(spark, "deliveries")
    purchases.write.partitionBy("extracted_at").parquet(path)
    return spark.read.schema(PURCHASES).parquet(path).select(*PURCHASES.names)


class Sources:
    """Lazy access to the six source tables in one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        apply_job_conf(spark)

    def __getattr__(self, table: str) -> DataFrame:
        if table in SOURCES:
            return source_scan(self.spark, self.source_dir, table)
        raise AttributeError(table)
