"""Parallel reads from an operational database over JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, split_on: str,
               properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest split key, computed by the database (one small query)."""
    query = f"(SELECT MIN({split_on}) AS lo, MAX({split_on}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row[0] or 0), int(row[1] or 0)


def jdbc_scan(spark: SparkSession, url: str, table: str, columns: Sequence[str], split_on: str,
              num_partitions: int, properties: dict[str, str] | None = None,
              lower: int | None = None, upper: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read chosen columns of a table in ``num_partitions`` parallel key ranges.

    Spark reflects the table's schema from the database metadata; only the
    chosen columns are fetched (the projection is pushed into each range
    query), and filters applied later are pushed down when the dialect allows.
    Credentials come in ``properties`` from the caller.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if lower is None or upper is None:
        lo, hi = key_bounds(spark, url, table, split_on, props)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    df = spark.read.jdbc(url, table, column=split_on, lowerBound=lower, upperBound=upper + 1,
                         numPartitions=num_partitions, properties=props)
    return df.select(*columns)
