"""Product price history over the catalogue extracts, one snapshot run per extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.text import trim_text
from tallyhouse.functions.time import ntz_literal
from tallyhouse.operators.history import snapshot_check, snapshot_timestamp
from tallyhouse.session import run_folder
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Sources

PRICE_HISTORY = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("list_price", T.DecimalType(18, 2)),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
])

UPDATE_HISTORY = T.StructType(PRICE_HISTORY.fields[:3] + [
    T.StructField("updated_at", T.TimestampNTZType())] + PRICE_HISTORY.fields[3:])

COLUMNS = ["product_id", "product_name", "list_price"]


def extract_times(extracts: DataFrame) -> list:
    """Extraction times of the catalogue copies, ascending (one value per copy)."""
    return [r[0] for r in extracts.select("extracted_at").distinct().orderBy("extracted_at")
            .collect()]


def extract_rows(extracts: DataFrame, ts) -> DataFrame:
    """One catalogue copy with trimmed names."""
    return (extracts.where(F.col("extracted_at") == ntz_literal(ts))
            .withColumn("product_name", trim_text("product_name")))


class PriceHistory:
    """A history table kept between runs; each run takes one catalogue copy.

    ``strategy`` is 'check' (a list_price change makes a version) or
    'timestamp' (a later updated_at makes a version). A run already committed
    is skipped, and a copy older than the last committed run is rejected.
    """

    def __init__(self, spark: SparkSession, source_dir: str, strategy: str = "check",
                 invalidate_hard_deletes: bool = False, root: str | None = None,
                 name: str = "snapshots/product_price_history"):
        self.spark = spark
        self.src = Sources(spark, source_dir)
        self.store = TableStore(spark, root or run_folder(spark, "history"), fresh=root is None)
        self.strategy = strategy
        self.hard_deletes = invalidate_hard_deletes
        self.name = name
        self.schema = UPDATE_HISTORY if strategy == "timestamp" else PRICE_HISTORY

    def history(self) -> DataFrame:
        return self.store.read(self.name, self.schema)

    def run_once(self, ts) -> None:
        done = self.store.manifest(self.name).run_key
        key = ts.isoformat(sep=" ")
        if done is not None and key <= done:
            if key == done:
                return
            raise ValueError(f"catalogue copy {key} is older than the last run {done}")
        current = extract_rows(self.src.product_extracts, ts)
        history = self.history()
        if self.strategy == "timestamp":
            new = snapshot_timestamp(current, history, "product_id", "updated_at",
                                     COLUMNS + ["updated_at"], ts)
        else:
            new = snapshot_check(current, history, "product_id", ["list_price"], COLUMNS, ts,
                                 self.hard_deletes)
        self.store.write_whole(self.name, new.select(*self.schema.names), run_key=key)

    def run(self) -> DataFrame:
        for ts in extract_times(self.src.product_extracts):
            self.run_once(ts)
        return self.history()


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 price history: a new version whenever list_price changes."""
    return PriceHistory(spark, source_dir).run()


def product_history_by_update_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history where a later updated_at, not a column comparison, makes a version."""
    return PriceHistory(spark, source_dir, strategy="timestamp").run().select(
        "product_id", "product_name", "list_price", "valid_from", "valid_to", "updated_at")


def product_history_with_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price history that also closes versions of products missing from a copy."""
    return PriceHistory(spark, source_dir, invalidate_hard_deletes=True).run()
