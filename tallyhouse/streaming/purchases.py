"""Streaming versions of the purchase loads.

Each function takes a streaming DataFrame of purchases rows (any source:
files landing in a folder, a message bus) and a shared folder for its tables
and checkpoint. Queries run with ``availableNow`` so a call processes
everything that has arrived and stops; calling again resumes from the
checkpoint. Sinks are written from ``foreachBatch`` into a ``TableStore``;
each micro-batch commits under its epoch id, and an epoch already committed is
skipped when a restart replays it, so no batch is lost or applied twice.

Micro-batch boundaries follow the source; reading one delivery per trigger
(``maxFilesPerTrigger`` files for each delivery) makes each delivery one
micro-batch, which the watermark semantics below rely on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.time import seconds_between
from tallyhouse.functions.time import ntz_literal
from tallyhouse.plans.replay import keyed_replace, standing_rows
from tallyhouse.sources.schemas import PURCHASE_COLUMNS, PURCHASES, STAGED_PURCHASES
from tallyhouse.sources.store import TableStore


def read_purchases_stream(spark: SparkSession, landing_dir: str,
                          files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files landing in ``landing_dir``, oldest first."""
    return (spark.readStream.schema(PURCHASES)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false")
            .parquet(landing_dir))


def epoch_key(epoch_id: int) -> str:
    return f"epoch={epoch_id:09d}"


def _once_per_epoch(store: TableStore, name: str, apply: Callable[[DataFrame, str], None]):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        key = epoch_key(epoch_id)
        done = store.manifest(name).run_key
        if done is not None and done >= key:
            return
        apply(batch, key)
    return handle


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Within this, new queries keep their state in RocksDB on local disk, not in executors' memory."""
    conf = {"spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- keyed upsert -------------------------------------------------------------

UPSERTED = "stream/purchases_latest"


def one_row_per_key(rows: DataFrame) -> DataFrame:
    """One row per purchase_id, from its latest extraction: among differing rows of that one
    the largest amount wins, then quantity, then sale time (NULLs losing each), then the smallest shopper, seller and product keys.

    An aggregate with ``max_by`` over an ordering struct, so a hot key costs one
    partial row per task; negated keys make "smallest first, NULL last" a maximum.
    """
    values = F.struct(*[F.col(c) for c in PURCHASE_COLUMNS if c != "purchase_id"])
    order = F.struct(F.col("extracted_at"), F.col("amount"), F.col("quantity"), F.col("sold_at"),
                     -F.col("shopper_id"), -F.col("seller_id"), -F.col("product_id"))
    picked = rows.groupBy("purchase_id").agg(F.max_by(values, order).alias("_row"))
    return picked.select("purchase_id", "_row.*").select(*PURCHASE_COLUMNS)


def stream_purchase_upsert(stream: DataFrame, root: str) -> DataFrame:
    """Keep the row of each purchase_id's latest extraction in a keyed table.

    Within a micro-batch the latest extraction per key wins (exact repeats
    count once; among differing rows of one delivery a fixed order picks one);
    the table then takes the new rows by keyed replace, without rewriting
    stored ones. Late rows update their key.
    """
    spark = stream.sparkSession
    store = TableStore(spark, root)

    def apply(batch: DataFrame, key: str) -> None:
        rows = one_row_per_key(batch.where(F.col("extracted_at").isNotNull()))
        keyed_replace(store, UPSERTED, STAGED_PURCHASES, rows, key)

    _run(stream.writeStream.foreachBatch(_once_per_epoch(store, UPSERTED, apply)),
         f"{root}/_checkpoints/upsert")
    return standing_rows(store, UPSERTED, STAGED_PURCHASES)


# ---- windowed revenue with a watermark -------------------------------------

DAILY = "stream/daily_seller_revenue"
DAILY_SCHEMA = T.StructType([
    T.StructField("sale_date", T.DateType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("revenue", T.DecimalType(28, 2)),
    T.StructField("purchases", T.LongType()),
])


def stream_daily_seller_revenue(stream: DataFrame, root: str, delay_days: int = 3) -> DataFrame:
    """Revenue per sale day and seller; rows of a day the watermark has closed are dropped.

    The watermark left by the micro-batches so far is the largest sale time
    they held minus ``delay_days``; a later row whose day [d, d+1) ended at or
    before it is dropped, as are rows without a sale time. The first
    micro-batch drops nothing. Spark's own watermark keeps late rows of days
    still in its state, so the rule is applied in ``foreachBatch``: the result
    table is the state, and the running maximum sale time is committed with it.
    """
    spark = stream.sparkSession
    store = TableStore(spark, root)

    def apply(batch: DataFrame, key: str) -> None:
        m = store.manifest(DAILY)
        seen = dt.datetime.fromisoformat(m.note) if m.note else None
        rows = batch.where(F.col("sold_at").isNotNull())
        if seen is not None:
            watermark = seen - dt.timedelta(days=delay_days)
            day_end = F.date_add(F.col("sold_at").cast("date"), 1).cast("timestamp_ntz")
            rows = rows.where(day_end > ntz_literal(watermark))
        partial = rows.groupBy(F.col("sold_at").cast("date").alias("sale_date"), "seller_id") \
            .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("purchases"))
        merged = (store.read(DAILY, DAILY_SCHEMA, m).unionByName(partial)
                  .groupBy("sale_date", "seller_id")
                  .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                       F.sum("purchases").cast("long").alias("purchases")))
        newest = batch.agg(F.max("sold_at")).first()[0]
        if seen is not None and (newest is None or newest < seen):
            newest = seen
        store.write_whole(DAILY, merged, run_key=key,
                          note=newest.isoformat(sep=" ") if newest else None, base=m)

    _run(stream.writeStream.foreachBatch(_once_per_epoch(store, DAILY, apply)),
         f"{root}/_checkpoints/daily")
    return store.read(DAILY, DAILY_SCHEMA)


def _anti_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose keys (NULL equal to NULL) are absent from ``right``."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_anti")


# ---- first-delivery dedup --------------------------------------------------------

DEDUP = "stream/purchases_distinct"
DEDUP_SCHEMA = T.StructType(STAGED_PURCHASES.fields + [T.StructField("first_seen", T.TimestampNTZType())])


def stream_dedup_purchases(stream: DataFrame, root: str) -> DataFrame:
    """Pass each distinct purchases row (seven columns, NULL equal) on once, at its first delivery.

    The seen rows are kept in the streaming state store; each micro-batch
    appends only rows never seen before, with the delivery time they came with.
    """
    spark = stream.sparkSession
    store = TableStore(spark, root)
    distinct = stream.dropDuplicates(PURCHASE_COLUMNS).select(
        *PURCHASE_COLUMNS, F.col("extracted_at").alias("first_seen"))

    def apply(batch: DataFrame, key: str) -> None:
        store.append(DEDUP, batch, run_key=key)

    with _state_on_disk(spark):
        _run(distinct.writeStream.outputMode("append")
             .foreachBatch(_once_per_epoch(store, DEDUP, apply)), f"{root}/_checkpoints/dedup")
    return store.read(DEDUP, DEDUP_SCHEMA)


# ---- freshness per delivery -------------------------------------------------------

FRESH = "stream/batch_newest"
FRESH_SCHEMA = T.StructType([
    T.StructField("extracted_at", T.TimestampNTZType()),
    T.StructField("batch_newest", T.TimestampNTZType()),
])


def stream_freshness_per_batch(stream: DataFrame, root: str) -> DataFrame:
    """Per delivery: the newest sale time seen so far and how far extraction lags it.

    Each micro-batch folds its per-delivery newest sale time into a small
    table keyed by delivery (a maximum, so a delivery split over micro-batches
    still gets one row); the running maximum over deliveries is taken on that
    table when it is read.
    """
    spark = stream.sparkSession
    store = TableStore(spark, root)

    def apply(batch: DataFrame, key: str) -> None:
        m = store.manifest(FRESH)
        partial = batch.groupBy("extracted_at").agg(F.max("sold_at").alias("batch_newest"))
        merged = (store.read(FRESH, FRESH_SCHEMA, m).unionByName(partial)
                  .groupBy("extracted_at").agg(F.max("batch_newest").alias("batch_newest")))
        store.write_whole(FRESH, merged, run_key=key, base=m)

    _run(stream.writeStream.foreachBatch(_once_per_epoch(store, FRESH, apply)),
         f"{root}/_checkpoints/fresh")
    table = store.read(FRESH, FRESH_SCHEMA)
    # One row per delivery, so the running maximum runs over a small table.
    so_far = Window.orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, 0)
    newest = F.max("batch_newest").over(so_far)
    return (table.select("extracted_at", newest.alias("newest"))
            .withColumn("lag_seconds", seconds_between(F.col("extracted_at"), F.col("newest"))))


# ---- orphan quarantine ------------------------------------------------------------

QUARANTINE = "stream/quarantine"
ACCEPTED = "stream/purchase_fact"
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])


def stream_orphan_quarantine(stream: DataFrame, shoppers: DataFrame, sellers: DataFrame,
                             products: DataFrame, root: str) -> DataFrame:
    """Route each streamed row to the fact or, if a key is missing or unknown, to quarantine.

    The reason is the first of shopper_id, seller_id, product_id that is NULL
    or absent from its dimension. Dimensions are joined as static tables
    (re-read per micro-batch); each row lands in exactly one of the two tables.
    """
    spark = stream.sparkSession
    store = TableStore(spark, root)
    flagged = stream
    for column, dim in (("shopper_id", shoppers), ("seller_id", sellers),
                        ("product_id", products)):
        known = dim.select(F.col(column).alias(f"_k_{column}")).distinct() \
            .withColumn(f"_ok_{column}", F.lit(True))
        flagged = flagged.join(known, F.col(column) == F.col(f"_k_{column}"), "left")
    reason = (F.when(~F.coalesce(F.col("_ok_shopper_id"), F.lit(False)), "shopper_id")
              .when(~F.coalesce(F.col("_ok_seller_id"), F.lit(False)), "seller_id")
              .when(~F.coalesce(F.col("_ok_product_id"), F.lit(False)), "product_id"))
    routed = flagged.select(*PURCHASES.names, reason.alias("reason"))

    def apply(batch: DataFrame, key: str) -> None:
        batch.persist()
        try:
            store.append(ACCEPTED, batch.where(F.col("reason").isNull()).drop("reason"),
                         run_key=key)
            store.append(QUARANTINE, batch.where(F.col("reason").isNotNull())
                         .select("purchase_id", "extracted_at", "reason"), run_key=key)
        finally:
            batch.unpersist()

    _run(routed.writeStream.foreachBatch(_once_per_epoch(store, QUARANTINE, apply)),
         f"{root}/_checkpoints/quarantine")
    return store.read(QUARANTINE, QUARANTINE_SCHEMA)


def accepted_rows(spark: SparkSession, root: str) -> DataFrame:
    return TableStore(spark, root).read(ACCEPTED, PURCHASES)
