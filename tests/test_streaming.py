"""Streaming loads over small landed deliveries (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import tempfile
import time
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.sources.schemas import PURCHASES
from tallyhouse.streaming import purchases as streams

D = dt.datetime


def land(spark, landing, rows):
    spark.createDataFrame(rows, PURCHASES).coalesce(1).write.mode("append").parquet(landing)
    time.sleep(0.05)


def row(pid, sold, seller, amount, extracted, shopper=1, product=1, qty=1):
    return (pid, sold, shopper, seller, product, qty, Decimal(amount), extracted)


def test_upsert_resumes_without_skipping_or_repeating(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = f"{root}/landing"
    e1, e2, e3 = D(2024, 1, 1, 6), D(2024, 2, 1, 6), D(2024, 3, 1, 6)
    land(spark, landing, [row(1, D(2023, 12, 5), 7, "10.00", e1), row(2, D(2023, 12, 9), 7, "5.00", e1)])
    land(spark, landing, [row(1, D(2023, 12, 5), 7, "12.00", e2)])
    out = streams.stream_purchase_upsert(streams.read_purchases_stream(spark, landing), root)
    assert sorted((r.purchase_id, r.amount) for r in out.collect()) == [(1, Decimal("12.00")),
                                                                      (2, Decimal("5.00"))]
    # A later delivery, then a restart from the same checkpoint.
    land(spark, landing, [row(2, D(2023, 11, 30), 7, "6.00", e3), row(3, None, None, "1.00", e3)])
    out = streams.stream_purchase_upsert(streams.read_purchases_stream(spark, landing), root)
    assert sorted((r.purchase_id, r.amount) for r in out.collect()) == [
        (1, Decimal("12.00")), (2, Decimal("6.00")), (3, Decimal("1.00"))]


def test_daily_revenue_drops_rows_of_closed_days(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = f"{root}/landing"
    e1, e2 = D(2024, 2, 1, 6), D(2024, 3, 1, 6)
    land(spark, landing, [row(1, D(2024, 1, 10), 1, "1.00", e1), row(2, D(2024, 1, 20), 1, "100.00", e1)])
    # Watermark after the first delivery: 2024-01-17 00:00.
    land(spark, landing, [row(3, D(2024, 1, 10, 5), 1, "5.00", e2),    # day closed: dropped
                          row(4, D(2024, 1, 16, 12), 1, "7.00", e2),   # ends at the mark: dropped
                          row(5, D(2024, 1, 17), 1, "11.00", e2),      # day still open: kept
                          row(6, None, 1, "13.00", e2)])               # no sale time: dropped
    out = streams.stream_daily_seller_revenue(streams.read_purchases_stream(spark, landing), root)
    got = sorted((r.sale_date, r.revenue, r.purchases) for r in out.collect())
    assert got == [(dt.date(2024, 1, 10), Decimal("1.00"), 1),
                   (dt.date(2024, 1, 17), Decimal("11.00"), 1),
                   (dt.date(2024, 1, 20), Decimal("100.00"), 1)]


def test_dedup_and_quarantine(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = f"{root}/landing"
    e1, e2 = D(2024, 2, 1, 6), D(2024, 3, 1, 6)
    land(spark, landing, [row(1, D(2024, 1, 10), 1, "1.00", e1), row(1, D(2024, 1, 10), 1, "1.00", e1),
                          row(2, D(2024, 1, 11), 9, "2.00", e1, shopper=None)])
    land(spark, landing, [row(1, D(2024, 1, 10), 1, "1.00", e2), row(3, D(2024, 1, 12), 9, "3.00", e2)])
    distinct = streams.stream_dedup_purchases(streams.read_purchases_stream(spark, landing), root)
    assert sorted((r.purchase_id, r.first_seen) for r in distinct.collect()) == [
        (1, e1), (2, e1), (3, e2)]
    dims = {"shoppers": spark.createDataFrame([(1,)], "shopper_id bigint"),
            "sellers": spark.createDataFrame([(1,)], "seller_id bigint"),
            "products": spark.createDataFrame([(1,)], "product_id bigint")}
    quarantined = streams.stream_orphan_quarantine(
        streams.read_purchases_stream(spark, landing), dims["shoppers"], dims["sellers"],
        dims["products"], root)
    assert sorted((r.purchase_id, r.reason) for r in quarantined.collect()) == [
        (2, "shopper_id"), (3, "seller_id")]
    assert streams.accepted_rows(spark, root).count() == 3


def test_seen_rows_are_kept_on_disk_whatever_the_session_says(spark):
    root, key = tempfile.mkdtemp(prefix="stream-"), "spark.sql.streaming.stateStore.providerClass"
    before, in_memory = spark.conf.get(key), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    land(spark, f"{root}/landing", [row(1, D(2024, 1, 10), 1, "1.00", D(2024, 2, 1, 6))] * 2)
    spark.conf.set(key, in_memory)
    try:
        assert streams.stream_dedup_purchases(streams.read_purchases_stream(spark, f"{root}/landing"), root).count() == 1
        assert spark.conf.get(key) == in_memory
    finally:
        spark.conf.set(key, before)
    assert "RocksDBStateStoreProvider" in spark.read.text(f"{root}/_checkpoints/dedup/offsets/0").agg(F.string_agg("value")).first()[0]


def test_one_row_per_key_takes_the_latest_extraction_in_one_shuffle(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = spark.createDataFrame(
        [(1, early, 1, 1, 1, 1, 9, early), (1, early, 1, 1, 1, 1, 5, late), (1, early, 1, 1, 1, 2, 5, late), (None, None, 1, 1, 1, 1, 3, late)],
        "purchase_id long, sold_at timestamp_ntz, shopper_id long, seller_id long, product_id long, quantity int, amount int, "
        "extracted_at timestamp_ntz")
    picked = streams.one_row_per_key(rows)
    assert sorted((r.purchase_id or 0, r.quantity, r.amount) for r in picked.collect()) == [(0, 1, 3), (1, 2, 5)]
    assert picked._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
