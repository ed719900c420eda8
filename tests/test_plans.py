"""Plan shapes: filters reach the scan, columns are pruned, no Python runs per row."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

from tallyhouse.plans import reports
from tests.compare import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_report_scans_read_only_needed_columns(spark):
    plan = plan_of(reports.daily_revenue(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<purchase_id:bigint,sold_at:timestamp_ntz,amount:decimal(18,2)," \
           "extracted_at:timestamp_ntz>" in scan


def test_reports_run_without_python_evaluation(spark):
    folder = data_dir("sf0.001")
    for job in (reports.top3_sellers, reports.price_at_sale_time, reports.corrected_purchases,
                reports.forbidden_pattern_positions, reports.monthly_revenue_by_seller):
        plan = plan_of(job(spark, folder))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_dimensions_are_broadcast_and_aggregation_is_partial(spark):
    plan = plan_of(reports.top3_sellers(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "partial_sum" in plan
    assert "TakeOrderedAndProject" in plan


def test_larger_purchases_are_grouped_in_more_tasks(spark, monkeypatch):
    rows = spark.range(100).withColumnRenamed("id", "purchase_id")
    monkeypatch.setattr(reports, "ROWS_PER_TASK", 5)
    dealt = reports.dealt_by_purchase(rows)
    assert dealt.rdd.getNumPartitions() == 20 and dealt.count() == 100
