"""Stored layers: table properties survive a reload, failures stop only dependants, history intervals."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.plans import history
from tests.compare import data_dir


@pytest.mark.parametrize("job", [history.product_price_history, history.product_history_with_deletes,
                                 history.product_history_by_update_time])
def test_history_intervals_never_overlap(spark, job):
    h = job(spark, data_dir("sf0.01"))
    assert h.where(F.col("valid_to").isNull()).groupBy("product_id").count() \
        .where("count > 1").count() == 0
    w = Window.partitionBy("product_id").orderBy("valid_from")
    nxt = h.withColumn("_next", F.lead("valid_from").over(w))
    bad = nxt.where(F.col("_next").isNotNull() & (F.col("valid_to").isNull()
                                                   | (F.col("valid_to") > F.col("_next"))))
    assert bad.count() == 0
    assert h.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))) \
        .count() == 0


def test_stored_failures_hold_each_checks_rows(spark):
    from tallyhouse.plans.checks import CheckSuite, store_failures
    from tallyhouse.operators.quality import check_summary
    from tallyhouse.sources.store import TableStore
    folder = data_dir("odd")
    suite = CheckSuite(spark, folder)
    store = TableStore(spark, tempfile.mkdtemp(prefix="failures-"), fresh=True)
    stored = dict(store_failures(spark, store, suite.checks()).collect())
    summary = {r.check_name: r for r in check_summary(spark, suite.checks()).collect()}
    assert stored == {name: r.violations for name, r in summary.items() if r.violations > 0}
    orphans = suite.orphan_purchases()
    kept = store.read("checks/orphan_purchases", orphans.schema)
    assert sorted(kept.collect()) == sorted(orphans.collect())
    # A second evaluation replaces the first copies rather than adding to them.
    store_failures(spark, store, suite.checks())
    assert store.read("checks/orphan_purchases", orphans.schema).count() == orphans.count()
