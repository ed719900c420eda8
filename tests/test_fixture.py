"""Known answers on the hand-sized warehouse."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.history import snapshot_check
from tallyhouse.operators.quality import source_freshness
from tallyhouse.plans import checks, jobs
from tallyhouse.plans.models import Warehouse
from tests.fixture import write_fixture


@pytest.fixture(scope="module")
def fixture_dir(spark):
    return write_fixture(spark, tempfile.mkdtemp(prefix="fixture-"))


@pytest.fixture(scope="module")
def no_discount_dir(spark):
    return write_fixture(spark, tempfile.mkdtemp(prefix="fixture-nd-"), with_discounts=False)


def test_staged_names_are_trimmed_of_spaces_only(spark, fixture_dir):
    rows = dict(jobs.stage_shoppers(spark, fixture_dir).collect())
    assert rows == {1: "Ana", 2: "Bruno", 3: None}
    names = {r.product_id: r.product_name for r in jobs.stage_products(spark, fixture_dir).collect()}
    assert names[3] == "Pen v2.0"


def test_low_price_check_with_and_without_discounts(spark, fixture_dir):
    suite = checks.CheckSuite(spark, fixture_dir, as_of=dt.datetime(2022, 3, 1))
    with_d = sorted(r.product_id for r in suite.low_price_products().collect())
    assert with_d == [2, 3]
    master = suite.wh.product_master(suite.as_of, with_discounts=False)
    from tallyhouse.operators.quality import check_minimum_price
    assert [r.product_id for r in check_minimum_price(master, "100.00", suite.as_of).collect()] == [3]


def test_forbidden_patterns_and_orphans(spark, fixture_dir):
    suite = checks.CheckSuite(spark, fixture_dir)
    assert [r.product_id for r in suite.forbidden_discount_notes().collect()] == [2]
    orphans = [(r.purchase_id, r.column, r.value) for r in suite.orphan_purchases().collect()]
    assert orphans == [(6, "shopper_id", 99)]


def test_history_before_and_after_discounts(spark, fixture_dir):
    wh = Warehouse(spark, fixture_dir)
    empty = spark.createDataFrame([], "product_id bigint, product_name string, "
                                  "unit_price decimal(25,6), valid_from timestamp_ntz, "
                                  "valid_to timestamp_ntz")
    cols = ["product_id", "product_name", "unit_price"]
    t1, t2 = dt.datetime(2022, 3, 1), dt.datetime(2022, 3, 2)
    h1 = snapshot_check(wh.product_master(t1, with_discounts=False), empty, "product_id",
                        ["unit_price"], cols, t1).cache()
    assert h1.where(F.col("valid_to").isNull()).count() == 4
    h2 = snapshot_check(wh.product_master(t2), h1, "product_id", ["unit_price"], cols, t2)
    assert h2.where(F.col("valid_to").isNotNull()).count() == 3
    assert h2.where(F.col("valid_to").isNull()).count() == 4


@pytest.mark.parametrize("as_of, this_year_only, status", [
    (dt.datetime(2022, 2, 16, 3, 0, 0), True, "pass"),
    (dt.datetime(2022, 2, 16, 3, 0, 1), True, "warn"),
    (dt.datetime(2023, 1, 1, 2, 59, 59), True, "warn"),
    (dt.datetime(2023, 1, 1, 3, 0, 0), True, "error"),
    (dt.datetime(2023, 2, 15, 3, 0, 1), False, "error"),
])
def test_freshness_grades(spark, fixture_dir, as_of, this_year_only, status):
    purchases = Warehouse(spark, fixture_dir).src.purchases
    row = source_freshness(purchases, "sold_at", as_of, this_year_only=this_year_only).first()
    assert row.status == status
    if status != "error" or not this_year_only:
        assert row.newest == dt.datetime(2022, 2, 15, 3, 0)


def test_price_history_versions(spark, fixture_dir):
    from tallyhouse.plans import history
    h = sorted((r.product_id, r.list_price, r.valid_from, r.valid_to)
               for r in history.product_price_history(spark, fixture_dir).collect())
    d = dt.datetime
    assert h == [
        (1, Decimal("200.00"), d(2022, 1, 1), None),
        (1, Decimal("210.00"), d(2021, 12, 1), d(2022, 1, 1)),
        (2, Decimal("180.00"), d(2021, 12, 1), None),
        (3, Decimal("100.00"), d(2021, 12, 1), None),
        (4, Decimal("500.00"), d(2022, 1, 1), None),
    ]
    deletes = sorted((r.product_id, r.valid_from, r.valid_to)
                     for r in history.product_history_with_deletes(spark, fixture_dir).collect())
    assert (3, d(2021, 12, 1), d(2022, 1, 1)) in deletes    # missing from the second copy
    assert (3, d(2022, 2, 1), None) in deletes               # back, a new version
    updates = sorted((r.product_id, r.valid_from, r.valid_to) for r in
                     history.product_history_by_update_time(spark, fixture_dir).collect())
    assert (2, d(2021, 11, 1), d(2021, 12, 20)) in updates
    assert (2, d(2021, 12, 20), None) in updates
    assert (3, d(2021, 12, 1), d(2022, 1, 15)) in updates    # NULL updated_at opened it
    assert (3, d(2022, 1, 15), None) in updates              # a later one still follows
