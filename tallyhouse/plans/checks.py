"""The warehouse's data checks as jobs, their summary and the stored failures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators.quality import (Check, check_foreign_keys, check_forbidden_patterns,
                                          check_minimum_price, check_not_null, check_summary,
                                          check_unique, source_freshness)
from tallyhouse.plans.models import Warehouse
from tallyhouse.session import run_folder
from tallyhouse.sources.literal import literal_rows
from tallyhouse.sources.store import TableStore

DEFAULT_PRICE_LIMIT = "100.00"


class CheckSuite:
    """Every data check of the warehouse over one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None,
                 limit: str = DEFAULT_PRICE_LIMIT):
        self.spark = spark
        self.wh = Warehouse(spark, source_dir)
        self.limit = limit
        self._as_of = as_of

    @property
    def as_of(self) -> dt.datetime:
        if self._as_of is None:
            self._as_of = self.wh.as_of()
        return self._as_of

    def unique_purchase_ids(self) -> DataFrame:
        return check_unique(self.wh.current(), "purchase_id")

    def not_null_purchase_ids(self) -> DataFrame:
        return check_not_null(self.wh.current(), "purchase_id")

    def unique_shopper_ids(self) -> DataFrame:
        return check_unique(self.wh.shoppers(), "shopper_id")

    def not_null_shopper_ids(self) -> DataFrame:
        return check_not_null(self.wh.shoppers(), "shopper_id")

    def unique_discount_products(self) -> DataFrame:
        return check_unique(self.wh.src.discount_rates, "product_id")

    def forbidden_discount_product_ids(self) -> DataFrame:
        return check_forbidden_patterns(self.wh.src.discount_rates, "product_id", ["product_id"])

    def forbidden_discount_notes(self) -> DataFrame:
        return check_forbidden_patterns(self.wh.src.discount_rates, "note",
                                        ["product_id", "note"])

    def low_price_products(self) -> DataFrame:
        return check_minimum_price(self.wh.product_master(self.as_of), self.limit, self.as_of)

    def orphan_purchases(self) -> DataFrame:
        src = self.wh.src
        return check_foreign_keys(
            self.wh.current(), "purchase_id",
            [("shopper_id", src.shoppers, "shopper_id"),
             ("seller_id", src.sellers, "seller_id"),
             ("product_id", src.products, "product_id")])

    def purchases_freshness(self) -> DataFrame:
        return source_freshness(self.wh.src.purchases, "sold_at", self.as_of)

    def checks(self) -> list[Check]:
        return [
            Check("check_unique_purchase_ids", self.unique_purchase_ids()),
            Check("check_not_null_purchase_ids", self.not_null_purchase_ids()),
            Check("check_unique_shopper_ids", self.unique_shopper_ids()),
            Check("check_not_null_shopper_ids", self.not_null_shopper_ids()),
            Check("check_unique_discount_products", self.unique_discount_products()),
            Check("check_forbidden_patterns_discount_product_ids",
                  self.forbidden_discount_product_ids()),
            Check("check_forbidden_patterns_discount_notes", self.forbidden_discount_notes()),
            Check("check_low_price_products", self.low_price_products(), severity="warn"),
            Check("orphan_purchases", self.orphan_purchases()),
            Check("purchases_freshness", self.purchases_freshness(), graded=True),
        ]


def check_unique_purchase_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """purchase_id values occurring more than once in the purchase fact."""
    return CheckSuite(spark, source_dir).unique_purchase_ids()


def check_not_null_purchase_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase fact rows without a purchase_id."""
    return CheckSuite(spark, source_dir).not_null_purchase_ids()


def check_unique_shopper_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """shopper_id values occurring more than once in the staged shoppers."""
    return CheckSuite(spark, source_dir).unique_shopper_ids()


def check_not_null_shopper_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged shoppers without a shopper_id."""
    return CheckSuite(spark, source_dir).not_null_shopper_ids()


def check_unique_discount_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """product_id values listed more than once in the discount lookup."""
    return CheckSuite(spark, source_dir).unique_discount_products()


def check_forbidden_patterns_discount_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discount rows whose note holds a forbidden character or SQL keyword."""
    return CheckSuite(spark, source_dir).forbidden_discount_notes()


def check_forbidden_patterns_discount_product_ids(spark: SparkSession,
                                                  source_dir: str) -> DataFrame:
    """Discount rows whose product_id, as decimal text, holds a forbidden pattern."""
    return CheckSuite(spark, source_dir).forbidden_discount_product_ids()


def check_low_price_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product master rows priced at or below the minimum price after discounts (a warning)."""
    return CheckSuite(spark, source_dir).low_price_products()


def orphan_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current purchases whose shopper, seller or product key has no dimension row."""
    return CheckSuite(spark, source_dir).orphan_purchases()


def purchases_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age of the newest sale this year, graded pass, warn or error."""
    return CheckSuite(spark, source_dir).purchases_freshness()


def data_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every check with its violation count and status; warnings never fail the run."""
    return check_summary(spark, CheckSuite(spark, source_dir).checks())


STORED_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("rows_stored", T.LongType()),
])


def store_failures(spark: SparkSession, store: TableStore, checks: list[Check]) -> DataFrame:
    """Write each check's violating rows to a table named after it, replacing earlier copies.

    A check with no violations gets an empty table, so no stale failures survive.
    Returns one row per check that stored rows, with the count written.
    """
    stored = []
    # All failure tables of one evaluation switch together, in one commit.
    with store.transaction():
        for c in checks:
            m = store.write_whole(f"checks/{c.name}", failing_rows(c), run_key="checks")
            if m.rows > 0:
                stored.append((c.name, m.rows))
    return literal_rows(spark, stored, STORED_SCHEMA)


def failing_rows(c: Check) -> DataFrame:
    if c.graded:
        return c.violations.where(F.col("status") != "pass")
    return c.violations


def store_check_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the violating rows of every failing or warning check in its own table."""
    store = TableStore(spark, run_folder(spark, "check-failures"), fresh=True)
    return store_failures(spark, store, CheckSuite(spark, source_dir).checks())
