"""Jobs that build and store warehouse layers. Each takes (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators.quality import (Check, check_forbidden_patterns, check_summary,
                                          check_unique)
from tallyhouse.plans import models
from tallyhouse.plans.layers import LayeredWarehouse, case_sensitive, record_count_column
from tallyhouse.sources.catalog import truncate_reload, typed_table
from tallyhouse.sources.literal import literal_rows
from tallyhouse.sources.schemas import PRODUCTS


def stage_shoppers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and read the staging view of shoppers."""
    return LayeredWarehouse(spark, source_dir).staging("stg_shoppers")


def stage_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and read the staging view of sellers."""
    return LayeredWarehouse(spark, source_dir).staging("stg_sellers")


def stage_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and read the staging view of products."""
    return LayeredWarehouse(spark, source_dir).staging("stg_products")


def stage_purchases_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the staged purchases from the current source state, ignoring any mark."""
    return LayeredWarehouse(spark, source_dir).stage_purchases_full()


def seed_checks(seed: DataFrame) -> list[Check]:
    return [
        Check("check_unique_discount_products", check_unique(seed, "product_id")),
        Check("check_forbidden_patterns_discount_product_ids",
              check_forbidden_patterns(seed, "product_id", ["product_id"])),
        Check("check_forbidden_patterns_discount_notes",
              check_forbidden_patterns(seed, "note", ["product_id", "note"])),
    ]


def load_discount_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the discount lookup with declared types and record its checks."""
    wh = LayeredWarehouse(spark, source_dir)
    seed = wh.load_seed()
    wh.store.write_whole("checks/seed_checks", check_summary(spark, seed_checks(seed)),
                         run_key="seed")
    return seed


def product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product master after the discount seed is loaded: discounted prices."""
    wh = LayeredWarehouse(spark, source_dir)
    wh.load_seed()
    return wh.build_product_master()


def product_master_without_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product master in a warehouse without the discount seed: list prices."""
    return LayeredWarehouse(spark, source_dir).build_product_master()


def purchase_master_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The denormalised purchase fact rebuilt in one run from the current source state."""
    return LayeredWarehouse(spark, source_dir).build_purchase_master_full()


def _top3_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = LayeredWarehouse(spark, source_dir)
    wh.build_purchase_master_full()
    return wh.build_top3_report()


def top3_sellers_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the three top sellers as the data-mart report and read it back."""
    return _top3_report(spark, source_dir)


def top_seller_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller names of the stored top-three report, one per row."""
    return _top3_report(spark, source_dir).select("seller_name")


def top3_report_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three columns of the stored report with its row count on every row."""
    report = _top3_report(spark, source_dir).select("seller_id", "seller_name", "revenue")
    return record_count_column(report)


def seller_product_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the wide seller x product revenue table; return it in long form."""
    wh = LayeredWarehouse(spark, source_dir)
    wh.load_seed()
    master = wh.build_product_master()
    fact = wh.build_purchase_master_full()
    long, _ = wh.build_matrix(fact, master)
    return long


def truncate_reload_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace every row of the staged products table, keeping the table, comments and properties."""
    wh = LayeredWarehouse(spark, source_dir)
    db = wh.database("staging")
    table = typed_table(spark, db, "products_table", PRODUCTS,
                        location=f"{wh.root}/staging/products_table",
                        comment="Staged products, reloaded in full on each run",
                        properties={"layer": "staging", "load": "truncate_reload"},
                        column_comments={"product_id": "product code",
                                         "product_name": "name trimmed of spaces",
                                         "list_price": "list price"})
    truncate_reload(models.staged_products(wh.src.products), table)
    return spark.table(table)


RUN_SCHEMA = T.StructType([T.StructField("relation", T.StringType()),
                           T.StructField("rows", T.LongType())])


def warehouse_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every layer once from an empty warehouse, in dependency order.

    A model that fails stops only the models that depend on it; their row
    counts are NULL. Returns each relation with its row count.
    """
    wh = LayeredWarehouse(spark, source_dir)
    built: dict[str, DataFrame | int | None] = {}

    def step(name, deps, build):
        if any(built.get(d) is None for d in deps):
            built[name] = None
            return
        try:
            built[name] = build()
        except Exception:
            built[name] = None

    step("staged_shoppers", [], lambda: wh.staging("stg_shoppers"))
    step("staged_sellers", [], lambda: wh.staging("stg_sellers"))
    step("staged_products", [], lambda: wh.staging("stg_products"))
    step("staged_purchases", [], wh.stage_purchases_full)
    step("seed", [], wh.load_seed)
    step("product_master", ["staged_products"], wh.build_product_master)
    step("purchase_master", ["staged_purchases", "staged_shoppers", "staged_sellers",
                             "staged_products"],
         lambda: wh.build_purchase_master_full(built["staged_purchases"]))
    step("top3_report", ["purchase_master"], lambda: wh.build_top3_report(built["purchase_master"]))

    def matrix():
        _, names = wh.build_matrix(built["purchase_master"], built["product_master"])
        with case_sensitive(spark):
            return wh.matrix_wide(names).count()

    step("seller_product_matrix", ["purchase_master", "product_master"], matrix)
    relations = ["staged_shoppers", "staged_sellers", "staged_products", "staged_purchases",
                 "product_master", "purchase_master", "top3_report", "seller_product_matrix"]
    counts = []
    for name in relations:
        df = built.get(name)
        if df is None or isinstance(df, int):
            counts.append(literal_rows(spark, [(name, df)], RUN_SCHEMA))
        else:
            counts.append(df.agg(F.count(F.lit(1)).cast("long").alias("rows"))
                          .select(F.lit(name).alias("relation"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
