"""Approximate reports over the current purchases, and identity keys for new shoppers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.time import month_start
from tallyhouse.operators.identity import identity_keys
from tallyhouse.operators.sketches import approx_distinct, group_quantiles, heavy_hitters
from tallyhouse.plans.models import Warehouse


def approx_distinct_shoppers_per_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct shoppers per seller, counted exactly: pairs are made distinct first, then counted, so a
    seller with many shoppers is spread over all tasks."""
    current = Warehouse(spark, source_dir).current()
    return current.groupBy("seller_id").agg(F.countDistinct("shopper_id").alias("shoppers"))


def approx_distinct_shoppers_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct shoppers per month of sale (NULL dates form one row)."""
    current = Warehouse(spark, source_dir).current().withColumn("month", month_start("sold_at"))
    return approx_distinct(current, ["month"], "shopper_id").withColumnRenamed("count", "shoppers")


def approx_amount_quantiles_per_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile purchase amount per seller."""
    current = Warehouse(spark, source_dir).current()
    return group_quantiles(current, ["seller_id"], "amount", [0.5, 0.9, 0.99])


def approx_heavy_hitter_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers holding at least five percent of current purchases, with their share."""
    current = Warehouse(spark, source_dir).current()
    return heavy_hitters(current, "seller_id", 0.05)


def assign_identity_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register shoppers that purchases name but the dimension lacks, with fresh keys.

    Each unknown shopper key seen in the current purchases becomes a new
    placeholder shopper row; its new shopper_id continues after the largest
    stored one, in order of the source key, as an identity column would.
    """
    wh = Warehouse(spark, source_dir)
    shoppers = wh.src.shoppers
    seen = (wh.current().select(F.col("shopper_id").alias("source_shopper_id"))
            .where(F.col("source_shopper_id").isNotNull()).distinct())
    unknown = seen.join(shoppers, seen.source_shopper_id == shoppers.shopper_id, "left_anti")
    start = shoppers.agg(F.max("shopper_id")).first()[0] or 0
    keyed = identity_keys(unknown, "shopper_id", start, ["source_shopper_id"])
    return keyed.select("shopper_id", "source_shopper_id",
                        F.lit(None).cast("string").alias("shopper_name"))
