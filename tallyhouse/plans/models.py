"""The warehouse models: staged sources, product master and the denormalised purchase fact.

Each model is a function from DataFrames to a DataFrame; reading and writing
happen in the jobs, so a model can be checked without stored state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import UNIT_PRICE, discounted_price
from tallyhouse.functions.text import trim_text
from tallyhouse.functions.time import instant_literal
from tallyhouse.operators.incremental import latest_per_key
from tallyhouse.sources.schemas import PURCHASE_COLUMNS
from tallyhouse.sources.tables import Sources


def staged_shoppers(shoppers: DataFrame) -> DataFrame:
    return shoppers.select("shopper_id", trim_text("shopper_name").alias("shopper_name"))


def staged_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", trim_text("seller_name").alias("seller_name"))


def staged_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", trim_text("product_name").alias("product_name"),
                           "list_price")


def current_state(purchases: DataFrame) -> DataFrame:
    """For each purchase_id, the rows of its latest extraction, repeats included."""
    return latest_per_key(purchases, "purchase_id", "extracted_at")


def staged_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.select(*PURCHASE_COLUMNS)


def product_master(products_stg: DataFrame, discounts: DataFrame | None,
                   as_of: dt.datetime) -> DataFrame:
    """Current price per product, discounted when the lookup exists.

    The lookup's key, not its rate, decides the branch: a matched NULL rate
    gives a NULL price, rates are not clamped, and a repeated lookup key
    repeats the product.
    """
    stamp = (instant_literal(as_of) if as_of is not None
             else F.lit(None).cast("timestamp"))
    if discounts is None:
        priced = products_stg.select("product_id", "product_name",
                                     F.col("list_price").cast(UNIT_PRICE).alias("unit_price"))
    else:
        lookup = discounts.select(F.col("product_id").alias("_d_product_id"), "rate")
        joined = products_stg.join(lookup, F.col("product_id") == F.col("_d_product_id"), "left")
        priced = joined.select(
            "product_id", "product_name",
            F.when(F.col("_d_product_id").isNull(), F.col("list_price").cast(UNIT_PRICE))
             .otherwise(discounted_price("list_price", "rate")).alias("unit_price"))
    return priced.withColumns({"inserted_at": stamp, "updated_at": stamp})


def purchase_fact(purchases7: DataFrame, shoppers_stg: DataFrame | None, sellers_stg: DataFrame,
                  products_stg: DataFrame, as_of) -> DataFrame:
    """Purchases left-joined to the staged dimensions, with audit times.

    seller_id and product_id come from the dimension side, so an orphan key
    becomes NULL; the shopper key is not carried. Spark broadcasts a dimension
    by its size in bytes; otherwise both sides are shuffled and adaptive
    execution splits skewed keys. ``as_of`` is a datetime or a Column.
    With ``shoppers_stg`` None the shopper join is left out and shopper_name is
    NULL: for reports that do not use it. Shopper keys are unique, so the join
    never changes the row count and leaving it out changes nothing else.
    """
    stamp = as_of if not isinstance(as_of, dt.datetime) else instant_literal(as_of)
    stamp = stamp.cast("timestamp")
    shoppers = (shoppers_stg.select(F.col("shopper_id").alias("_s_shopper_id"), "shopper_name")
                if shoppers_stg is not None else None)
    sellers = sellers_stg.select(F.col("seller_id").alias("_v_seller_id"), "seller_name")
    products = products_stg.select(F.col("product_id").alias("_p_product_id"), "product_name",
                                   F.col("list_price").alias("unit_price"))
    joined = purchases7
    if shoppers is not None:
        joined = joined.join(shoppers, F.col("shopper_id") == F.col("_s_shopper_id"), "left")
    else:
        joined = joined.withColumn("shopper_name", F.lit(None).cast("string"))
    joined = (joined
              .join(sellers, F.col("seller_id") == F.col("_v_seller_id"), "left")
              .join(products, F.col("product_id") == F.col("_p_product_id"), "left"))
    return joined.select(
        "purchase_id", "sold_at", "shopper_name", "seller_name",
        F.col("_v_seller_id").alias("seller_id"), F.col("_p_product_id").alias("product_id"),
        "product_name", "unit_price", "quantity", "amount",
        stamp.alias("inserted_at"), stamp.alias("updated_at"))


class Warehouse:
    """Source tables of one folder with the models built over them."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.src = Sources(spark, source_dir)

    def as_of(self) -> dt.datetime:
        """The run time: the latest purchases delivery, read as UTC."""
        return default_as_of(self.src.purchases)

    def shoppers(self) -> DataFrame:
        return staged_shoppers(self.src.shoppers)

    def sellers(self) -> DataFrame:
        return staged_sellers(self.src.sellers)

    def products(self) -> DataFrame:
        return staged_products(self.src.products)

    def current(self) -> DataFrame:
        return current_state(self.src.purchases)

    def fact(self, as_of=None, shopper_names: bool = True) -> DataFrame:
        """The purchase fact over the current source state; without shopper names if not needed."""
        stamp = as_of if as_of is not None else F.lit(None)
        return purchase_fact(staged_purchases(self.current()),
                             self.shoppers() if shopper_names else None, self.sellers(),
                             self.products(), stamp)

    def product_master(self, as_of, with_discounts: bool = True) -> DataFrame:
        return product_master(self.products(), self.src.discount_rates if with_discounts else None,
                              as_of)


def default_as_of(purchases: DataFrame) -> dt.datetime:
    """The latest extraction time of the purchases feed (a one-column aggregate)."""
    value = purchases.agg(F.max("extracted_at")).first()[0]
    return value if value is not None else dt.datetime(1970, 1, 1)
