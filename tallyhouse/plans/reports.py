"""Reports over the purchase fact and the sources. Each job takes (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.money import discounted_price, line_total
from tallyhouse.functions.text import clip_text, forbidden_pattern, regex_position
from tallyhouse.functions.time import month_start, wall_clock_to_utc
from tallyhouse.operators.aggregate import (column_values, rank_all, top_k_per_group,
                                            top_k_ranked)
from tallyhouse.plans.models import Warehouse

SELLER_GROUP = ["seller_id", "seller_name"]


def seller_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per (seller_id, seller_name) group; NULLs form their own groups."""
    return fact.groupBy(*SELLER_GROUP).agg(F.sum("amount").alias("revenue"))


def top_sellers(fact: DataFrame, k: int = 3) -> DataFrame:
    """The k seller groups with most revenue, ties by seller_id then seller_name, NULLs last."""
    return top_k_ranked(seller_revenue(fact), "revenue", k, SELLER_GROUP)


def top3_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three sellers with the most revenue in the purchase fact, ranked 1 to 3."""
    fact = Warehouse(spark, source_dir).fact(shopper_names=False)
    return top_sellers(fact, 3).select("seller_id", "seller_name", "revenue", "rank")


def seller_revenue_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every seller group of the fact with a distinct rank by revenue."""
    fact = Warehouse(spark, source_dir).fact(shopper_names=False)
    ranked = rank_all(seller_revenue(fact), "revenue", SELLER_GROUP)
    return ranked.select("rank", "seller_id", "seller_name", "revenue")


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and purchase count per sale date (NULL dates form one row)."""
    fact = Warehouse(spark, source_dir).current()
    return (fact.groupBy(F.col("sold_at").cast("date").alias("sale_date"))
            .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("purchases")))


def monthly_revenue_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and purchase count per calendar month of sale and seller group."""
    fact = Warehouse(spark, source_dir).fact(shopper_names=False)
    return (fact.groupBy(month_start("sold_at").alias("month"), *SELLER_GROUP)
            .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("purchases")))


def top3_sellers_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of sale, the three seller groups with the most revenue."""
    fact = Warehouse(spark, source_dir).fact(shopper_names=False) \
        .where(F.col("sold_at").isNotNull())
    monthly = (fact.groupBy(month_start("sold_at").alias("month"), *SELLER_GROUP)
               .agg(F.sum("amount").alias("revenue")))
    best = top_k_per_group(monthly, ["month"], "revenue", 3, SELLER_GROUP)
    return best.select("month", "rank", "seller_id", "seller_name", "revenue")


def revenue_by_seller_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, quantity and purchase count per seller and product group of the fact."""
    fact = Warehouse(spark, source_dir).fact(shopper_names=False)
    return (fact.groupBy("seller_id", "seller_name", "product_id", "product_name")
            .agg(F.sum("amount").alias("revenue"),
                 F.sum(F.col("quantity").cast("long")).alias("quantity"),
                 F.count(F.lit(1)).alias("purchases")))


def top_shoppers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten shopper keys with most revenue in the current purchases."""
    current = Warehouse(spark, source_dir).current()
    revenue = current.groupBy("shopper_id").agg(F.sum("amount").alias("revenue"))
    return top_k_ranked(revenue, "revenue", 10, ["shopper_id"]).select(
        "rank", "shopper_id", "revenue")


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that no current purchase refers to."""
    wh = Warehouse(spark, source_dir)
    sold = wh.current().select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return wh.products().join(sold, "product_id", "left_anti")


def seller_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trimmed seller names held by two or more staff numbers."""
    sellers = Warehouse(spark, source_dir).sellers().where(F.col("seller_name").isNotNull())
    return (sellers.groupBy("seller_name").agg(F.countDistinct("seller_id").alias("ids"))
            .where(F.col("ids") > 1))


def product_name_case_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of distinct trimmed product names equal after lower-casing."""
    names = (Warehouse(spark, source_dir).products().where(F.col("product_name").isNotNull())
             .select("product_name").distinct())
    return (names.groupBy(F.lower("product_name").alias("folded"))
            .agg(F.count(F.lit(1)).alias("variants"))
            .where(F.col("variants") > 1))


def forbidden_pattern_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position of the first forbidden character or keyword in each discount note."""
    rates = Warehouse(spark, source_dir).src.discount_rates
    return rates.select("product_id", "note",
                        regex_position("note", forbidden_pattern()).alias("position"))


def batch_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, distinct keys, missing dates and date range of each delivered batch."""
    purchases = Warehouse(spark, source_dir).src.purchases
    return (purchases.groupBy("extracted_at")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("purchase_id").alias("distinct_ids"),
                 F.count_if(F.col("sold_at").isNull()).alias("null_dates"),
                 F.min("sold_at").alias("first_sold"),
                 F.max("sold_at").alias("last_sold")))


def purchases_in_utc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale times moved from the source's fixed UTC-03:00 wall clock to UTC instants."""
    purchases = Warehouse(spark, source_dir).src.purchases
    return purchases.select("purchase_id", "extracted_at", "sold_at",
                            wall_clock_to_utc("sold_at").alias("sold_at_utc"))


def price_intervals(extracts: DataFrame) -> DataFrame:
    """Each catalogue copy's price with the time until the product's next copy.

    The window runs per product over the catalogue history (a handful of rows
    per product), not over purchases.
    """
    w = Window.partitionBy("product_id").orderBy("extracted_at")
    return extracts.select(
        F.col("product_id").alias("_i_product_id"),
        F.col("extracted_at").alias("price_as_of"),
        F.lead("extracted_at").over(w).alias("_valid_to"),
        F.col("list_price").alias("price_in_force"))


def with_price_in_force(purchases: DataFrame, extracts: DataFrame) -> DataFrame:
    """As-of join: each purchase with the latest catalogue copy at or before its sale time.

    Restated as an equi-join on product_id with a range condition on the
    copies' validity intervals, so each purchase matches at most one interval.
    The interval table is broadcast when its size is within bound; otherwise it
    is a sort-merge join on product_id, where adaptive execution splits the
    heavily sold products.
    """
    intervals = price_intervals(extracts)
    cond = ((F.col("product_id") == F.col("_i_product_id"))
            & (F.col("sold_at") >= F.col("price_as_of"))
            & (F.col("_valid_to").isNull() | (F.col("sold_at") < F.col("_valid_to"))))
    return purchases.join(intervals, cond, "left").drop("_i_product_id", "_valid_to")


def price_at_sale_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current purchase with the list price in force on its sale date."""
    wh = Warehouse(spark, source_dir)
    current = wh.current().select("purchase_id", "sold_at", "product_id", "quantity", "amount")
    return with_price_in_force(current, wh.src.product_extracts).select(
        "purchase_id", "sold_at", "product_id", "quantity", "amount", "price_in_force",
        "price_as_of")


def amount_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current purchases whose amount differs from quantity times the price in force."""
    priced = price_at_sale_time(spark, source_dir)
    expected = line_total("quantity", "price_in_force")
    return (priced.where(F.col("quantity").isNotNull() & F.col("price_in_force").isNotNull())
            .withColumn("expected", expected)
            .where(F.col("expected") != F.col("amount"))
            .select("purchase_id", "quantity", "price_in_force", "expected", "amount"))


ROWS_PER_TASK = 1_000_000


def dealt_by_purchase(purchases: DataFrame) -> DataFrame:
    """Purchases with the rows of an id together, in more partitions the more rows there are.

    Few ids come twice, so a grouping by id hardly shrinks before its shuffle; dealt like this, a task groups about
    ``ROWS_PER_TASK`` rows however large the table is.
    """
    parts = max(purchases.count() // ROWS_PER_TASK, int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return purchases.repartition(parts, "purchase_id")


def corrected_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases sent in more than one extraction, with how many distinct values they carried."""
    purchases = dealt_by_purchase(Warehouse(spark, source_dir).src.purchases)
    values = F.struct("sold_at", "shopper_id", "seller_id", "product_id", "quantity", "amount")
    of_id = Window.partitionBy("purchase_id")
    # Most ids came once; only the rows of the others are counted, which copies each row per distinct count.
    again = purchases.withColumns({"_first": F.min("extracted_at").over(of_id), "_last": F.max("extracted_at").over(of_id)}) \
        .where("_first < _last")
    return (again.groupBy("purchase_id")
            .agg(F.countDistinct("extracted_at").alias("versions"),
                 F.min("extracted_at").alias("first_seen"),
                 F.max("extracted_at").alias("last_seen"),
                 F.countDistinct(values).alias("distinct_values")))


def duplicate_purchase_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases rows delivered two or more times, identical in all eight columns."""
    purchases = dealt_by_purchase(Warehouse(spark, source_dir).src.purchases)
    return (purchases.groupBy(*purchases.columns).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def discount_impact_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each discounted product, list price, discounted price and the reduction."""
    wh = Warehouse(spark, source_dir)
    lookup = wh.src.discount_rates.select("product_id", "rate")
    matched = wh.products().join(lookup, "product_id", "inner")
    unit = discounted_price("list_price", "rate")
    return matched.select(
        "product_id", "list_price", "rate", unit.alias("unit_price"),
        (F.col("list_price") - unit).cast("decimal(26,6)").alias("reduction"))


def product_name_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct product names of the product master, most frequent first."""
    wh = Warehouse(spark, source_dir)
    master = wh.product_master(None)
    return column_values(master, "product_name").select("product_name", "n", "position")


def clipped_names(spark: SparkSession, source_dir: str, width: int = 50) -> DataFrame:
    """Raw dimension names cut to ``width`` code points, flagging those that were longer."""
    src = Warehouse(spark, source_dir).src
    parts = [(src.shoppers, "shoppers", "shopper_id", "shopper_name"),
             (src.sellers, "sellers", "seller_id", "seller_name"),
             (src.products, "products", "product_id", "product_name")]
    frames = [df.select(F.lit(label).alias("source"), F.col(key).alias("id"),
                        clip_text(name, width).alias("name"),
                        F.coalesce(F.length(name) > width, F.lit(False)).alias("clipped"))
              for df, label, key, name in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def clip_names_to_width(spark: SparkSession, source_dir: str, width: int = 50) -> DataFrame:
    """Load dimension names into a table with a declared VARCHAR(width) column.

    Spark enforces the declared length on write, so longer names are clipped
    first and flagged; the job returns the table's rows.
    """
    from tallyhouse.plans.layers import LayeredWarehouse
    from tallyhouse.sources.catalog import typed_table
    wh = LayeredWarehouse(spark, source_dir)
    schema = T.StructType([T.StructField("source", T.StringType()),
                           T.StructField("id", T.LongType()),
                           T.StructField("name", T.VarcharType(width)),
                           T.StructField("clipped", T.BooleanType())])
    table = typed_table(spark, wh.database("staging"), "dimension_names", schema,
                        location=f"{wh.root}/staging/dimension_names",
                        comment=f"Dimension names clipped to {width} characters")
    clipped_names(spark, source_dir, width).write.insertInto(table, overwrite=True)
    return spark.table(table)


def price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every list-price change of a product between consecutive catalogue copies holding it.

    One row per change: the copy where the new price appears, the previous and
    new price, and the relative change (NULL when the old price is 0). The
    window runs per product over the catalogue history, a few rows each.
    """
    extracts = Warehouse(spark, source_dir).src.product_extracts
    w = Window.partitionBy("product_id").orderBy("extracted_at")
    with_prev = extracts.select(
        "product_id", "extracted_at", F.col("list_price").alias("new_price"),
        F.lag("list_price").over(w).alias("old_price"),
        F.lag("extracted_at").over(w).alias("previous_copy"))
    changed = with_prev.where(F.col("previous_copy").isNotNull()
                              & ~F.col("old_price").eqNullSafe(F.col("new_price")))
    ratio = F.when(F.col("old_price") != 0,
                   F.round((F.col("new_price") - F.col("old_price")) / F.col("old_price"), 6)
                   .cast("double"))
    return changed.select("product_id", "previous_copy", "extracted_at", "old_price",
                          "new_price", ratio.alias("relative_change"))


def seller_price_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: revenue charged against quantity times the list price in force on the sale date.

    Only current purchases with a quantity and a price in force count.
    ``leakage`` is expected minus charged (positive when sold below list price).
    """
    wh = Warehouse(spark, source_dir)
    current = wh.current().select("purchase_id", "sold_at", "seller_id", "product_id",
                                  "quantity", "amount")
    priced = with_price_in_force(current, wh.src.product_extracts) \
        .where(F.col("quantity").isNotNull() & F.col("price_in_force").isNotNull())
    expected = line_total("quantity", "price_in_force")
    return (priced.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum("amount").alias("charged"),
                 F.sum(expected).alias("expected"),
                 F.count_if(expected != F.col("amount")).alias("mismatched"))
            .withColumn("leakage", (F.col("expected") - F.col("charged")).cast("decimal(38,2)")))
