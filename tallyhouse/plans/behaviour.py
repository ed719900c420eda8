"""How shoppers buy and how sales react: cohorts, baskets, price changes, corrections.

Each job takes (spark, source_dir).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.time import month_start
from tallyhouse.plans.models import Warehouse
from tallyhouse.plans.replay import replayed_marks
from tallyhouse.plans.reports import price_changes
from tallyhouse.session import run_folder


def shopper_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shoppers of each first-purchase month who bought again, by months since then.

    Purchases shrink to one row per shopper and month before anything is joined, so a shopper
    with very many purchases weighs no more than the calendar is long.
    """
    current = Warehouse(spark, source_dir).current()
    active = (current.where("shopper_id IS NOT NULL AND sold_at IS NOT NULL")
              .select("shopper_id", month_start("sold_at").alias("month")).distinct())
    cohorts = active.groupBy("shopper_id").agg(F.min("month").alias("cohort"))
    months_after = (12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort"))
    counts = (active.join(cohorts, "shopper_id")
              .groupBy("cohort", months_after.cast("int").alias("months_after"))
              .agg(F.count("*").alias("shoppers")))
    # Every shopper is active in the cohort's own month, which gives its size.
    size = F.max(F.when(F.col("months_after") == 0, F.col("shoppers"))) \
        .over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products in one shopper's purchases of one day, with how many baskets hold them.

    A basket holds each product once, so its pairs are bounded by the catalogue, not by the
    number of purchases.
    """
    current = Warehouse(spark, source_dir).current()
    baskets = (current.where("shopper_id IS NOT NULL AND sold_at IS NOT NULL AND product_id IS NOT NULL")
               .select("shopper_id", F.col("sold_at").cast("date").alias("day"), "product_id").distinct())
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (a.join(b, ["shopper_id", "day"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets")))
    sizes = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    return (pairs.join(sizes.select(F.col("product_id").alias("product_a"), F.col("n").alias("baskets_a")),
                       "product_a")
            .join(sizes.select(F.col("product_id").alias("product_b"), F.col("n").alias("baskets_b")),
                  "product_b")
            .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b"))


def sales_around_price_changes(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """Purchases, units and revenue of a product in the ``days`` before and after each price change.

    Purchases are summed per product and sale time before they meet the price changes, so a
    product that sells very often brings one row for each of its sale times.
    """
    changes = price_changes(spark, source_dir).select(
        F.col("product_id").alias("changed_product"), F.col("extracted_at").alias("changed_at"),
        "old_price", "new_price")
    sales = (Warehouse(spark, source_dir).current().where("sold_at IS NOT NULL")
             .groupBy("product_id", "sold_at")
             .agg(F.count("*").alias("purchases"), F.sum(F.col("quantity").cast("long")).alias("units"),
                  F.sum("amount").alias("revenue")))
    span = F.make_dt_interval(F.lit(days))
    near = ((F.col("product_id") == F.col("changed_product"))
            & (F.col("sold_at") >= F.col("changed_at") - span)
            & (F.col("sold_at") < F.col("changed_at") + span))
    sides = {"before": F.col("sold_at") < F.col("changed_at"), "after": F.col("sold_at") >= F.col("changed_at")}
    types = {"purchases": "bigint", "units": "bigint", "revenue": "decimal(28,2)"}
    totals = [F.coalesce(F.sum(F.when(holds, F.col(value))), F.lit(0)).cast(kind).alias(f"{value}_{side}")
              for side, holds in sides.items() for value, kind in types.items()]
    return (changes.join(sales, near, "left")
            .groupBy(F.col("changed_product").alias("product_id"), "changed_at", "old_price", "new_price")
            .agg(*totals))


def seller_revenue_change_by_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery and seller: revenue moved by corrected purchases, and revenue that came late.

    A purchase sent again counts its new rows for their seller and takes the replaced rows from
    theirs. A late row is a purchase's first delivery, dated before the newest sale that earlier
    deliveries held. The window runs over the deliveries of a purchase, not over its rows.
    """
    wh = Warehouse(spark, source_dir)
    purchases = wh.src.purchases
    order = Window.partitionBy("purchase_id").orderBy("extracted_at")
    versions = purchases.select("purchase_id", "extracted_at").distinct().select(
        "purchase_id", "extracted_at", F.lag("extracted_at").over(order).alias("previous"),
        F.lead("extracted_at").over(order).alias("next"))
    marks = replayed_marks(purchases).select("extracted_at", "mark")
    known = wh.sellers().select(F.col("seller_id").alias("known_seller"))
    rows = (purchases.join(versions, ["purchase_id", "extracted_at"]).join(marks, "extracted_at")
            .join(known, F.col("seller_id") == F.col("known_seller"), "left"))

    def effect(holds, delivery: str, corrected, late):
        return F.when(holds, F.struct(F.col(delivery).alias("extracted_at"), corrected.alias("corrected"),
                                      late.alias("late")))

    zero, amount = F.lit(0).cast("decimal(19,2)"), F.col("amount").cast("decimal(19,2)")
    is_late = F.col("previous").isNull() & (F.col("sold_at") < F.col("mark"))
    effects = F.array_compact(F.array(
        effect(F.col("previous").isNotNull(), "extracted_at", amount, zero),
        effect(F.col("next").isNotNull(), "next", (-amount).cast("decimal(19,2)"), zero),
        effect(is_late, "extracted_at", zero, amount)))
    return (rows.select(F.col("known_seller").alias("seller_id"), F.explode(effects).alias("effect"))
            .groupBy("effect.extracted_at", "seller_id")
            .agg(F.sum("effect.corrected").cast("decimal(28,2)").alias("corrected"),
                 F.sum("effect.late").cast("decimal(28,2)").alias("late")))


def fifths(rows: DataFrame, measures: dict[str, Column]) -> dict[str, Column]:
    """A score from 1 to 5 per measure, 5 for the largest fifth: 1 + the whole part of 5 * smaller rows / all rows.

    Rows are counted per value, and the values ranged over tasks in order, so no task sorts them all. The driver sees
    one row per task, measure and score.
    """
    spark, total = rows.sparkSession, rows.count()
    values = (rows.select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("measure"), value.cast("decimal(38,2)").alias("value")) for name, value in measures.items()))))
        .groupBy("measure", "value").agg(F.count("*").alias("n"))
        .repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()))
    path = run_folder(spark, "fifths")
    values.write.parquet(path)  # kept, as the parts may differ when they are made again
    values = spark.read.schema(values.schema).parquet(path)
    parts = Window.partitionBy("measure").orderBy("part")
    before = values.groupBy("measure", "part").agg(F.sum("n").alias("size")).select(
        "measure", "part", (F.sum("size").over(parts) - F.col("size")).alias("before"))
    smaller = F.col("before") + F.sum("n").over(Window.partitionBy("measure", "part").orderBy("value")) - F.col("n")
    starts = (values.join(before, ["measure", "part"])
              .select("measure", "value", smaller.alias("smaller"))
              .groupBy("measure", F.expr(f"1 + 5 * smaller div {max(total, 1)}").alias("score")).agg(F.min("value").alias("least"))
              .collect())
    return {name: sum((F.when(value.cast("decimal(38,2)") >= F.lit(least), score - lower).otherwise(0)
                       for lower, score, least in _steps([r for r in starts if r.measure == name])), F.lit(0)).cast("int")
            for name, value in measures.items()}


def _steps(starts: list) -> list[tuple]:
    """The score below each start, its own score, and its least value."""
    ordered = sorted((row.score, row.least) for row in starts)
    return [(lower, score, least) for lower, (score, least) in zip([0, *(score for score, _ in ordered)], ordered, strict=False)]


def shopper_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every shopper's last purchase, number of purchases and revenue, each with a score from 1 to 5."""
    dated = Warehouse(spark, source_dir).current().where("shopper_id IS NOT NULL AND sold_at IS NOT NULL")
    # Repeats shrink to one row per purchase before the shoppers are counted.
    shoppers = (dated.groupBy("shopper_id", "purchase_id").agg(F.max("sold_at").alias("sold_at"), F.sum("amount").alias("amount"))
                .groupBy("shopper_id").agg(F.max("sold_at").cast("date").alias("last_sold_on"), F.count("*").alias("purchases"),
                                           F.sum("amount").cast("decimal(28,2)").alias("revenue")))
    path = run_folder(spark, "shopper-segments")
    shoppers.write.parquet(path)
    shoppers = spark.read.schema(shoppers.schema).parquet(path)
    return shoppers.withColumns(fifths(shoppers, {
        "recency": F.unix_date("last_sold_on"), "frequency": F.col("purchases"), "money": F.col("revenue")}))


def product_demand_forecast(spark: SparkSession, source_dir: str, next_month: dt.date = dt.date(2025, 1, 1),
                            months_back: int = 24) -> DataFrame:
    """Units of each product forecast for ``next_month`` and, to compare with what was sold, for the six months before.

    A forecast is the mean of the product's months up to ``months_back`` before, those since its first sale, so later
    sales never change it. Purchases shrink to one row per product and month first.
    """
    current = Warehouse(spark, source_dir).current()
    units = (current.where("product_id IS NOT NULL AND sold_at IS NOT NULL AND quantity IS NOT NULL")
             .groupBy("product_id", month_start("sold_at").alias("sold_in")).agg(F.sum("quantity").alias("units")))
    until, month = F.lit(next_month), F.expr("INTERVAL 1 MONTH")
    asked = F.explode(F.sequence(F.add_months(until, -6), until, month)).alias("month")
    products = units.groupBy("product_id").agg(F.min("sold_in").alias("first")).select("product_id", "first", asked).where("first < month")
    age = F.months_between("month", "sold_in")
    sold = units.select("*", asked).where((age >= 0) & (age <= months_back)).groupBy("product_id", "month").agg(
        F.sum(F.when(age > 0, F.col("units"))).alias("before"), F.sum(F.when(age == 0, F.col("units"))).alias("sold"))
    months = F.least(F.lit(months_back), F.months_between("month", "first"))
    return products.join(sold, ["product_id", "month"], "left").select(
        "product_id", "month", F.greatest(F.lit(0.0), F.coalesce("before", F.lit(0)) / months).alias("units_forecast"),
        F.when(F.col("month") < until, F.coalesce("sold", F.lit(0))).cast("long").alias("units_sold"))
