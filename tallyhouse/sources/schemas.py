"""Declared schemas of the warehouse's source tables."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

PURCHASES = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("sold_at", T.TimestampNTZType()),
    T.StructField("shopper_id", T.LongType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("amount", MONEY),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

SHOPPERS = T.StructType([
    T.StructField("shopper_id", T.LongType()),
    T.StructField("shopper_name", T.StringType()),
])

SELLERS = T.StructType([
    T.StructField("seller_id", T.LongType()),
    T.StructField("seller_name", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("list_price", MONEY),
])

PRODUCT_EXTRACTS = T.StructType([
    T.StructField("extracted_at", T.TimestampNTZType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("list_price", MONEY),
    T.StructField("updated_at", T.TimestampNTZType()),
])

DISCOUNT_RATES = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("note", T.StringType()),
])

SOURCES = {
    "purchases": PURCHASES,
    "shoppers": SHOPPERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "product_extracts": PRODUCT_EXTRACTS,
    "discount_rates": DISCOUNT_RATES,
}

# The seven purchase columns carried by the staged and merged purchase tables.
PURCHASE_COLUMNS = ["purchase_id", "sold_at", "shopper_id", "seller_id",
                    "product_id", "quantity", "amount"]

STAGED_PURCHASES = T.StructType([f for f in PURCHASES.fields if f.name in PURCHASE_COLUMNS])

PURCHASE_FACT = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("sold_at", T.TimestampNTZType()),
    T.StructField("shopper_name", T.StringType()),
    T.StructField("seller_name", T.StringType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("unit_price", MONEY),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("amount", MONEY),
    T.StructField("inserted_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])
