"""A hand-sized warehouse: every edge case of the models in a few rows.

All names and values are made up for the tests. Two deliveries of purchases:
the first on 2022-02-02, the second on 2022-03-01.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from tallyhouse.sources.schemas import SOURCES

D = dt.datetime
RUN1 = D(2022, 2, 2, 6, 0)
RUN2 = D(2022, 3, 1, 6, 0)

SHOPPERS = [(1, " Ana "), (2, "Bruno"), (3, None)]
SELLERS = [(1, "Carla"), (2, "D'Avila"), (3, "Carla"), (4, "Edu")]
PRODUCTS = [(1, "Lamp", Decimal("200.00")), (2, "Mug", Decimal("180.00")),
            (3, " Pen v2.0 ", Decimal("100.00")), (4, "Rug", Decimal("500.00"))]
DISCOUNTS = [(1, 0.15, "promoção"), (2, 0.45, "a + b"), (3, 0.16, None)]


def _sale(sale_id, day, shopper, seller, product, qty, amount, run):
    return (sale_id, day, shopper, seller, product, qty, Decimal(amount), run)


PURCHASES = [
    _sale(1, D(2022, 1, 10), 1, 1, 1, 2, "400.00", RUN1),
    _sale(2, D(2022, 1, 20), 2, 2, 2, 1, "180.00", RUN1),
    _sale(3, D(2022, 2, 1), 3, 3, 3, 3, "300.00", RUN1),
    _sale(4, None, 1, 4, 3, 1, "100.00", RUN1),
    _sale(3, D(2022, 2, 1), 3, 3, 3, 4, "400.00", RUN2),
    _sale(5, D(2022, 2, 1), 2, 2, 1, 3, "600.00", RUN2),
    _sale(6, D(2022, 2, 15), 99, 4, 3, 1, "100.00", RUN2),
    _sale(7, D(2022, 1, 5), 1, 4, 1, 5, "1000.00", RUN2),
]

EXTRACTS = [
    (D(2021, 12, 1), 1, "Lamp", Decimal("210.00"), D(2021, 11, 1)),
    (D(2021, 12, 1), 2, "Mug", Decimal("180.00"), D(2021, 11, 1)),
    (D(2021, 12, 1), 3, "Pen", Decimal("100.00"), None),
    (D(2022, 1, 1), 1, "Lamp", Decimal("200.00"), D(2021, 11, 1)),
    (D(2022, 1, 1), 2, "Mug v2", Decimal("180.00"), D(2021, 12, 20)),
    (D(2022, 1, 1), 4, "Rug", Decimal("500.00"), D(2021, 12, 30)),
    (D(2022, 2, 1), 1, "Lamp", Decimal("200.00"), D(2021, 11, 1)),
    (D(2022, 2, 1), 2, "Mug v2", Decimal("180.00"), D(2021, 12, 20)),
    (D(2022, 2, 1), 3, "Pen", Decimal("100.00"), D(2022, 1, 15)),
]


def write_fixture(spark, folder: str, with_discounts: bool = True) -> str:
    os.makedirs(folder, exist_ok=True)
    tables = {"shoppers": SHOPPERS, "sellers": SELLERS, "products": PRODUCTS,
              "purchases": PURCHASES, "product_extracts": EXTRACTS}
    if with_discounts:
        tables["discount_rates"] = DISCOUNTS
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCES[name]).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
