"""Decimal price arithmetic: exact, so sums and comparisons do not depend on partition order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_PRICE = "decimal(25,6)"


def rate_decimal(rate: Column | str) -> Column:
    """A double rate as a decimal rounded half up to 4 places (not clamped)."""
    col = F.col(rate) if isinstance(rate, str) else rate
    return F.round(col.cast("decimal(38,10)"), 4).cast("decimal(10,4)")


def discounted_price(price: Column | str, rate: Column | str) -> Column:
    """(1 - rate) x price, exact to 6 places; NULL rate gives NULL."""
    p = F.col(price) if isinstance(price, str) else price
    one = F.lit(1).cast("decimal(1,0)")
    return ((one - rate_decimal(rate)) * p).cast(UNIT_PRICE)


def line_total(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times the price rounded to cents."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return (q.cast("decimal(10,0)") * F.round(p, 2).cast("decimal(18,2)")).cast("decimal(28,2)")
