"""Approximate aggregates: distinct counts, percentiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, groups: Sequence[str], column: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL ``column`` values per group (HyperLogLog++, merged map-side)."""
    return df.groupBy(*groups).agg(F.approx_count_distinct(column, rsd).alias("count"))


def group_quantiles(df: DataFrame, groups: Sequence[str], column: str, qs: Sequence[float],
                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group (one row per group and q); values are taken from the data.

    The rank error is at most n / accuracy per group; the sketches are merged
    map-side, so a hot group costs one sketch per task.
    """
    arr = F.percentile_approx(column, list(qs), accuracy)
    per_group = df.groupBy(*groups).agg(arr.alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return (per_group.select(*groups, F.explode(pairs).alias("_p"))
            .select(*groups, F.col("_p.q").alias("q"), F.col("_p.v").alias(column)))


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with their share.

    Counted exactly with a partial (map-side) aggregation: one partial count
    per value and task crosses the shuffle, so this is no dearer than a sketch
    when values are few and it needs no error margin.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    share = (F.col("_n") / total).cast("double")
    return counts.select(column, share.alias("share")).where(F.col("share") >= F.lit(min_share))
