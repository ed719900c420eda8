"""Grouped sums, top-k, ranking, distinct column values and the data-driven pivot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.identity import identity_keys


def order_desc_then_keys(measure: str, tie_break: Sequence[str]) -> list[Column]:
    return [F.col(measure).desc()] + [F.col(c).asc_nulls_last() for c in tie_break]


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str]) -> DataFrame:
    """The k rows with the largest measure, ties broken by the given columns (NULLs last).

    Planned as a TakeOrderedAndProject: each task keeps its own k best rows and
    only those reach the final merge.
    """
    return df.orderBy(*order_desc_then_keys(measure, tie_break)).limit(k)


def top_k_ranked(df: DataFrame, measure: str, k: int, tie_break: Sequence[str],
                 rank_col: str = "rank") -> DataFrame:
    """top_k plus a 1-based rank column. The window runs over the k kept rows only."""
    best = top_k(df, measure, k, tie_break)
    w = Window.orderBy(*order_desc_then_keys(measure, tie_break))
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], measure: str, k: int,
                    tie_break: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """k best rows within each group, with a 1-based rank.

    The window is partitioned by the group and Spark plans a per-partition
    group limit before the shuffle, so each task forwards at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order_desc_then_keys(measure, tie_break))
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))


def rank_all(df: DataFrame, measure: str, tie_break: Sequence[str],
             rank_col: str = "rank") -> DataFrame:
    """Distinct 1-based ranks over every row, by measure descending then the tie-break columns.

    Numbered like identity keys: a parallel range sort with per-partition
    offsets, so no single task sees all rows.
    """
    ranked = identity_keys(df, rank_col, 0, order_desc_then_keys(measure, tie_break))
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))


def column_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values with their row count n and 1-based position, most frequent first."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return rank_all(counts, "n", [column], "position")


def all_cells(df: DataFrame, row: str, column: str, values: DataFrame, measure: str) -> DataFrame:
    """The long form of a pivot: every row value with every column value and its sum, 0 for none.

    ``values`` comes from ``column_values``. Sums are made per cell first, so the result is as large
    as the matrix and nothing before it is. The list of columns is one array beside each row value.
    """
    sums = df.groupBy(row, column).agg(F.sum(measure).alias("_sum"))
    listed = values.agg(F.collect_list(F.struct("position", column))).scalar()
    grid = (df.select(row).distinct().withColumn("_columns", listed)
            .select(F.col(row).alias("_row"), F.explode("_columns").alias("_cell"))
            .select("_row", F.col("_cell.position").alias("column_order"), F.col(f"_cell.{column}").alias("_column")))
    return (grid.join(sums, grid["_row"].eqNullSafe(sums[row]) & (grid["_column"] == sums[column]), "left")
            .select(F.col("_row").alias(row), F.col("_column").alias(column), "column_order",
                    F.coalesce("_sum", F.lit(0)).alias(measure)))


def dynamic_pivot(df: DataFrame, keys: Sequence[str], column: str, values: list,
                  measure: str) -> DataFrame:
    """One summed column per listed value; an empty cell is 0.

    Spark pre-aggregates by (keys, column) with partial aggregation before
    pivoting, so each task ships one partial sum per cell, not raw rows.
    Values absent from the list count in no column.
    """
    if not values:
        return df.select(*keys).distinct()
    pivoted = df.groupBy(*keys).pivot(column, values).agg(F.sum(measure))
    value_cols = [c for c in pivoted.columns if c not in keys]
    zero = F.lit(0)
    return pivoted.select(
        *[F.col(k) for k in keys],
        *[F.coalesce(F.col(f"`{c}`"), zero.cast(pivoted.schema[c].dataType)).alias(c)
          for c in value_cols])
