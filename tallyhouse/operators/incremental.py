"""Incremental loading: current source state, high-water filter and conflicting keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.time import ntz_literal


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """Rows of each key's latest ``version`` value, repeats included.

    The latest version per key is an aggregate, partial per task. The rows are
    then kept by a semi-join on key and version. Its keys differ from the
    aggregate's, so both sides are shuffled for the join, and adaptive execution
    can split a key that holds a large share of the rows.
    NULL keys form one group, as in a grouping.
    """
    keyed = df.where(F.col(key).isNotNull())
    latest = (keyed.groupBy(key).agg(F.max(version).alias("_latest_version"))
              .withColumnRenamed(key, "_latest_key"))
    cond = (keyed[key] == latest["_latest_key"]) & (keyed[version] == latest["_latest_version"])
    kept = keyed.join(latest, cond, "left_semi")
    unkeyed = df.where(F.col(key).isNull())
    newest_unkeyed = unkeyed.agg(F.max(version)).scalar()
    return kept.unionByName(unkeyed.where(F.col(version) == newest_unkeyed))


def high_water_filter(batch: DataFrame, column: str, mark) -> DataFrame:
    """Rows at or after the mark; a NULL (absent) mark takes every row.

    The mark is a literal, so the comparison is pushed into the Parquet scan.
    Rows with NULL ``column`` fail the comparison and are skipped when a mark exists.
    """
    if mark is None:
        return batch
    return batch.where(F.col(column) >= ntz_literal(mark))


def conflicting_keys(batch: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Keys that carry more than one distinct row (NULLs equal) within a batch.

    Without ``columns``, the batch's rows are taken to be distinct already.
    """
    distinct_rows = batch if columns is None else batch.select(key, *[c for c in columns if c != key]).distinct()
    return (distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))
