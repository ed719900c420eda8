"""Data checks. Each returns a DataFrame of violations; an empty one means the check passes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.text import holds_forbidden
from tallyhouse.functions.time import (SOURCE_OFFSET_HOURS, instant_literal, utc_to_wall_clock,
                                       wall_clock_to_utc, year_start)
from tallyhouse.sources.literal import literal_rows

DAY_SECONDS = 86_400


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring more than once, with its count n.

    Partial counts are combined map-side, so a hot value costs one row per task.
    """
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .select(F.col(column).alias("value"), "n"))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """One row per row whose ``column`` is NULL."""
    return df.where(F.col(column).isNull()).select(column)


def check_forbidden_patterns(df: DataFrame, column: str, output: Sequence[str]) -> DataFrame:
    """Rows whose value, read as text, holds a forbidden character or SQL keyword.

    A data check, not a security control: `select`, quotes and `--` pass.
    """
    text = F.col(column).cast("string")
    return df.where(F.coalesce(holds_forbidden(text), F.lit(False))).select(*output)


def check_minimum_price(master: DataFrame, limit, as_of) -> DataFrame:
    """Product master rows priced at or below ``limit``; NULL prices are not listed."""
    stamp = instant_literal(as_of)
    return (master.where(F.col("unit_price") <= F.lit(limit).cast("decimal(25,6)"))
            .select("product_id", "unit_price", stamp.alias("checked_at")))


def check_foreign_keys(child: DataFrame, row_key: str,
                       references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per (child row, key column) whose non-NULL key has no parent row.

    Each reference is (child column, parent frame, parent key). The parent keys
    are de-duplicated and anti-joined; Catalyst broadcasts the small ones.
    """
    frames = []
    for column, parent, parent_key in references:
        keys = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull()) \
            .distinct()
        orphans = (child.select(row_key, column).where(F.col(column).isNotNull())
                   .join(keys, column, "left_anti"))
        frames.append(orphans.select(row_key, F.lit(column).alias("column"),
                                     F.col(column).cast("long").alias("value")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


FRESHNESS_SCHEMA = T.StructType([
    T.StructField("newest", T.TimestampType()),
    T.StructField("age_seconds", T.LongType()),
    T.StructField("status", T.StringType()),
])


def source_freshness(df: DataFrame, loaded_at: str, as_of: dt.datetime,
                     warn_after_days: int = 1, error_after_days: int = 365,
                     this_year_only: bool = True,
                     offset_hours: int = SOURCE_OFFSET_HOURS) -> DataFrame:
    """Age of the newest row, graded pass, warn or error; one output row.

    ``loaded_at`` is wall-clock time at a fixed offset; ``as_of`` a UTC instant.
    With ``this_year_only``, only rows on or after 1 January of as_of's year at
    that offset count. No counted row means error.
    """
    rows = df
    if this_year_only:
        # 1 January of as_of's year, on the source's wall clock.
        start = year_start(utc_to_wall_clock(instant_literal(as_of), offset_hours))
        rows = rows.where(F.col(loaded_at) >= start.cast("timestamp_ntz"))
    newest = rows.agg(F.max(loaded_at).alias("_newest"))
    newest_utc = wall_clock_to_utc("_newest", offset_hours)
    age = (F.unix_seconds(instant_literal(as_of)) - F.unix_seconds(newest_utc)).cast("long")
    status = (F.when(F.col("_newest").isNull(), "error")
              .when(age <= warn_after_days * DAY_SECONDS, "pass")
              .when(age <= error_after_days * DAY_SECONDS, "warn")
              .otherwise("error"))
    return newest.select(newest_utc.alias("newest"), age.alias("age_seconds"),
                         status.alias("status"))


@dataclass
class Check:
    """A named check: its violations frame and its severity ('error' or 'warn')."""
    name: str
    violations: DataFrame
    severity: str = "error"
    graded: bool = False  # violations frame is a one-row grade (freshness) rather than rows


SUMMARY_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("violations", T.LongType()),
    T.StructField("status", T.StringType()),
])


def check_summary(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """One row per check: violation count and pass, warn or fail.

    All counts are computed in one job: a union of one-row aggregates.
    A warning never fails; a graded check counts 1 violation unless it passed.
    """
    frames = []
    for c in checks:
        if c.graded:
            agg = c.violations.select(
                F.when(F.col("status") == "pass", 0).otherwise(1).cast("long").alias("violations"),
                F.col("status").alias("_grade"))
        else:
            agg = c.violations.agg(F.count(F.lit(1)).alias("violations")) \
                .withColumn("_grade", F.lit(None).cast("string"))
        frames.append(agg.select(F.lit(c.name).alias("check_name"),
                                 F.lit(c.severity).alias("severity"), "violations", "_grade"))
    if not frames:
        return literal_rows(spark, [], SUMMARY_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    status = (F.when(F.col("violations") == 0, "pass")
              .when((F.col("severity") == "warn") | (F.col("_grade") == "warn"), "warn")
              .otherwise("fail"))
    return out.select("check_name", "severity", "violations", status.alias("status"))
