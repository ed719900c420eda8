"""Type-2 history (slowly changing dimension): versions with [valid_from, valid_to) intervals.

One snapshot run compares the current rows with the open versions of the
history. Closed versions are carried over unchanged; the comparison is a
single full outer join on the key, and each joined row yields at most two
output rows (the old version, possibly closed, and a new open version).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.time import ntz_literal
from tallyhouse.operators.quality import check_unique


def reject_repeated_keys(current: DataFrame, key: str) -> None:
    if check_unique(current, key).limit(1).count() > 0:
        raise ValueError(f"repeated {key} in one snapshot run")


def _version(prefix: str, columns: Sequence[str], valid_from: Column, valid_to: Column) -> Column:
    return F.struct(*[F.col(f"{prefix}.{c}").alias(c) for c in columns],
                    valid_from.alias("valid_from"), valid_to.alias("valid_to"))


def _apply(history: DataFrame, current: DataFrame, key: str, columns: Sequence[str],
           changed: Column, new_from: Column, close_at: Column, closes_gone: bool,
           first_from: Column, stamp: Column) -> DataFrame:
    carried = [c for c in columns]
    open_rows = history.where(F.col("valid_to").isNull())
    closed_rows = history.where(F.col("valid_to").isNotNull())
    joined = open_rows.alias("o").join(current.alias("c"),
                                       F.col(f"o.{key}") == F.col(f"c.{key}"), "full_outer")
    has_open = F.col(f"o.{key}").isNotNull()
    has_cur = F.col(f"c.{key}").isNotNull()
    is_changed = has_open & has_cur & F.coalesce(changed, F.lit(False))
    is_gone = has_open & ~has_cur
    old_closes = is_changed | (is_gone if closes_gone else F.lit(False))
    old = F.when(has_open, _version(
        "o", carried, F.col("o.valid_from"),
        F.when(old_closes, F.when(is_changed, close_at).otherwise(stamp))
         .otherwise(F.lit(None).cast("timestamp_ntz"))))
    opens = has_cur & (~has_open | is_changed)
    new = F.when(opens, _version(
        "c", carried, F.when(has_open, new_from).otherwise(first_from),
        F.lit(None).cast("timestamp_ntz")))
    versions = joined.select(F.explode(F.filter(F.array(old, new), lambda v: v.isNotNull()))
                             .alias("v")).select("v.*")
    return closed_rows.unionByName(versions)


def snapshot_check(current: DataFrame, history: DataFrame, key: str, check_cols: Sequence[str],
                   columns: Sequence[str], as_of, invalidate_hard_deletes: bool = False) -> DataFrame:
    """One run of the 'check' strategy.

    A version closes, and a new one opens at ``as_of``, when a checked column
    differs from the open version's (NULL equal to NULL); other columns alone
    make no version. With ``invalidate_hard_deletes``, a key absent from the
    current rows has its open version closed at ``as_of``; it opens a new
    version if it returns.
    """
    reject_repeated_keys(current, key)
    stamp = ntz_literal(as_of)
    changed = ~F.lit(True)
    for c in check_cols:
        changed = changed | ~F.col(f"o.{c}").eqNullSafe(F.col(f"c.{c}"))
    return _apply(history, current.select(*columns), key, columns, changed, stamp, stamp,
                  invalidate_hard_deletes, stamp, stamp)


def snapshot_timestamp(current: DataFrame, history: DataFrame, key: str, updated_at: str,
                       columns: Sequence[str], as_of) -> DataFrame:
    """One run of the 'timestamp' strategy: ``updated_at`` marks new versions.

    A first appearance opens a version from its updated_at (as_of when NULL).
    A later row whose updated_at is non-NULL and later than the open version's
    valid_from closes it at that updated_at and opens a new version from it, also
    after a version opened without one. Otherwise nothing changes, whatever the
    other columns hold.
    """
    reject_repeated_keys(current, key)
    stamp = ntz_literal(as_of)
    changed = F.col(f"c.{updated_at}").isNotNull() & (F.col(f"c.{updated_at}")
                                                      > F.col("o.valid_from"))
    new_from = F.col(f"c.{updated_at}")
    first_from = F.coalesce(F.col(f"c.{updated_at}"), stamp)
    return _apply(history, current.select(*columns), key, columns, changed, new_from, new_from,
                  False, first_from, stamp)
