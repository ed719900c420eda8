"""Fresh integer keys for appended rows, as an identity column would give them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import shared_root


def identity_keys(df: DataFrame, key: str, start_after: int,
                  order_by: Sequence[str | Column]) -> DataFrame:
    """Number the rows start_after + 1, start_after + 2, ... in ``order_by`` order.

    No global window: the rows are range-sorted in parallel and tagged with
    their partition, the sorted copy is checkpointed (so recomputation cannot
    move a row), each partition counts its rows, and a small table of
    per-partition offsets (one row per partition) is broadcast back. The
    position inside a partition comes from ``monotonically_increasing_id``,
    whose lower 33 bits count the records of a partition.
    Give a unique ``order_by`` for keys that do not depend on partitioning;
    names sort ascending with NULLs last, Columns as they say.
    """
    shared_root(df.sparkSession)  # checkpoints go to the shared folder
    ordered = df.orderBy(*[F.col(c).asc_nulls_last() if isinstance(c, str) else c
                           for c in order_by]) \
        .withColumn("_pid", F.spark_partition_id())
    fixed = ordered.checkpoint(eager=True)
    local = fixed.withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the window runs over the partition count, not the data.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_pid")
    new_key = (F.lit(start_after).cast("long") + F.col("_offset") + F.col("_idx") + 1)
    return numbered.withColumn(key, new_key).drop("_pid", "_idx", "_offset")
