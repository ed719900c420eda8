"""Reading corpus tables and keeping intermediate results where every executor sees them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import run_folder

#: What parts words: one or more of these characters, a space or U+0009 to U+000D.
SPACE = r"[\x20\x09-\x0D]+"
#: Bits of the bitmaps that tell tasks which keys may matter: 8 MiB.
FILTER_BITS = 1 << 26


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a source folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back.

    Later steps then start from files that outlive any executor, and Spark knows their size when
    it chooses a join. The folders stay until the shared root is cleaned by its owner, because the
    caller's result may still read them.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches.

    A worker holds Python copies and results of one slice at a time, so its memory doesn't grow
    with the batch size that the session sets.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def bitmap_of(keys: Column, table: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """``bucket`` and ``bits``: a bitmap of ``bits`` bits, a power of two, set where the ``keys`` (64-bit hashes) of
    ``table`` lead. It has ``bits / 32768`` rows of 4 KiB at most, whatever the table's size."""
    place = keys.bitwiseAND(F.lit(bits - 1)) + 1  # Spark numbers bits and their buckets from 1
    return table.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))


def _with_bit(df: DataFrame, members: DataFrame, key: str, how: str) -> DataFrame:
    """``df`` with ``_bit``: 1 where a bitmap of fixed size, which every task gets, may hold its ``key``."""
    place = F.xxhash64(key).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    bitmap = bitmap_of(F.xxhash64(key), members, FILTER_BITS).select(
        F.col("bucket").alias("_bucket"), F.col("bits").alias("_bits"))
    placed = df.withColumn("_place", place).join(
        F.broadcast(bitmap), F.bitmap_bucket_number("_place") == F.col("_bucket"), how)
    bit = F.bitmap_bit_position("_place").cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return placed.select(*df.columns, F.getbit(byte, bit.bitwiseAND(F.lit(7))).alias("_bit"))


def may_be_among(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is one of ``members``, and a few others.

    It saves a later join from moving all of ``df``. Only a bitmap of fixed size is broadcast. The more
    members there are, the more other rows pass, which costs work but never a row.
    """
    return _with_bit(df, members, key, "inner").where("_bit = 1").drop("_bit")


def marked_among(df: DataFrame, members: DataFrame, key: str, mark: str) -> DataFrame:
    """``df`` with the boolean ``mark``: whether its ``key`` is one of ``members``, without moving wide rows.

    A bitmap tells most keys apart. The few that it takes for members by chance are found from the keys alone.
    """
    mistaken = stored(may_be_among(df.select(key).distinct(), members, key).join(members, key, "left_anti")
                      .where(F.col(key).isNotNull()).select(F.col(key).alias("_mistaken")), "mistaken-keys")
    among = F.coalesce(F.col("_bit") == 1, F.lit(False)) & F.col("_mistaken").isNull() & F.col(key).isNotNull()
    return (_with_bit(df, members, key, "left").join(mistaken, F.col(key) == F.col("_mistaken"), "left")
            .select(*df.columns, among.alias(mark)))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column that a lambda refers to may be inlined into it and computed again for every element;
    a lambda's own argument can't.
    """
    return F.transform(F.array(value), body)[0]
