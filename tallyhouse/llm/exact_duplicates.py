"""Exact duplicates by polynomial fingerprints that combine, confirmed chunk by chunk.

A text's fingerprint is its bytes read as the digits of a number, modulo two primes. The
fingerprint of ``left + right`` follows from those of the parts: shift the left one by the right
one's length and add. So chunks of a huge document are hashed side by side and combined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import SPACE, corpus_table, in_slices, may_be_among, stored

#: Both primes and the base fit 31 bits, so a product fits 64; a chunk's sum of them does as well.
PRIMES = np.array([2**31 - 1, 2**31 - 19], np.uint64)
BASE = 1_000_003
CHUNK_BYTES = 4096
#: Bytes compared at a time when equal fingerprints are confirmed.
COMPARED_BYTES = 16_384

_POWERS = np.array([[pow(BASE, CHUNK_BYTES - 1 - i, int(p)) for i in range(CHUNK_BYTES)]
                    for p in PRIMES], np.uint64)


def combine(left: np.ndarray, right: np.ndarray, right_bytes: int) -> np.ndarray:
    """The fingerprint of two texts in a row, from the fingerprints of each."""
    shift = np.array([pow(BASE, right_bytes, int(p)) for p in PRIMES], np.uint64)
    return (left * shift + right) % PRIMES


def fingerprint(text: bytes) -> np.ndarray:
    """Both residues of a text. Chunks are hashed at once, then halves are combined repeatedly."""
    if not text:
        return np.zeros(2, np.uint64)
    digits = np.zeros(-(-len(text) // CHUNK_BYTES) * CHUNK_BYTES, np.uint64)
    digits[-len(text):] = np.frombuffer(text, np.uint8)  # leading zeros don't change a number
    digits[-len(text):] += np.uint64(1)
    hashes = digits.reshape(-1, CHUNK_BYTES) @ _POWERS.T % PRIMES
    width = CHUNK_BYTES
    while len(hashes) > 1:
        if len(hashes) % 2:
            hashes = np.concatenate([np.zeros((1, 2), np.uint64), hashes])
        hashes = combine(hashes[::2], hashes[1::2], width)
        width *= 2
    return hashes[0]


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``fingerprint``, ``n_bytes`` and ``text_sha256`` of the text, white space
    runs replaced by one space and NULL read as empty."""
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(it):
            texts = batch.column(1).to_pylist()
            prints = [int(high) << 31 | int(low) for high, low in map(fingerprint, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.int64()), pa.array(map(len, texts), pa.int64()),
                 batch.column(2)], names=["doc_id", "fingerprint", "n_bytes", "text_sha256"])

    text = normalised(docs)
    return text.select("doc_id", text.text.cast("binary"), F.sha2("text", 256)).mapInArrow(
        batches, "doc_id long, fingerprint long, n_bytes long, text_sha256 string")


def normalised(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` as it is compared."""
    return docs.select("doc_id", F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " ").alias("text"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) whose texts are equal but for white space.

    Returns a row per row given: ``doc_id``, ``keep_id`` (the smallest doc_id of the group),
    ``group_size``, ``kept`` and ``text_sha256``. NULL counts as an empty text. Rows without a
    doc_id are copies of any row with one; rows that repeat a doc_id are kept or dropped together.

    Only fingerprints are shuffled for all documents, pre-aggregated by task. Texts move only where
    fingerprints meet, and a bitmap of fixed size keeps back nearly all others before the join: of each chunk of a group, the smallest and the largest text are
    aggregated, and they are the same exactly if all are. Should different texts ever share a
    fingerprint, their group is told apart by the texts' SHA-256.
    """
    prints = stored(fingerprints(docs), "exact-duplicate-fingerprints")
    groups = _grouped(prints.withColumn("part", F.lit("")))
    shared = groups.where("group_size > 1 and keep_id is not null")
    members = stored(prints.join(shared, ["fingerprint", "n_bytes"])
                     .select("doc_id", "keep_id").distinct(), "exact-duplicate-members")
    differing = stored(_differing(docs, members), "exact-duplicate-collisions")
    parted = (prints.join(shared.join(differing, "keep_id", "left_semi")
                          .select("fingerprint", "n_bytes", F.lit(True).alias("differs")),
                          ["fingerprint", "n_bytes"], "left")
              .withColumn("part", F.when(F.col("differs"), F.col("text_sha256")).otherwise("")))
    if differing.isEmpty():
        parted = prints.withColumn("part", F.lit(""))
    else:
        groups = _grouped(parted)
    return (parted.join(groups, ["fingerprint", "n_bytes", "part"])
            .select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"),
                    "text_sha256"))


def _grouped(prints: DataFrame) -> DataFrame:
    return prints.groupBy("fingerprint", "n_bytes", "part").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def _differing(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``keep_id`` of the groups in which some chunk of the texts isn't the same everywhere."""
    # Bytes are cut out where they lie; characters would be counted from the start of the text for each chunk.
    text = F.col("text").cast("binary")
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length("text"), F.lit(1)), F.lit(COMPARED_BYTES))
    chunks = F.transform(starts, lambda start: F.struct(
        start.alias("start"), F.substring(text, start, F.lit(COMPARED_BYTES)).alias("chunk")))
    return (normalised(may_be_among(docs, members, "doc_id")).join(members, "doc_id")
            .select("keep_id", F.inline(chunks))
            .groupBy("keep_id", "start").agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
            .where("least <> most").select("keep_id").distinct())


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_duplicates(corpus_table(spark, folder, "documents"))
