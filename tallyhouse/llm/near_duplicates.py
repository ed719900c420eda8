"""Near-duplicate documents by word shingles: MinHash bands, odd sketches, then full sets.

A MinHash signature summarises a document's shingle set. Equal stretches of it (bands) bring
documents together that may be alike. An odd sketch folds the same samples into a bitmap of
parities; the XOR of two sketches counts how many samples differ, which is sharpest where the
similarity is high, so it turns most chance meetings away for a few machine instructions. A second
odd sketch, of the whole set, bounds from below in how many shingles two documents differ. What is
left is decided on the full shingle sets, and links that pass join documents into components.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.shingles import mix, shingle_set
from tallyhouse.llm.tables import corpus_table, in_slices, stored

SKETCH_BITS = 512


@dataclass(frozen=True)
class NearDuplicateRule:
    """What counts as a near duplicate, and how surely the bands must find it.

    ``percent`` is the least similarity (shared shingles in 100 of all). ``miss`` bounds the chance
    that a pair exactly at that similarity shares no band, and that the sketches turn it away;
    closer pairs are missed far more rarely.
    """

    words: int = 5
    percent: int = 80
    rows: int = 6
    miss: float = 1e-5

    @cached_property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log(1 - (self.percent / 100) ** self.rows))

    @property
    def samples(self) -> int:
        return self.bands * self.rows

    @cached_property
    def most_flips(self) -> int:
        """The most sketch bits in which a true pair differs, but for a chance of ``miss``.

        Each sample of two sets differs with probability 1 - similarity and then changes two bits
        at most, so twice a high binomial quantile of differing samples bounds the XOR.
        """
        p, n, below, differ = 1 - self.percent / 100, self.samples, 0.0, 0
        while (below := below + math.comb(n, differ) * p**differ * (1 - p)**(n - differ)) \
                < 1 - self.miss:
            differ += 1
        return 2 * differ


def signatures(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, two hashes of the set, ``bands``, and the odd sketches ``sketch``
    (of the MinHash samples) and ``parity`` (of the set).

    Documents without words have ``n_shingles`` 0 and NULL for the rest.
    """
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Signer(rule)
        for batch in in_slices(it):
            rows = [hasher(shingle_set(text, rule.words)) for text in batch.column(1).to_pylist()]
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.list_(pa.int64())),
                 pa.array(columns[4], pa.list_(pa.int64())), pa.array(columns[5], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_lo", "set_hi", "bands", "sketch", "parity"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        batches, "doc_id long, n_shingles long, set_lo long, set_hi long, bands array<long>, "
                 "sketch array<long>, parity array<long>")


class _Signer:
    """The MinHash samples of a shingle set, as band keys and as an odd sketch."""

    def __init__(self, rule: NearDuplicateRule) -> None:
        rng = np.random.default_rng(7)
        self.rule = rule
        self.factors = rng.integers(0, 2**32, rule.samples, dtype=np.uint32)[:, None] | np.uint32(1)
        self.offsets = rng.integers(0, 2**32, rule.samples, dtype=np.uint32)[:, None]
        self.places = rng.integers(0, 2**64, (rule.bands, rule.rows), dtype=np.uint64) | np.uint64(1)
        self.salts = rng.integers(0, 2**64, rule.samples, dtype=np.uint64)

    def __call__(self, shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return 0, None, None, None, None, None
        high = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(self.rule.samples, 2**32 - 1, np.uint32)
        for i in range(0, len(high), 2048):
            least = np.minimum(least, (high[i:i + 2048] * self.factors + self.offsets).min(axis=1))
        samples = least.astype(np.uint64)
        bands = mix((samples.reshape(self.places.shape) * self.places).sum(axis=1) + self.places[:, 0])
        return (len(shingles), _signed(shingles.sum()), _signed(mix(shingles).sum()),
                bands.view(np.int64), _odd_sketch(mix(samples + self.salts)), _odd_sketch(shingles))


def _odd_sketch(elements: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of elements falls on it."""
    bits = (elements % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits((np.bincount(bits, minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.int64)


def _signed(x: np.uint64) -> int:
    return int(x.astype(np.int64))


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``shingles``: each document's full shingle set as 64-bit hashes."""
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(it):
            sets = [shingle_set(text, words).view(np.int64) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        batches, "doc_id long, shingles array<long>")


def near_duplicates(docs: DataFrame, rule: NearDuplicateRule | None = None) -> DataFrame:
    """Put each document of ``docs`` (``doc_id``, ``text``) into its component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links)
    and ``kept`` (whether the row is that document). One row comes back for every row given.

    - Documents with the same shingle set are one class from the start, so any number of copies
      costs one signature.
    - In a band bucket every class is compared with the smallest and the largest one, not with
      all. Where that leaves a bucket in several components, the classes outside its main
      component are compared with the others. Groups of many near copies thus need a few
      comparisons for each document, and no link that joins two components is skipped.
    - Texts that are NULL, empty or without words are linked with nothing. Rows without a doc_id
      follow the smallest doc_id with the same set, or stay alone with a NULL component. Rows that
      repeat a doc_id should repeat its text as well; all of them are then kept or none.
    """
    rule = rule or NearDuplicateRule()
    signed = stored(signatures(docs, rule), "near-duplicate-signatures")
    key = ["set_lo", "set_hi", "n_shingles"]
    worded = signed.where("n_shingles > 0")
    classes = worded.groupBy(*key).agg(F.min("doc_id").alias("class_id"))
    sketches = stored(
        worded.join(classes, [*(signed[k] == classes[k] for k in key),
                              signed.doc_id == classes.class_id], "left_semi")
        .select("doc_id", "n_shingles", "bands", "sketch", "parity").dropDuplicates(["doc_id"]),
        "near-duplicate-classes")
    components = _link_classes(docs, sketches, rule)
    homes = classes.join(components, classes.class_id == components.node, "left").select(
        *key, F.coalesce("component", "class_id").alias("component_id"))
    return (worded.join(homes, key, "left").select("doc_id", "n_shingles", "component_id")
            .union(signed.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))


def _link_classes(docs: DataFrame, sketches: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Components (``node``, ``component``) over the classes that have a near duplicate."""
    banded = sketches.select(F.explode("bands").alias("band"), "doc_id")
    buckets = (banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                          F.count("*").alias("size")).where("low < high"))
    members = stored(banded.join(buckets, "band"), "near-duplicate-buckets")
    pairs = (members.select("doc_id", F.explode(F.array("low", "high")).alias("other"))
             .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
             .where("a < b").distinct())
    # The texts are read again once, for all that may need a comparison on full sets.
    met = members.select("doc_id").distinct()
    sets = stored(shingle_sets(docs.select("doc_id", "text").join(met, "doc_id", "left_semi"), rule.words)
                  .dropDuplicates(["doc_id"]), "near-duplicate-sets")
    first = _confirmed(sets, _sketched(pairs, sketches, rule), rule)
    components = connected_components(first)

    placed = (members.where("size > 3")
              .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    main = (placed.groupBy("band", "component").agg(F.count("*").alias("n"))
            .groupBy("band").agg(F.max(F.struct("n", "component")).alias("most"),
                                 F.count("*").alias("parts"))
            .where("parts > 1").select("band", F.col("most.component").alias("main")))
    placed = stored(placed.join(main, "band").join(sketches.drop("bands"), "doc_id"),
                    "near-duplicate-mixed-buckets")
    x, y = placed.where("component <> main").alias("x"), placed.alias("y")
    rest = (x.join(y, (F.col("x.band") == F.col("y.band"))
                   & (F.col("x.component") != F.col("y.component"))
                   & ((F.col("y.component") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id")))
                   & _alike("x", "y", rule))
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
            .distinct())
    second = _confirmed(sets, rest, rule)
    if second.isEmpty():
        return components
    return connected_components(
        second.union(components.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def _alike(x: str, y: str, rule: NearDuplicateRule) -> Column:
    """Whether sizes and sketches of two classes allow the similarity asked for."""
    def flips(sketch: str) -> Column:
        words = [F.bit_count(F.col(f"{x}.{sketch}")[i].bitwiseXOR(F.col(f"{y}.{sketch}")[i]))
                 for i in range(SKETCH_BITS // 64)]
        return reduce(operator.add, words)

    small, large = (f(f"{x}.n_shingles", f"{y}.n_shingles") for f in (F.least, F.greatest))
    # Sets of similarity t differ in at most (1 - t) / (1 + t) of their joint size, and each shingle in
    # which they differ flips one bit of the parity at most.
    return ((100 * small >= rule.percent * large) & (flips("sketch") <= rule.most_flips)
            & ((100 + rule.percent) * flips("parity") <= (100 - rule.percent) * (small + large)))


def _sketched(pairs: DataFrame, sketches: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """The pairs (``a``, ``b``) whose sketches allow a link."""
    side = sketches.drop("bands")
    return (pairs.join(side.alias("x"), F.col("a") == F.col("x.doc_id"))
            .join(side.alias("y"), F.col("b") == F.col("y.doc_id"))
            .where(_alike("x", "y", rule)).select("a", "b"))


def _confirmed(sets: DataFrame, pairs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """The pairs that are alike on their full shingle sets."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .select("a", "b", (F.size("of_a") + F.size("of_b")).alias("total"),
                    F.size(F.array_intersect("of_a", "of_b")).alias("shared")))
    return stored(both.where(100 * F.col("shared") >= rule.percent * (F.col("total") - F.col("shared")))
                  .select("a", "b"), "near-duplicate-links")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 in 100 of their three-word shingles."""
    return near_duplicates(corpus_table(spark, folder, "documents"),
                           NearDuplicateRule(words=3, percent=85))
