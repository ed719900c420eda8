"""Mining phrases of up to four words that hold together, from counts in a burst trie.

Each task counts phrases in a shallow trie over word ids with hash containers below. A container that grows large
bursts: its phrases move one word deeper, into containers of their own. When a task holds too many phrases, whole
containers leave it, each as a run of rows in order. Runs meet again in partitions by the first words of their
phrases, where they are merged into counts of the whole corpus.

Most phrases of a corpus occur once. So phrases are first counted by hash alone, in packed runs of a few bytes for
each, and only those whose hash is frequent enter the trie. Tasks know these from a bitmap of fixed size. Hashes that
meet by chance cost work but change no count.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.shingles import mix
from tallyhouse.llm.tables import FILTER_BITS, bitmap_of, corpus_table, in_slices, stored

LONGEST = 4
#: Times that a phrase must occur.
LEAST_COUNT = 30
#: A phrase is dropped if a longer one holds it in so many percent of its places.
COVERED_PERCENT = 80
PHRASES_PER_LANGUAGE = 2000
NO_LANGUAGE = "und"
SCORE_SCALE = 2_000_000

#: Phrases in a container before it bursts, and phrases or word ids that a task holds before containers leave it.
CONTAINER_SIZE, TRIE_SIZE = 1 << 12, 1 << 18
#: Hashes in a run, and the bits that tell its bucket and its place there.
RUN_KEYS, BUCKET_BITS, PLACE_BITS = 1 << 21, 12, 32
#: Where the second part of a hash begins that is looked up in the bitmap of frequent ones.
SECOND_PART = 18
#: Bytes of text that are split into words at a time.
BLOCK_BYTES = 1 << 20
#: Groups in which a language's phrases are ranked before the best of all groups are.
RANKED_GROUPS = 64

_MARKS = b".,;:!?\n\x0b\x0c\r"
_IS_MARK = np.isin(np.arange(256), list(_MARKS))
_IS_SPACE = _IS_MARK | np.isin(np.arange(256), list(b" \t"))
_SPACED = bytes(32 if space else byte for byte, space in enumerate(_IS_SPACE))

Phrase = tuple[int, ...]


class PhraseTrie:
    """Counts of phrases, each a language's id and the ids of its words."""

    def __init__(self) -> None:
        self.containers: dict[Phrase, dict[Phrase, int]] = defaultdict(dict)
        self.burst: set[Phrase] = set()
        self.size = 0

    def add(self, phrase: Phrase, times: int = 1) -> None:
        depth = 2
        while depth < len(phrase) and phrase[:depth] in self.burst:
            depth += 1
        path, rest = phrase[:depth], phrase[depth:]
        container = self.containers[path]
        if rest in container:
            container[rest] += times
            return
        container[rest] = times
        self.size += 1
        if len(container) > CONTAINER_SIZE:
            self.burst.add(path)
            self.containers[path] = {(): container.pop(())} if () in container else {}
            for rest, times in container.items():
                self.containers[path + rest[:1]][rest[1:]] = times

    def shrink(self, size: int) -> Iterator[tuple[Phrase, int]]:
        """Take out the largest containers until ``size`` phrases are left at most."""
        for path in sorted(self.containers, key=lambda path: -len(self.containers[path])):
            if self.size <= size:
                break
            container = self.containers.pop(path)
            self.size -= len(container)
            yield from ((path + rest, times) for rest, times in sorted(container.items()))


class Words:
    """Numbers for the distinct words that a task meets, with a hash of each."""

    def __init__(self) -> None:
        self.number: dict[bytes, int] = defaultdict(count().__next__)
        self.hashes = np.zeros(0, np.uint64)

    def split(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of a text's words, and for each whether the next one belongs to the same piece."""
        words = np.fromiter(map(self.number.__getitem__, text.translate(_SPACED).split()), np.int64)
        data = np.frombuffer(text, np.uint8)
        space = np.concatenate(([True], _IS_SPACE[data]))
        piece = np.cumsum(_IS_MARK[data])[space[:-1] & ~space[1:]]
        new = list(self.number)[len(self.hashes):] if len(self.number) > len(self.hashes) else []
        self.hashes = np.concatenate([self.hashes, mix(np.fromiter(map(zlib.crc32, new), np.uint64, len(new)))])
        return words, np.append(piece[1:] == piece[:-1], False)[:len(words)]

    def phrases(self, lang: int, text: bytes) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """A text's words, and for each width where its phrases begin and their hashes, with the language."""
        words, joined = self.split(text)
        hashes, at = self.hashes[words], np.arange(len(words))
        keys = mix(hashes ^ mix(self.hashes[lang:lang + 1]))
        found = [(at, keys)]
        for width in range(1, LONGEST):
            longer = joined[at + width - 1]
            at = at[longer]
            keys = mix(keys[longer] * np.uint64(3) + hashes[at + width])
            found.append((at, keys))
        return words, [(at, keys >> np.uint64(64 - BUCKET_BITS - PLACE_BITS)) for at, keys in found]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, bytes]]:
    """Languages and lower-cased texts of them, put together or cut at marks to about BLOCK_BYTES."""
    waiting: dict[str, list[bytes]] = defaultdict(list)
    sizes: Counter = Counter()
    for batch in in_slices(batches):
        for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            start, text = 0, (text or b"").lower()
            while len(text) - start > BLOCK_BYTES:
                ends = [end for mark in _MARKS if (end := text.find(mark, start + BLOCK_BYTES)) >= 0]
                if not ends:
                    break
                yield lang.encode(), text[start:min(ends)]
                start = min(ends)
            waiting[lang].append(text[start:])
            sizes[lang] += len(text) - start
            if sizes[lang] > BLOCK_BYTES:
                yield lang.encode(), b"\n".join(waiting.pop(lang))
                del sizes[lang]
    for lang, texts in waiting.items():
        yield lang.encode(), b"\n".join(texts)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))


def _run(keys: list[np.ndarray]) -> pa.RecordBatch:
    """The distinct hashes with their counts, packed by bucket."""
    distinct, times = np.unique(np.concatenate(keys), return_counts=True)
    ends = np.searchsorted(distinct, np.arange(1 << BUCKET_BITS, dtype=np.uint64) + np.uint64(1) << np.uint64(PLACE_BITS))
    places, times = distinct.astype("<u4").tobytes(), times.astype("<u4").tobytes()
    cuts = list(zip([0, *(4 * ends[:-1]).tolist()], (4 * ends).tolist(), strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(range(len(cuts)), pa.int32()), pa.array([places[a:b] for a, b in cuts], pa.binary()),
         pa.array([times[a:b] for a, b in cuts], pa.binary())], names=["bucket", "places", "times"])


def frequent_keys(docs: DataFrame) -> DataFrame:
    """``key``: the hash of every phrase of up to LONGEST words that occurs LEAST_COUNT times or more."""
    def count_runs(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held = Words(), [np.zeros(0, np.uint64)]
        for lang, text in _blocks(it):
            held += [keys for _, keys in words.phrases(words.number[lang], text)[1]]
            if sum(map(len, held)) > RUN_KEYS:
                yield _run(held)
                held = [np.zeros(0, np.uint64)]
            if len(words.number) > TRIE_SIZE:
                words = Words()
        yield _run(held)

    def merge_runs(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((bucket.as_py(), places.as_py(), times.as_py()) for batch in it for bucket, places, times in zip(*batch.columns))
        for bucket, runs in groupby(rows, lambda row: row[0]):
            places, times = (np.frombuffer(b"".join(column), "<u4") for column in list(zip(*runs, strict=True))[1:])
            distinct, which = np.unique(places, return_inverse=True)
            frequent = distinct[np.bincount(which, times, len(distinct)) >= LEAST_COUNT]
            yield pa.RecordBatch.from_arrays([pa.array(frequent.astype(np.int64) + (bucket << PLACE_BITS))], names=["key"])

    runs = _texts(docs).mapInArrow(count_runs, "bucket int, places binary, times binary")
    return runs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(merge_runs, "key long")


def phrase_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of phrases in ``docs`` (``lang``, ``text``).

    All phrases of up to LONGEST words that occur LEAST_COUNT times or more are there, and some rarer ones. The empty
    phrase stands for all words of its language.
    """
    # Two parts of a hash are looked up, each in its half of the bitmap. With one alone, rare phrases that pass by
    # chance would grow with the square of the corpus.
    low = F.lit(FILTER_BITS - 1)
    keys = frequent_keys(docs).select(F.explode(F.array(
        F.col("key").bitwiseAND(low), F.shiftright("key", SECOND_PART).bitwiseAND(low) + FILTER_BITS)).alias("key"))
    bits = bytearray(2 * FILTER_BITS // 8)
    for bucket, piece in bitmap_of(F.col("key"), keys, 2 * FILTER_BITS).collect():
        bits[(bucket - 1) * len(piece):bucket * len(piece)] = piece
    known = docs.sparkSession.sparkContext.broadcast(bytes(bits))

    def is_set(places: np.ndarray) -> np.ndarray:
        bits = np.frombuffer(known.value, np.uint8)
        return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def is_known(keys: np.ndarray) -> np.ndarray:
        low = np.uint64(FILTER_BITS - 1)
        found = is_set(keys & low)
        found[found] = is_set((keys[found] >> np.uint64(SECOND_PART) & low) + np.uint64(FILTER_BITS))
        return found

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, trie = Words(), PhraseTrie()
        for lang, text in _blocks(it):
            lang_id = words.number[lang]
            numbers, phrases = words.phrases(lang_id, text)
            trie.add((lang_id,), len(numbers))
            for width, (at, keys) in enumerate(phrases, 1):
                at = at[is_known(keys)]
                found = Counter(zip(*(numbers[at + i].tolist() for i in range(width))))
                for phrase, times in found.items():
                    trie.add((lang_id, *phrase), times)
            if len(words.number) > TRIE_SIZE:
                yield from _runs(trie.shrink(0), list(words.number))
                words, trie = Words(), PhraseTrie()
            elif trie.size > TRIE_SIZE:
                yield from _runs(trie.shrink(TRIE_SIZE // 2), list(words.number))
        yield from _runs(trie.shrink(0), list(words.number))

    runs = _texts(docs).mapInArrow(batches, "lang string, phrase string, n long")
    # Phrases that differ in their last word only meet in one partition; a longer common start would gather too many.
    prefix = F.substring_index("phrase", " ", LONGEST - 1)
    return (runs.withColumn("prefix", prefix).repartition("lang", "prefix")
            .groupBy("lang", "prefix", "phrase").agg(F.sum("n").alias("n")).drop("prefix"))


def _runs(phrases: Iterable[tuple[Phrase, int]], names: list[bytes]) -> Iterator[pa.RecordBatch]:
    rows = [[], [], []]
    for phrase, times in phrases:
        rows[0].append(names[phrase[0]])
        rows[1].append(b" ".join([names[word] for word in phrase[1:]]))
        rows[2].append(times)
        if len(rows[0]) == 1 << 14:
            yield _batch(rows)
            rows = [[], [], []]
    yield _batch(rows)


def _batch(rows: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows[0], pa.binary()).cast(pa.string()), pa.array(rows[1], pa.binary()).cast(pa.string()),
                                       pa.array(rows[2], pa.int64())], names=["lang", "phrase", "n"])


def _width(phrase: str) -> Column:
    return F.size(F.split(phrase, " "))


def _scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """``candidates`` with ``l``, ``r`` and ``score`` of the cut that scores lowest."""
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), F.posexplode(F.sequence(
        F.lit(1), _width("phrase") - 1)).alias("_", "k"), (_width("phrase")).alias("width")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - width)").alias("rest"))
    sides = [counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(side))
             for part, side in (("first", "l"), ("rest", "r"))]
    score = F.expr(f"(cast({SCORE_SCALE} as decimal(7, 0)) * cast(a as decimal(19, 0))) div (l + r)")
    return (cuts.join(sides[0], ["lang", "first"]).join(sides[1], ["lang", "rest"])
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def _covered(candidates: DataFrame) -> DataFrame:
    """``lang`` and ``phrase`` of those that a longer candidate holds in most of their places."""
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda width: F.transform(
        F.sequence(F.lit(1), F.size("words") - width + 1),
        lambda start: F.array_join(F.slice("words", start, width), " "))))
    longest = (candidates.where(_width("phrase") > 2).withColumn("words", F.split("phrase", " "))
               .select("lang", F.explode(inner).alias("phrase"), "n")
               .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    return candidates.join(longest, ["lang", "phrase"]).where(
        100 * F.col("longer") >= COVERED_PERCENT * F.col("n")).select("lang", "phrase")


def collocations(docs: DataFrame, per_language: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The phrases of two to four words whose parts occur together most, for every language of ``docs``.

    ``docs`` has ``lang`` (NULL: ``und``) and ``text`` (NULL: empty). A-Z are lower-cased; marks and line breaks end
    phrases. Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its occurrences, LEAST_COUNT or more), ``l`` and
    ``r`` (those of its two parts, cut where they hold together least), ``n`` (words of the language) and ``score``,
    2,000,000 * a / (l + r) rounded down. Phrases mostly found inside a longer one are dropped. Ties in score go to
    the higher count, then to the first phrase in byte order. Repeated rows count again; an empty table gives no rows.
    """
    counts = stored(phrase_counts(docs).where((F.col("n") >= LEAST_COUNT) | (F.col("phrase") == "")), "phrases")
    totals = counts.where("phrase = ''").select("lang", "n")
    candidates = counts.where(_width("phrase") > 1)
    scored = stored(_scored(candidates, counts).join(_covered(candidates), ["lang", "phrase"], "left_anti"),
                    "phrases-scored")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_GROUPS)).alias("group")
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order)))
    best = best.where(F.col("rank") <= per_language).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return best.where(F.col("rank") <= per_language).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of all documents."""
    return collocations(corpus_table(spark, folder, "documents"))
