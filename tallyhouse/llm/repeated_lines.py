"""Removing passages that occurred earlier in the corpus: of three lines or more, or of many words.

Windows of three consecutive lines are hashed and counted over all documents, and so are windows of
20 words, wherever in a line they start. Word windows start where the words' own hashes have a local
minimum, every eleventh word or so; a repeated passage has the same starts again, however its lines
are broken. Of a window that repeats, the first occurrence stays; later ones go, and windows that overlap
merge, so passages of any length are found from their windows. Everything is DataFrame work inside the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import SPACE, corpus_table, let, may_be_among, stored

WINDOW = 3
WORDS = 20
#: A word window starts at a word whose hash is the least among so many neighbours on either side.
NEIGHBOURS = 6
_SPACE_CHARS = " \t\n\x0b\f\r"
_SPACELESS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
#: A word; characters of scripts that don't part words count as one each.
_WORD = rf"(?:[{_SPACELESS}]|[^\x20\x09-\x0D{_SPACELESS}]+)"
#: Ranges that hold all characters of those scripts, and some others. They are much faster to look for than scripts.
_MAYBE_SPACELESS = r"[\u2E80-\u9FFF\uF900-\uFAFF\uFF00-\uFFEF\x{16FE0}-\x{3FFFF}]"


def line_windows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``place`` (among the lines with text), ``lines`` (their numbers in the document) and
    two hashes of every window. White space around a line doesn't count."""
    def windows(lines: Column) -> Column:
        return F.transform(F.slice(lines, 1, F.greatest(F.size(lines) - (WINDOW - 1), F.lit(0))), lambda x, i: F.struct(
            i.alias("place"),
            F.array(*(F.get(lines, i + k)["no"] for k in range(WINDOW))).alias("lines"),
            F.xxhash64(*(F.get(lines, i + k)["line"] for k in range(WINDOW))).alias("hash"),
            F.hash(*(F.get(lines, i + k)["line"] for k in range(WINDOW))).alias("check")))

    numbered = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        i.alias("no"), F.btrim(line, F.lit(_SPACE_CHARS)).alias("line"))), lambda x: x["line"] != "")
    return docs.select("doc_id", F.inline(let(numbered, windows)))


def word_windows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``place`` (the first word's number in the document) and two hashes of every word window."""
    def has_less_near(pairs: Column, x: Column, i: Column) -> Column:
        # The nearest come first: most words have a lesser one beside them, and the others then aren't looked at.
        near = (F.get(pairs, i + side * k) < x for k in range(1, NEIGHBOURS + 1) for side in (1, -1))
        return F.coalesce(reduce(or_, near), F.lit(False))

    def starts(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))
        return let(pairs, lambda p: F.filter(F.transform(p, lambda x, i: F.when(
            (i <= F.size(p) - WORDS) & ~has_less_near(p, x, i), i)), lambda i: i.isNotNull()))

    def windows(hashes: Column) -> Column:
        return F.transform(starts(hashes), lambda i: let(F.slice(hashes, i + 1, WORDS), lambda w: F.struct(
            i.alias("place"), F.xxhash64(w).alias("hash"), F.hash(w).alias("check"))))

    words = F.when(F.col("text").rlike(_MAYBE_SPACELESS), F.regexp_extract_all("text", F.lit(_WORD), F.lit(0))).otherwise(
        F.split(F.btrim("text", F.lit(_SPACE_CHARS)), SPACE))
    return docs.select("doc_id", F.inline(let(F.transform(words, lambda w: F.xxhash64(w)), windows)))


def _later_occurrences(windows: DataFrame) -> DataFrame:
    """The windows that repeat an earlier one, with that one as ``first``. "Earlier" is by doc_id, then by place."""
    key = ["hash", "check"]
    # The minimum is taken within tasks first. Once it is stored, the join back can be split at a frequent passage,
    # and windows that don't repeat needn't be moved for it.
    repeated = stored(windows.groupBy(*key).agg(
        F.min(F.struct("doc_id", *(c for c in windows.columns if c not in ("doc_id", *key)))).alias("first"),
        F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-windows")
    return may_be_among(windows.where("doc_id IS NOT NULL"), repeated, "hash").join(repeated, key).where(
        "NOT (doc_id <=> first.doc_id AND place = first.place)")


def repeated_line_numbers(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``lines``, the numbers of its lines in windows of lines that repeat an earlier one.

    A later occurrence that overlaps the first one, as in a run of equal lines, leaves that one's lines alone.
    """
    lines = F.when(F.expr("doc_id <=> first.doc_id"), F.array_except("lines", "first.lines")).otherwise(F.col("lines"))
    return (_later_occurrences(stored(line_windows(docs), "repeated-line-windows"))
            .select("doc_id", F.explode(lines).alias("line")).distinct()
            .groupBy("doc_id").agg(F.collect_list("line").alias("lines")))


def repeated_word_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``ranges``, the first and last numbers of words in word windows that repeat an
    earlier one, merged where they overlap or touch, in order. The first occurrence's own words are left alone."""
    start = F.when(F.expr("doc_id <=> first.doc_id"), F.greatest("place", F.col("first.place") + WORDS)).otherwise(
        F.col("place"))
    covered = (_later_occurrences(stored(word_windows(docs), "repeated-word-windows"))
               .select("doc_id", start.alias("start"), (F.col("place") + (WORDS - 1)).alias("last"))
               .where("start <= last"))
    document = Window.partitionBy("doc_id").orderBy("start", "last")
    before = F.max("last").over(document.rowsBetween(Window.unboundedPreceding, -1))
    return (covered.withColumn("is_new", F.coalesce(F.col("start") > before + 1, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("is_new").over(document.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("last").alias("last"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "last"))).alias("ranges")))


def _without_words(text: Column, ranges: Column) -> Column:
    """``text`` without the words in ``ranges``, which are in order and apart. Its line breaks all stay."""
    def part(words: Column, first: Column, end: Column) -> Column:
        return F.array_join(F.slice(words, first + 1, end - first), "")

    def left(words: Column) -> Column:
        kept_from = F.transform(ranges, lambda r, i: F.when(i == 0, 0).otherwise(F.get(ranges, i - 1)["last"] + 1))
        return F.concat(
            F.array_join(let(kept_from, lambda begin: F.transform(ranges, lambda r, i: F.concat(
                part(words, F.get(begin, i), r["start"]),
                F.regexp_replace(part(words, r["start"], r["last"] + 1), r"[^\n]+", "")))), ""),
            part(words, F.element_at(ranges, -1)["last"] + 1, F.size(words)))

    spaces = r"[\x20\x09-\x0D]*"
    words = F.when(text.rlike(_MAYBE_SPACELESS), F.regexp_extract_all(text, F.lit(spaces + _WORD), F.lit(0))).otherwise(
        F.regexp_extract_all(text, F.lit(spaces + r"[^\x20\x09-\x0D]+"), F.lit(0)))
    return F.concat(let(words, left), F.regexp_extract(text, spaces + r"\z", 0))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and others) without passages that occurred earlier.

    A passage goes if it has three lines with text or more, or about 50 words or more, which may start and end
    inside lines; of those, the words before the first window and after the last one stay, about six at
    either end. Shorter ones of 20 words or more go where a window lies in them.

    ``text`` keeps its other lines as they are; ``removed`` lists the numbers of those that lost words or
    were taken out, from 0, and is empty for a document that lost none. A text may become empty, and the
    row stays. NULL texts are returned unchanged. Rows that repeat a doc_id are read as one
    document's, so give each row an id of its own; rows without one stay as they are.
    """
    removed = repeated_line_numbers(docs).join(repeated_word_ranges(docs), "doc_id", "full").select(
        F.col("doc_id").alias("_doc_id"), F.coalesce("lines", F.array().cast("array<int>")).alias("_lines"),
        F.col("ranges").alias("_ranges"))
    shorter = F.when(F.col("_ranges").isNull(), F.col("text")).otherwise(_without_words(F.col("text"), F.col("_ranges")))

    def changed(before: Column, after: Column) -> Column:
        """Numbers of the lines that lost words, each with whether none are left."""
        return F.filter(F.transform(after, lambda line, i: F.when(line != F.get(before, i), F.struct(
            i.alias("no"), (F.btrim(line, F.lit(_SPACE_CHARS)) == "").alias("gone")))), lambda x: x.isNotNull())

    def result(after: Column, cut: Column) -> Column:
        # These set functions look numbers up by hash, so long documents cost no more per line than short ones.
        gone = F.array_union("_lines", F.filter(cut, lambda x: x["gone"])["no"])
        kept = F.array_except(F.transform(after, lambda _, i: i), gone)
        return F.struct(F.array_join(F.transform(kept, lambda i: F.get(after, i)), "\n").alias("text"),
                        F.array_sort(F.array_union("_lines", cut["no"])).alias("removed"))

    others = [c for c in docs.columns if c not in ("text", "removed")]
    cleaned = let(F.split(shorter, "\n"), lambda after: let(
        F.when(F.col("_ranges").isNotNull(), let(F.split("text", "\n"), lambda before: changed(before, after))).otherwise(
            F.array().cast("array<struct<no: int, gone: boolean>>")), lambda cut: result(after, cut)))
    whole = F.when(F.col("_doc_id").isNotNull(), cleaned).otherwise(
        F.struct("text", F.array().cast("array<int>").alias("removed")))
    return docs.join(removed, F.col("doc_id") == F.col("_doc_id"), "left").select(
        *others, let(whole, lambda r: r).alias("_result")).select(*others, "_result.text", "_result.removed")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without their repeated passages, with the number of lines that lost words."""
    return without_repeated_lines(corpus_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "text", "removed", F.size("removed").cast("long").alias("n_removed"))
