"""Grouping spelling variants: words one edit apart, found by asymmetric chunks of letters.

Of two words, the shorter one is cut into disjoint chunks and the longer one gives its letters at all the places
where those chunks can lie after one edit, which is within a shift of one. An edit spoils one chunk and leaves
the others whole, so such words meet in a join on what is left. The two chunks are halves of the word. As
many words share a half, the spoiled half is cut once more and its whole part joins the key, which keeps groups
of words with a common key small. Pairs that meet are confirmed by their edit distance.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import stored

LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A word counts as a variant of one that occurs so many times as often.
RATIO = 10


def word_occurrences(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id`` and ``word`` of every word of ``least_length`` letters or more in ``docs`` (``doc_id``, ``text``).

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. NULL texts have none.
    """
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(
        text, F.lit(rf"[a-zÀ-ÿ]{{{least_length},}}"), F.lit(0))).alias("word"))


def _without_quarter(word: Column, length: Column, quarter: int, longer: int) -> Column:
    """A hash of ``word`` without one quarter of a word of ``length``, which has ``longer`` more letters here."""
    middle = F.shiftright(length, 1)
    ends = [F.lit(0), F.shiftright(middle, 1), middle, F.shiftright(middle + length, 1), length]
    start, end = ends[quarter], ends[quarter + 1]
    return F.xxhash64(length, F.lit(quarter), F.substring(word, F.lit(1), start),
                      F.substring(word, end + (longer + 1), length))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``other`` and ``other_n`` for all pairs of ``words`` (distinct ``word``, ``n``) that differ by exactly
    one inserted, deleted or replaced letter. Every pair comes both ways round."""
    length = F.length("word")
    chunks = words.select(F.col("word").alias("short"), F.col("n").alias("short_n"), F.explode(F.array(*(
        _without_quarter(F.col("word"), length, quarter, 0) for quarter in range(4)))).alias("key"))
    grams = words.select(F.col("word").alias("long"), F.col("n").alias("long_n"), F.explode(F.array(*(
        _without_quarter(F.col("word"), length - longer, quarter, longer)
        for longer in (0, 1) for quarter in range(4)))).alias("key"))
    # Of two words of one length, the smaller one gives the chunks.
    pairs = (chunks.join(grams, "key")
             .where((F.length("short") < F.length("long")) | (F.col("short") < F.col("long")))
             .where(F.levenshtein("short", "long", 1) == 1)
             .select("short", "short_n", "long", "long_n").distinct())
    return pairs.select(F.inline(F.array(*(
        F.struct(F.col(word).alias("word"), F.col(other).alias("other"), F.col(f"{other}_n").alias("other_n"))
        for word, other in (("short", "long"), ("long", "short"))))))


def _roots(forms: DataFrame, largest: int) -> DataFrame:
    """``word`` and ``root``, where its ``form``, that one's form and so on lead.

    Each step is to a word at least RATIO times as frequent, so ``largest``, the highest count, bounds their
    number. A round of joins doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    steps, taken = len(str(largest)), 1
    while taken < steps:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                       "spelling-roots")
        taken *= 2
    return roots


def spelling_variants(occurrences: DataFrame, least_length: int = LEAST_LENGTH,
                      least_count: int = LEAST_COUNT) -> DataFrame:
    """Relate every word to the much more frequent one that it is probably a variant of.

    ``occurrences`` has a row with ``word`` for each time a word occurs; NULL and shorter words, and rarer ones,
    are left out. Returns a row per distinct word: ``word``, ``n`` (occurrences), ``n_near`` (other words one edit
    away), ``form`` (the most frequent of those if it occurs at least RATIO times as often, the first in
    code-point order among equals, otherwise NULL), ``form_n`` and ``root`` (where following forms leads, the word
    itself without one). An empty table gives no rows.

    Only counts of words are shuffled, summed within tasks first, never texts.
    """
    words = stored(occurrences.groupBy("word").agg(F.count("*").alias("n"))
                   .where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "spelling-words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    related = stored(
        words.join(near, "word", "left")
        .withColumn("is_variant", -F.col("best.less") >= RATIO * F.col("n"))
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                F.expr("if(is_variant, best.other, null)").alias("form"),
                F.expr("if(is_variant, -best.less, null)").alias("form_n")), "spelling-forms")
    largest = words.agg(F.max("n")).first()[0] or 0
    roots = _roots(related.where("form IS NOT NULL"), largest)
    return related.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
