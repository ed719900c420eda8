"""Quality rules: simple counts, then a hashed n-gram likelihood ratio against trusted documents.

Two multinomials over hashed n-grams are counted, one over trusted documents and one over the whole
corpus. A document's score is the mean log ratio of the two over its n-grams: near or above zero
for text like the trusted one, clearly below for text that is common in the corpus but not there.
Everything is DataFrame work inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import SPACE, corpus_table, let, marked_among, stored

BUCKETS = 1 << 16
#: Expected occurrences that a bucket needs before its ratio counts at more than half.
PRIOR_COUNT = 10.0
LEAST_SCORE = -0.25
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

_SPACE_CHARS = " \t\n\x0b\f\r"
_SYMBOLS = r"[#*$%&|<>]"
_TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


def _repeated_words(hashes: Column) -> Column:
    """Words in windows of three that occur twice or more, from the words' hashes."""
    def covered(places: Column) -> Column:
        return F.aggregate(
            places, F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
            lambda total, place: F.struct((total["words"] + F.least(F.lit(3), place - total["last"])).alias("words"),
                                          place.alias("last")),
            lambda total: total["words"])

    def repeats(windows: Column) -> Column:
        # Sorted with their places, equal windows stand side by side.
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = let(pairs, lambda s: F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"])
                                             | (x["h"] == F.get(s, i + 1)["h"])))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            covered(F.sort_array(F.transform(same, lambda x: x["i"]))))

    windows = F.transform(F.slice(hashes, 1, F.size(hashes) - 2),
                          lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
    return F.when(F.size(hashes) < 4, 0).otherwise(let(windows, repeats))


def _ngrams(text: Column) -> Column:
    """Hashes of a text's tokens and of its pairs of neighbouring tokens. Runs of letters and digits
    are tokens, and so are runs of other marks."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), F.lit(0))
    return let(F.transform(tokens, lambda t: F.xxhash64(t)), lambda h: F.concat(
        h, F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1)))))


def _bucket(ngram: Column) -> Column:
    return ngram.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def mean_weight(text: Column, weights: Column) -> Column:
    """The mean of the ``weights`` of a text's n-grams, 0 for a text without tokens."""
    return let(_ngrams(text), lambda grams: F.when(F.size(grams) == 0, 0.0).otherwise(
        F.aggregate(grams, F.lit(0.0), lambda total, g: total + F.get(weights, _bucket(g))) / F.size(grams)))


def text_counts(text: Column) -> Column:
    """Base counts of a text as a struct; a NULL text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    bare = F.btrim(text, F.lit(_SPACE_CHARS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE_CHARS)) != "")
    return F.struct(
        let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            let(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).cast("long").alias("n_repeat_words")))
        .alias("words"),
        (F.length(text) - F.length(F.regexp_replace(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))


def ngram_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row, ``weights``: the log likelihood ratio of every bucket, trusted against all.

    ``trusted`` holds ``doc_id``. All of its documents are counted, and all of ``docs`` for the corpus. Buckets seen rarely are drawn towards zero.
    """
    texts = docs.select("doc_id", "text")
    chosen = stored(trusted.select(F.col("doc_id").cast(texts.schema["doc_id"].dataType)).distinct(), "trusted-documents")
    counts = (marked_among(texts, chosen, "doc_id", "trusted")
              .select(F.when(F.col("trusted"), 1).alias("trusted"), F.explode(_ngrams(F.col("text"))).alias("ngram"))
              .groupBy(_bucket(F.col("ngram")).alias("bucket")).agg(F.count("*").alias("everywhere"), F.count("trusted").alias("trusted")))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    row = F.struct("bucket", F.coalesce("everywhere", F.lit(0)).alias("e"), F.coalesce("trusted", F.lit(0)).alias("t"))
    gathered = every.join(counts, "bucket", "left").agg(
        F.array_sort(F.collect_list(row)).alias("rows"), F.sum("everywhere").alias("e"), F.sum("trusted").alias("t"))
    prior = F.lit(PRIOR_COUNT)
    return gathered.select(F.transform("rows", lambda r: F.log(
        (r["t"] + prior) / (F.coalesce(r["e"] * F.col("t") / F.col("e"), F.lit(0.0)) + prior))).alias("weights"))


def quality_verdicts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text``) by counts and by likeness to ``trusted``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than 50 words, or over half of them in repeated
    windows), ``score`` (mean log ratio, 0 for a text without tokens) and ``kept``.

    The weights are one array of fixed length that every task gets, and each row is judged where it
    is read: no text is shuffled, and neither long documents nor copies gather anywhere. Without
    trusted documents all scores are 0, which leaves the verdict to the counts.
    """
    # A constant of BUCKETS numbers, which the optimizer turns into one array literal.
    numbers = ngram_weights(docs, trusted).first().weights
    weights = F.split(F.lit(",".join(f"{x:.4f}" for x in numbers)), ",").cast("array<double>")
    judged = docs.select("doc_id", let(text_counts(F.col("text")), lambda c: F.struct(
        c["words"]["n_words"], c["words"]["word_chars"], c["n_symbols"], c["n_dup_lines"],
        c["words"]["n_repeat_words"])).alias("counts"), mean_weight(F.col("text"), weights).alias("score"))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (judged.select("doc_id", "counts.*", "score").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= LEAST_SCORE)))


def document_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all documents, with those labelled good and harmless as the trusted ones."""
    trusted = corpus_table(spark, folder, "labels").where("quality = 1 AND coalesce(toxic, 0) = 0")
    return quality_verdicts(corpus_table(spark, folder, "documents"), trusted)
