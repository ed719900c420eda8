"""Quality classification with hierarchical empirical Bayes over hosts and their paths.

A classifier reads each document by itself. Where it comes from says more: the documents of a path
share a quality level, paths of a host are alike, and so are hosts. Posterior means of these levels
come from grouped sums of the classifier's probabilities. A site with few documents stays close to
the level above it; a large one follows its own documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import corpus_table, let, stored
from tallyhouse.session import run_folder

_TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


@dataclass(frozen=True)
class SiteQuality:
    """Settings of the classifier and the hierarchy.

    The classifier is fitted on ``most_labelled`` labelled documents at most, chosen by hash; this
    is the only part that doesn't read everything. A document is kept from ``least_probability`` on.
    """

    most_labelled: int = 20_000
    features: int = 1 << 17
    penalty: float = 1e-4
    iterations: int = 40
    least_probability: float = 0.5


def evidence_tokens(text: Column) -> Column:
    """The distinct tokens of a text, and two that say how varied and how marked it is."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN), F.lit(0))

    def with_shape(t: Column) -> Column:
        return let(F.array_distinct(t), lambda d: F.concat(d, F.array(
            F.concat(F.lit("varied "), F.round(F.log2((F.size(d) + 1) / F.sqrt(F.size(t) + F.lit(1))))),
            F.concat(F.lit("long "), F.round(F.log2(F.size(t) + F.lit(1)))))))
    return let(tokens, with_shape)


def document_evidence(docs: DataFrame, labels: DataFrame, settings: SiteQuality) -> DataFrame:
    """``docs`` with a column ``probability`` that a document is good, judged by its text alone.

    ``labels`` holds ``doc_id`` and ``good`` (boolean). Without labelled documents of both kinds nothing
    can be learnt, and every probability is 1.
    """
    chosen = (labels.where("good IS NOT NULL").groupBy("doc_id").agg(F.min("good").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.most_labelled))
    hashing = HashingTF(numFeatures=settings.features, binary=True, inputCol="_tokens", outputCol="_features")
    tokens = evidence_tokens(F.col("text")).alias("_tokens")
    training = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                      .select(tokens, F.col("good").cast("double").alias("label")), "site-quality-training")
    if training.select("label").distinct().count() < 2:
        return docs.withColumn("probability", F.lit(1.0))
    model = LogisticRegression(
        featuresCol="_features", maxIter=settings.iterations, regParam=settings.penalty, standardization=False,
        probabilityCol="_probability", predictionCol="_prediction", rawPredictionCol="_raw").fit(
        hashing.transform(training.repartition(docs.sparkSession.sparkContext.defaultParallelism)))
    # A model fresh from training holds on to its session, which can't be sent to tasks once a query was observed there.
    path = run_folder(docs.sparkSession, "site-quality-model")
    model.save(path)
    model = LogisticRegressionModel.load(path)
    return model.transform(hashing.transform(docs.select("*", tokens))).select(
        *docs.columns, vector_to_array("_probability")[1].alias("probability"))


def _posteriors(scored: DataFrame) -> DataFrame:
    """``host``, ``path``, ``level``: the posterior share of good documents on each path.

    Shares at a level are taken as draws of a beta distribution whose mean is the level above. Its
    weight, in documents, follows from how far the groups lie apart beyond chance.
    """
    def weighted(groups: DataFrame, mean: Column) -> Column:
        """Weight of the prior by moments; 1 to 1000 documents."""
        share, n = F.col("good") / F.col("n"), F.col("n")
        chance = F.sum(mean * (1 - mean)) / F.greatest(F.sum(n * (share - mean) ** 2), F.lit(1e-9))
        spread = F.greatest(F.lit(1e-3), (F.lit(1.0) / F.greatest(chance, F.lit(1e-9)) - 1)
                            / F.greatest(F.avg("n") - 1, F.lit(1.0)))
        return groups.agg(F.least(F.lit(1000.0), F.greatest(F.lit(1.0), 1 / spread - 1)).alias("w")).first().w or 1.0

    paths = stored(scored.groupBy("host", "path").agg(
        F.sum("probability").alias("good"), F.count("*").alias("n")), "site-quality-paths")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    overall = hosts.agg((F.sum("good") + 1) / (F.sum("n") + 2)).first()[0] or 0.5
    mean = F.lit(float(overall))
    weight = weighted(hosts, mean)
    hosts = hosts.select(F.col("host").alias("of_host"),
                         ((F.col("good") + weight * mean) / (F.col("n") + weight)).alias("host_level"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
    weight = weighted(paths, F.col("host_level"))
    return paths.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), "host_level",
                        ((F.col("good") + weight * F.col("host_level")) / (F.col("n") + weight)).alias("path_level"))


def classified_documents(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                         settings: SiteQuality | None = None) -> DataFrame:
    """Judge each row of ``docs`` (``doc_id``, ``text``, and the columns named as ``host`` and ``path``).

    Returns ``doc_id``, ``probability`` (by the text alone), ``host_level``, ``path_level`` (posterior shares
    of good documents), ``posterior`` (text and path together) and ``kept``.

    In the posterior, the path's level takes the place of the overall share of good documents that
    the classifier learnt. Texts that are NULL or empty are judged by their emptiness, NULL hosts
    and paths are groups like others, and repeated rows count as often as they occur. Groups are
    summed within tasks first, so a host with a third of all documents costs no more than another.
    """
    settings = settings or SiteQuality()
    scored = stored(document_evidence(
        docs.select("doc_id", "text", F.col(host).alias("host"), F.col(path).alias("path")), labels, settings)
        .select("doc_id", "host", "path", "probability"), "site-quality-evidence")
    levels = _posteriors(scored)
    overall = scored.agg(F.avg("probability")).first()[0] or 0.5

    def log_odds(p: Column) -> Column:
        p = F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))
        return F.log(p / (1 - p))

    total = log_odds(F.col("probability")) + log_odds(F.col("path_level")) - log_odds(F.lit(float(overall)))
    return (scored.join(levels, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
            .select("doc_id", "probability", "host_level", "path_level", (1 / (1 + F.exp(-total))).alias("posterior"))
            .withColumn("kept", F.col("posterior") >= settings.least_probability))


def good_labels(labels: DataFrame) -> DataFrame:
    """Labelled documents: good are those of quality that aren't toxic."""
    return labels.select("doc_id", F.expr("quality = 1 AND coalesce(toxic, 0) = 0").alias("good"))


def documents_by_site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all documents, with sources as hosts and their languages as paths."""
    return classified_documents(corpus_table(spark, folder, "documents"),
                                good_labels(corpus_table(spark, folder, "labels")))
