"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. The first three drop rows, the fourth
mixes sources (a document may then occur twice, or not at all), and the last one returns token
sequences. Stages before the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.exact_duplicates import exact_duplicates
from tallyhouse.llm.mixture import mixed_corpus
from tallyhouse.llm.near_duplicates import near_duplicates
from tallyhouse.llm.packing import packed_sequences
from tallyhouse.llm.site_quality import classified_documents, good_labels
from tallyhouse.llm.tables import corpus_table, stored


def _without_rejected(docs: DataFrame, verdicts: DataFrame, job: str) -> DataFrame:
    """``docs`` but for the rows whose doc_id has a verdict against it. Rows without a doc_id stay."""
    rejected = stored(verdicts.where("NOT kept").select("doc_id"), job)
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents, judged by text and by where they come from."""
    labels = good_labels(corpus_table(spark, sf_dir, "labels"))
    return _without_rejected(docs, classified_documents(docs, labels), "pipeline-bad-documents")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of equal texts."""
    return _without_rejected(docs, exact_duplicates(docs), "pipeline-exact-copies")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80% of shared five-word shingles."""
    return _without_rejected(docs, near_duplicates(docs), "pipeline-near-copies")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its weight, up to twice, in shuffled shards."""
    return mixed_corpus(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 1024 tokens."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``, each one's result stored before the next begins."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
