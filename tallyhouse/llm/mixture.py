"""Mixing sources to target weights, with exact shares for every output shard.

Each source is dealt into blocks of whole documents in random order. The mix draws a number of
blocks from each source, and a splitting tree deals these draws out: a node halves its shards and
samples from the multivariate hypergeometric distribution how many draws of each source go left.
So every shard is a random sample of the whole mix, no draw is lost or dealt twice, and a shard
can work out its own share from the root without asking any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import corpus_table, stored


@dataclass(frozen=True)
class Mix:
    """How much of each source the mix takes.

    ``weights`` go to the sources in code point order, NULL last, and repeat. ``share`` is the size
    of the mix in words against that of all documents; a source is taken ``most_passes`` times at
    most. Blocks hold about ``block_words`` words and ``block_docs`` documents; a shard holds
    ``shard_blocks`` blocks.
    """

    weights: tuple[float, ...] = (3, 1, 2)
    share: float = 1.5
    most_passes: int = 2
    block_words: int = 1_000_000
    block_docs: int = 50_000
    shard_blocks: int = 32
    seed: int = 17


def targets(sizes: Sequence[int], mix: Mix) -> np.ndarray:
    """Words to take from each source: shares by weight, but at most ``most_passes`` times its size.
    What a full source leaves over is shared by weight among the others."""
    size = np.asarray(sizes, float)
    weight = np.resize(np.asarray(mix.weights, float), len(size))
    target, full = np.zeros(len(size)), size <= 0
    left = min(mix.share, mix.most_passes) * size.sum()
    while not full.all():
        target[~full] = left * weight[~full] / weight[~full].sum()
        above = ~full & (target > mix.most_passes * size)
        if not above.any():
            break
        target[above] = mix.most_passes * size[above]
        left -= target[above].sum()
        full |= above
    return target


def shard_share(draws: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First draw and number of draws of each source that one of ``shards`` shards gets."""
    first, low, high = np.zeros_like(draws), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(
            draws, int(draws.sum()) * (middle - low) // (high - low), method="marginals")
        if shard < middle:
            draws, high = left, middle
        else:
            first, draws, low = first + left, draws - left, middle
    return first, draws


def mixed_documents(docs: DataFrame, mix: Mix | None = None) -> DataFrame:
    """What the mix takes of each row of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (both of its source) and
    ``shards``: the shard of each copy that the mix holds, empty if it holds none. A source's last
    block is taken in part: its documents, in random order, are taken while they fit, so sources
    come close to their targets with whole documents. A NULL text has no words; a NULL source is a
    source. The same rows give the same mix, in whatever order they arrive; rows that repeat a
    doc_id fall into the same block.

    The driver sees one row per source. Blocks are counted by aggregation, so a source with a third
    of all documents is a larger number of blocks, not a larger task.
    """
    mix = mix or Mix()
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", words.alias("size")), "mixture-sizes")
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
                     .collect(), key=lambda r: (r.source is None, (r.source or "").encode()))
    aims = targets([r["size"] for r in sources], mix)
    table = stored(spark.createDataFrame(
        [(i, r.source, r["size"], float(t), max(1, -(-r["size"] // mix.block_words), -(-r.n // mix.block_docs)))
         for i, (r, t) in enumerate(zip(sources, aims, strict=True))],
        "source_no long, source string, source_size long, target double, n_blocks long"), "mixture-sources")
    placed = (sized.join(table, sized.source.eqNullSafe(table.source)).drop(table.source)
              .withColumn("block", F.pmod(F.xxhash64(F.lit(mix.seed), "doc_id"), "n_blocks")))

    blocks = stored(_drawn_blocks(placed, mix), "mixture-blocks")
    draws = {r.source_no: r.draws for r in blocks.groupBy("source_no").agg(
        F.sum("copies").alias("draws")).collect()}
    shards = _sharded(blocks, np.array([draws[i] for i in range(len(sources))], np.int64), mix)
    drawn = blocks.where("room is not null").select("source_no", "block", "room")
    fitting = stored(
        placed.join(drawn, ["source_no", "block"]).select("source_no", "doc_id", "size", "room")
        .groupBy("source_no").applyInPandas(_first_fit(mix.seed), "doc_id long"), "mixture-last-blocks")
    return (placed.join(shards, ["source_no", "block"], "left")
            .join(fitting.distinct().withColumn("fits", F.lit(True)), "doc_id", "left")
            .select("doc_id", "source", "size", "source_size", "target", F.expr(
                "CASE WHEN shards IS NULL THEN array() WHEN partly AND fits IS NULL "
                "THEN slice(shards, 1, size(shards) - 1) ELSE shards END").alias("shards")))


def _drawn_blocks(placed: DataFrame, mix: Mix) -> DataFrame:
    """Per block its ``place`` in its source's random order and its ``copies`` in the mix; ``room``
    is set for the block that is taken in part, to the words still wanted."""
    order = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(mix.seed), "block"), "block")
    passes = "CASE WHEN source_size > 0 THEN floor(target / source_size) ELSE 0 END"
    return (placed.groupBy("source_no", "block", "n_blocks", "source_size", "target")
            .agg(F.sum("size").alias("words"))
            .withColumn("place", F.row_number().over(order) - 1)
            .withColumn("before", F.sum("words").over(order) - F.col("words"))
            .withColumn("passes", F.expr(passes))
            .withColumn("wanted", F.expr("target - passes * source_size - before"))
            .select("source_no", "block", "place", "n_blocks",
                    F.expr("passes + IF(wanted > 0, 1, 0)").alias("copies"),
                    F.expr("IF(wanted > 0 AND wanted < words, wanted, NULL)").alias("room")))


def _sharded(blocks: DataFrame, draws: np.ndarray, mix: Mix) -> DataFrame:
    """``source_no``, ``block``, ``shards`` of its copies in order, and whether the last is ``partly``
    taken. Blocks are drawn in their random order, once per pass."""
    n = max(1, -(-int(draws.sum()) // mix.shard_blocks))

    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, count = shard_share(draws, n, int(shard), mix.seed)
                yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(draws)),
                                    "first": first, "last": first + count - 1})[count > 0]

    dealt = (blocks.sparkSession.range(n)
             .mapInPandas(shares, "shard long, source_no long, first long, last long")
             .select("source_no", "shard", F.explode(F.sequence("first", "last")).alias("draw")))
    # Blocks are numbered from 0 to their source's count of them, those without documents left out.
    present = blocks.groupBy("source_no").agg(F.count("*").alias("present"))
    return (dealt.join(present, "source_no")
            .select("source_no", "shard", F.expr("draw % present").alias("place"),
                    F.expr("draw div present").alias("pass"))
            .join(blocks, ["source_no", "place"])
            .groupBy("source_no", "block", F.expr("room IS NOT NULL").alias("partly"))
            .agg(F.array_sort(F.collect_list(F.struct("pass", "shard"))).alias("copies"))
            .select("source_no", "block", "partly", F.col("copies.shard").alias("shards")))


def _first_fit(seed: int):
    """Take documents of one block, in random order, while they fit into the room that is left."""
    def choose(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["doc_id", "size"])
        left, taken = block["room"].iloc[0] if len(block) else 0, []
        for row in np.random.default_rng(seed).permutation(len(block)):
            if block["size"].iat[row] <= left:
                left -= block["size"].iat[row]
                taken.append(block["doc_id"].iat[row])
        return pd.DataFrame({"doc_id": taken}, dtype="Int64")
    return choose


def mixed_corpus(docs: DataFrame, mix: Mix | None = None) -> DataFrame:
    """The mix itself: each taken copy of a document as a row with the columns of ``docs``, dealt to
    tasks by shard and shuffled within it. Rows that share doc_id and source are taken alike, also
    those without either."""
    mix = mix or Mix()
    taken = (mixed_documents(docs, mix).where("size(shards) > 0").dropDuplicates(["doc_id", "source"])
             .select(F.col("doc_id").alias("_doc_id"), F.col("source").alias("_source"), F.col("shards").alias("_shards")))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source"))
    copies = docs.join(taken, same).select(
        *docs.columns, F.posexplode("_shards").alias("_pass", "_shard"))
    return (copies.repartition("_shard")
            .sortWithinPartitions("_shard", F.xxhash64(F.lit(mix.seed), "doc_id", "_pass"))
            .select(*docs.columns))


def mixed_document_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the standard mix takes of every document."""
    return mixed_documents(corpus_table(spark, folder, "documents")).withColumn(
        "taken", F.col("size") * F.size("shards")).select(
        "doc_id", "size", "source_size", "target", "taken", "shards")
