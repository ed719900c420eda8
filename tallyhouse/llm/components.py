"""Connected components of a large graph by alternating stars, one shuffle-sized step at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``) with its component's smallest node.

    Returns ``node``, ``component`` for each node that has a link to another. Every step hooks
    neighbours onto the smallest node seen, first the larger ones and then the smaller ones, until
    each node points at its component's minimum. A node's neighbours are never gathered: the
    minimum is an aggregate, joined back to the links, and adaptive execution can split that join
    at a hub. Each round is checkpointed, so a lost executor costs one round at most. Links with a
    NULL end, links of a node to itself and repeated links are ignored.
    """
    shared_root(links.sparkSession)  # names the checkpoint folder
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = _state(edges)
    while state[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        previous, state = state, _state(edges)
        if state == previous:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    """A digest of the links: equal before and after a round only when nothing moved."""
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                    F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Hook each node's larger neighbours onto its smallest neighbour (or itself)."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "u")
    # A node without a smaller neighbour is its own minimum, and its links stay as they are.
    return (edges.join(low, edges.b == low.u, "left")
            .select("a", F.coalesce("low", "b").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hook each node and its smaller neighbours onto the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    return (edges.join(low, "a")
            .select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                    .alias("e")).select("e.a", "e.b").where("a <> b").distinct())
