"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node it is connected to.

    Alternates two steps until the edges stop changing: each node's larger neighbours are tied to the smallest
    node among its neighbours and itself, then its smaller neighbours are. What remains is one star per component,
    reached after a number of rounds that grows with the logarithm of the component's size. Rounds are
    checkpointed to the shared folder. Loops and repeated edges change nothing; a null node has no edges.
    """
    shared_root(edges.sparkSession)  # makes sure a checkpoint folder is set
    stars, before = _changed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("_least"))
        least = F.least("a", "_least")
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), least.alias("b")).distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("_least"))
        small = large.join(nearest, "a")
        small = small.select(F.col("b").alias("a"), F.col("_least").alias("b")).where("a <> b").unionByName(nearest.toDF("a", "b"))
        stars, now = _changed(small)
        if now == before:
            break
        before = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _changed(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct edges, checkpointed, and a mark that changes with them."""
    edges = edges.distinct().checkpoint()
    return edges, tuple(edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())
