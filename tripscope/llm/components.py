"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.session import materialize


def _contract(edges: DataFrame) -> DataFrame:
    """One round: link all larger neighbours, then all smaller ones, to the least neighbour.

    Joins on the node keep a hub's links splittable over tasks; only the
    least neighbour of each node is aggregated.
    """
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    large = (both.where(F.col("dst") > F.col("src")).join(least, "src")
             .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())
    lowest = large.groupBy("src").agg(F.min("dst").alias("least"))
    down = large.join(lowest, "src")
    return (down.where(F.col("dst") != F.col("least")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
            .unionByName(lowest.select("src", F.col("least").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node with a link to another.

    ``links``: pairs ``src, dst`` of long ids in any order, repeats allowed.
    Every round is written to the shared folder, so a lost executor costs one
    round at most; the rounds grow with the logarithm of the longest chain.
    """
    edges = materialize(
        links.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        edges = materialize(_contract(edges), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
