"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrelay.session import cut_lineage


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node on an edge.

    ``edges`` has ``src`` and ``dst`` of one orderable type; loops and repeated
    edges do no harm. Each round has two steps. The large star links every
    larger neighbour of a node to the node's smallest neighbour; the small star
    does so with the smaller neighbours and the node itself. Links jump ahead
    in every round, so the number of rounds grows roughly with the logarithm of
    the longest chain. Neighbourhoods are reduced to their minimum by partial
    aggregation and never gathered. ``max_rounds``, when given, raises instead
    of returning unfinished components.
    """
    links = cut_lineage(edges.filter("src IS NOT NULL AND dst IS NOT NULL").select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("least")).distinct())
    state, rounds = None, 0
    while True:
        links = cut_lineage(_small_star(_large_star(links)))
        rounds += 1
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first()
        if now == state:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        state = now
    roots = links.select(F.col("least").alias("node")).distinct().join(
        links.filter("node <> least").select("node"), "node", "left_anti").select("node", F.col("node").alias("component"))
    return links.filter("node <> least").select("node", F.col("least").alias("component")).unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Every neighbour above a node gets the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("least").alias("node"), F.col("node").alias("least")))
    smallest = both.groupBy("node").agg(F.min("least").alias("m")).select("node", F.least("node", "m").alias("m"))
    # links run from the larger node to the smaller one, which is the node whose star this is
    return links.join(smallest.withColumnRenamed("node", "least"), "least").select("node", F.col("m").alias("least")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """The smaller neighbours of a node, and the node, get the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("least").alias("m"))
    moved = links.join(smallest, "node").select(F.col("least").alias("node"), F.col("m").alias("least"))
    return moved.unionByName(smallest.select("node", F.col("m").alias("least"))).distinct()
