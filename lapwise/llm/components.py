"""Connected components of a graph held as a DataFrame of edges.

Alternates two steps until nothing changes (the large-star and small-star operations of
Kiveris et al., "Connected Components in MapReduce and Beyond"): every node hands its
larger neighbours, then its smaller ones, to the smallest node it knows. A node's smallest
neighbour comes from a partially aggregated minimum, so a hub with a third of all edges
gathers in no task, and each round's edges are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.llm.tables import stored


def _checksum(edges: DataFrame) -> tuple:
    """A number that changes when the set of edges does, summed without overflow."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
    larger = edges.where("node > component").select(F.col("component").alias("hub"), F.col("node").alias("far"))
    return larger.join(least, F.col("hub") == F.col("node")).select(F.col("far").alias("node"), F.col("least").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every edge here goes from a node to a smaller one."""
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    moved = edges.join(least, "node").where("component > least").select(F.col("component").alias("node"), F.col("least").alias("component"))
    return moved.union(least.select("node", F.col("least").alias("component")))


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable from it, for every node that has
    an edge to another.

    `edges` has columns `a` and `b` of one ordered type. Direction, repeats, loops and rows
    with a null end have no effect; a table without edges gives an empty result.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    edges = stored(edges.distinct(), "edges")
    before = _checksum(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)).distinct(), "edges")
        after = _checksum(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("component").alias("node")).distinct()
    return edges.union(roots.select("node", F.col("node").alias("component")))
