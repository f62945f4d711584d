"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterframe.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node on an edge of ``edges`` (a, b): node and root, its smallest node.

    Every round first links the larger neighbours of each node, then the smaller
    ones, to its smallest neighbour, until only stars are left; the number of
    rounds grows with the logarithm of the longest path.  Each round is written
    to the shared folder, so lineage stays short.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stage(edges, "edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        # Written before it is joined, so that Spark can split a node with very many edges.
        least = stage(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root")), "least")
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        edges = stage(edges, "edges")
        least = stage(edges.groupBy("a").agg(F.min("b").alias("root")), "least")
        linked = edges.join(least, "a")
        edges = linked.select("b", "root").where("b != root").union(linked.select("a", "root")).distinct()
        edges = stage(edges.toDF("a", "b"), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())
