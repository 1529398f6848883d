"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.llm.storage import written


def _contracted(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (a, b) with a > b."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    moved = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, any order).

    A component is named by its smallest node. Edges from a node to itself only say
    that it exists. Each round writes its edges, so a lost executor costs one round;
    the number of rounds grows with the logarithm of the longest chain.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = written(edges)
    nodes = edges.select("a").union(edges.select("b")).distinct()
    current, seen = edges.where("a != b"), None
    while True:
        current = written(_contracted(current))
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = nodes.select(F.col("a").alias("node")).join(stars, "node", "left_anti")
    return stars.union(roots.select("node", F.col("node").alias("component")))
