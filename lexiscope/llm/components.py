"""Connected components by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a node to the smallest node around it, a small-star step
every smaller one; in turn they flatten each component to a star around its smallest node. A step groups
and joins edges, and emits at most one edge per edge, so no task or row holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lexiscope.llm.corpus import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """edges from a larger node a to a smaller b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
    return linked.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def _flat(edges: DataFrame) -> bool:
    """Whether all edges from a larger node a to a smaller b form separate stars: one edge at most leads on from a node, and none from a centre."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("on"), F.lit(0).alias("centre")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("on"), F.lit(1).alias("centre")))
    return not ends.groupBy("node").agg(F.sum("on").alias("on"), F.max("centre").alias("centre")).where("on > 0 and on + centre > 1").count()


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b): (node, component), the smallest node reachable from each node, for all nodes with
    an edge to another. Repeated edges, loops and edges with a null change nothing."""
    links = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _flat(links):
        links = saved(_small_star(_large_star(links)))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
