"""Connected components of large graphs of few edges per node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.sources.scratch import stored


def _hook(edges: DataFrame, keep_smaller: bool) -> DataFrame:
    """One step: the neighbours of each node, on one side of it, move to its least neighbour."""
    both = edges if keep_smaller else edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = both.join(least, "a")
    if keep_smaller:  # a > b: the smaller neighbours and the node itself
        own = least.select("a", F.col("least").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(own)
    else:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node of the edges (a, b), a > b, is either a centre or hangs on one."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs")).unionAll(edges.select(F.col("b").alias("node"), F.lit(0).alias("hangs")))
    roles = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.min("hangs").alias("centre"))
    return roles.where("hangs > 1 or hangs = 1 and centre = 0").isEmpty()


def connected(edges: DataFrame) -> DataFrame:
    """node and its component, the least node in it, for edges (a, b) of integers.

    Nodes hang on ever smaller neighbours until every component is a star around its
    least node. A step only aggregates and joins by node, so no component is gathered in
    one place. Nodes without an edge to another node are left out.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = stored(edges, "edges")
    while not _only_stars(edges):
        edges = stored(_hook(_hook(edges, keep_smaller=False), keep_smaller=True), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
