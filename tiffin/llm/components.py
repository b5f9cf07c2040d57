"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.session import shared_folder


def _near_lowest(pairs: DataFrame) -> DataFrame:
    """Each (node, near) with the lowest of the node and its neighbours.

    A node with very many neighbours meets a single row here, a join that Spark
    splits when it is skewed.
    """
    lowest = pairs.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
    return pairs.join(lowest, "node")


def _round(edges: DataFrame) -> DataFrame:
    """Move edges (a > b) toward the smallest vertex of their component."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
    larger = _near_lowest(both).where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near"))
    smaller = _near_lowest(larger.distinct())
    moved = smaller.select(F.explode(F.array("node", "near")).alias("a"), F.col("low").alias("b"))
    return moved.where("a <> b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every vertex has one edge down, to a vertex that has none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    sums = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return sums.where("down > 1 or (down = 1 and up = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every vertex of ``edges`` (a, b: long).

    ``component`` is the smallest vertex that can be reached. Direction,
    repeats and self-loops do not matter; rows with a null are ignored. Edges are
    written to the shared folder after each round, and the number of rounds grows
    with the logarithm of a component's width.
    """
    shared_folder(edges.sparkSession)
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while not _settled(edges):
        edges = _round(edges).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
