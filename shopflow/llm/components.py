"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.plans.workspace import shared_root


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Add to each (a, b) the smallest value that a is paired with, or a itself if that is smaller."""
    return pairs.withColumn("least", F.least("a", F.min("b").over(Window.partitionBy("a"))))


def _points_to_roots(edges: DataFrame) -> bool:
    """Whether each node is either an ``a`` with a single edge or only ever a ``b``."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("below")).union(edges.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.count("*").alias("edges"))
    return not nodes.where("below > 0 AND edges > 1").count()


def connected(edges: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``edges`` (``a, b``), the root being the smallest node it is linked with.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every node points to
    its root. Steps end in a checkpoint, so a lost executor costs one step.
    """
    shared_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _points_to_roots(edges):
        both_ways = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both_ways).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        ends = F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = _to_smallest(large).select(F.inline(ends)).where("a <> b").distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
