"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.session import shared_dir


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component: rows (node, root) for every node with a smaller one in reach.

    ``edges`` has two long columns ``a`` and ``b``.  Alternating star steps:
    each node's larger neighbours, then its smaller ones, are linked to the
    smallest node it sees, until nothing changes.  Edges never grow in number,
    minima are aggregated before any shuffle, and each round is checkpointed.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        edges = small.union(least).distinct().checkpoint()
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
