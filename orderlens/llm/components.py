"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _mark(edges: DataFrame) -> tuple:
    """Changes when the set of edges does."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node in ``edges`` (a, b).

    Each round turns every node's larger neighbours, then its smaller ones, to the smallest node next to
    it. That halves long chains and ends in stars around each component's smallest node.
    """
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while mark != (now := _mark(stars)):
        mark = now
        # Edges lead from a to a smaller b.
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        lowest = lowest.select("of", F.least("of", "low").alias("low"))
        large = stars.join(lowest, F.col("b") == F.col("of")).select("a", F.col("low").alias("b")).distinct()
        below = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        small = large.join(below, F.col("a") == F.col("of")).select(
            F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e")
        )
        stars = small.select("e.a", F.col("e.low").alias("b")).where("a > b").distinct().checkpoint()
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).checkpoint()
