"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its smallest node.

    Alternates two steps until the edges form stars: every node links its larger
    neighbours to the smallest node it knows, then itself and its smaller
    neighbours likewise. Each step is a minimum per node, aggregated before the
    shuffle, and a join, so a node with very many neighbours needs no single
    task; the number of steps grows with the logarithm of the graph's diameter.
    """
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        large = stored(large, "edges")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        current = stored(small.where("a <> b").distinct(), "edges")
        if are_stars(current):
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b"), F.col("b")).distinct()
    )


def are_stars(edges: DataFrame) -> bool:
    """Whether every larger end ``a`` has one edge and is nobody's smaller end ``b``."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out")).union(edges.select("b", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("out").alias("edges"), F.min("out").alias("least")).where("edges > 1 OR edges = 1 AND least = 0").isEmpty()
