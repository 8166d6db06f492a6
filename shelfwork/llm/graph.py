"""Connected components of a large undirected graph, by alternating star operations.

Each step points neighbours at the smallest node around them; the number of edges never
grows, and a few rounds suffice however large a component is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.tables import stored


def _point_at_least(edges: DataFrame, only_larger: bool) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("_least")).select(F.col("a").alias("_a"), F.least("_a", "_least").alias("_least"))
    met = edges.join(least, F.col("a") == F.col("_a"))
    neighbours = (met.where("b > a") if only_larger else met).select(F.col("b").alias("a"), F.col("_least").alias("b"))
    if not only_larger:
        neighbours = neighbours.unionByName(least.select(F.col("_a").alias("a"), F.col("_least").alias("b")))
    return neighbours.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the nodes of ``edges`` (a, b) that aren't the smallest."""
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        mirrored = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _point_at_least(mirrored, True).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = stored(_point_at_least(larger, False), "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
