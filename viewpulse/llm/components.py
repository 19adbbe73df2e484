"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of links (a, b); component is the smallest node reachable.

    Every round hangs each node's neighbours on its smallest one, first the larger neighbours, then the
    smaller ones, until nothing moves. The number of rounds grows with the logarithm of the graph, and a
    node with very many neighbours is only a key with many rows, never one task's list.
    """
    def hang(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(least.withColumnRenamed("a", "_a"), F.col("a") == F.col("_a")).drop("_a")

    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(
        "a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hang(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        small = hang(large)
        edges = staged(small.select("a", F.col("least").alias("b")).unionByName(
            small.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")).distinct(), "links")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
