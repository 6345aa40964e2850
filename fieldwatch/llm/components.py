"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.llm.store import written


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step of the alternating star contraction on edges (a, b) with a > b.

    The large step links every larger neighbour of a node to the smallest one around it,
    the small step does so for the node itself and its smaller neighbours.
    """
    both = edges.union(edges.select("b", "a")) if large else edges
    least = written(both.groupBy("a").agg(F.min("b").alias("m")), "smallest-neighbour")
    least = least.withColumn("m", F.least("a", "m"))
    moved = both.join(least, "a")  # both sides are plain, so a hub's many links can be split
    if large:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return moved.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, two columns of integer ids.

    A component is named by its smallest node. The number of rounds grows with the
    logarithm of a component's size; links are kept in written tables throughout.
    """
    a, b = (F.col(f"`{name}`").cast("long") for name in links.columns)
    edges = written(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        edges = written(_star(_star(edges, large=True), large=False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
