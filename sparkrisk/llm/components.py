"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Tie the neighbours of every node to the least of them and the node: those
    above the node (``large``), or the node and those below it."""
    both = edges.union(edges.select("v", "u"))
    near = both if large else both.where("v < u")
    least = (both if large else near).groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    moved = (both.where("v > u") if large else near).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not large:
        moved = moved.union(least.select("u", F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node of
    ``links`` with a smaller one in reach.

    Alternates between large and small stars until nothing changes, which takes
    a number of steps in the order of the logarithm of the largest component. Hubs
    with many links are aggregated before they are shuffled, and each step ends in a
    checkpoint.
    """
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")) \
        .where("u != v").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        edges = _stars(_stars(edges, large=True), large=False).checkpoint()
