"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.workspace import workspace


def _lowest(edges: DataFrame) -> DataFrame:
    """For each node ``a``, the smallest node it is linked to."""
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node of ``links`` (a, b).

    Every round links the neighbours of each node to the smallest of them,
    first those above the node, then those below, which halves distances.
    Links are kept in the shared checkpoint folder between rounds. Nodes
    without a link are not returned; null ends and self-links are dropped.
    """
    workspace(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = F.least("a", "low")
        edges = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), low.alias("b")).distinct()
        lowest = _lowest(edges)
        linked = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = linked.unionByName(lowest.withColumnRenamed("low", "b")).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("a"), "b")
    return edges.unionByName(roots).distinct().select(F.col("a").alias("node"), F.col("b").alias("component"))
