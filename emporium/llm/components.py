"""Connected components of a graph of any size, found by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (the smallest node reachable) for every node of `links`, whose
    first two columns hold the ends of each link.

    Each round points every node's larger neighbours, then its smaller ones, at the smallest
    node it knows, until each component is a star around its smallest node. The rounds grow
    with the logarithm of the longest chain. Every round is stored, so no lineage builds up,
    and only a count and a checksum reach the driver. No links give no rows; links that are
    null at an end, join a node to itself or repeat an earlier one change nothing."""
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .filter(F.col("u") > F.col("v")).distinct())
    before = None
    while (now := _checksum(edges)) != before:
        before = now
        edges = _small_star(_large_star(edges))
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                 .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
                                   .distinct()))


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours now point at the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
    return stored(both.filter(F.col("v") > F.col("u")).join(least, "u")
                      .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours now point at the smallest of those neighbours."""
    least = stored(edges.groupBy("u").agg(F.min("v").alias("m")))
    return stored(edges.join(least, "u").filter(F.col("v") > F.col("m"))
                       .select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
