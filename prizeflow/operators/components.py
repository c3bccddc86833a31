"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each linked node can reach.

    Returns ``node`` and ``component`` for every node but the smallest of each
    component. Every step hangs the neighbours of a node on the smallest of them, first
    the larger ones, then the smaller ones; the links halve in depth until they are
    stars. Minima are aggregated before they are shuffled, so a node with very
    many links is no single task's work. Links with a null end are left out.
    """
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct()
    )
    edges, before = stored(edges, "links"), None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component") % (1 << 31))).first()
        if mark == before or not mark[0]:
            return edges
        before = mark
        both = edges.union(edges.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("low"))
        least = least.withColumn("low", F.least("low", "node"))
        larger = (
            both.where("component > node").join(least, "node")
            .select(F.col("component").alias("node"), F.col("low").alias("component")).distinct()
        )
        least = larger.groupBy("node").agg(F.min("component").alias("low"))
        smaller = larger.join(least, "node").where("component != low").select("component", "low")
        edges = stored(smaller.union(least).toDF("node", "component").distinct(), "links")
