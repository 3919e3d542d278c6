"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelens.sources.workspace import work_table


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node with a link to another.

    Alternates between hanging each node's larger neighbours and its smaller ones under the least of them, until only
    stars are left. Every step is a grouped minimum and a join with it, so a node with very many links is no more work
    for one task than any other. Loops, repeated links and links with a null end don't matter.
    """
    links = links.where(F.col(a) != F.col(b))
    links = work_table(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(), "links")
    seen = None
    while (now := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "component") % (1 << 31))).first())) != seen:
        seen = now
        both = links.unionAll(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        larger = both.join(least, "node").where("component > node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        joined = larger.join(least, "node")
        smaller = joined.where("component > least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        links = work_table(smaller.unionAll(least.select("node", F.col("least").alias("component"))).distinct(), "links")
    return links
