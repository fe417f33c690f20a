"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.session import cut_lineage


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """(u, least): the smallest node linked to ``u``; edges run both ways or downwards."""
    return edges.groupBy("u").agg(F.min("v").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """(node, root): every linked node with the smallest node of its component.

    ``links`` has two columns ``u`` and ``v``.  Each round hangs the larger neighbours of a
    node below its smallest neighbour, then the smaller ones, so that trees flatten to
    stars in a number of rounds that grows with the logarithm of the longest chain.  Each
    round is a checkpointed job; only a count and a checksum reach the driver.  NULL ends
    and links from a node to itself are ignored.
    """
    edges = cut_lineage(links.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = _least_neighbour(both).select("u", F.least("u", "least").alias("least"))
        large = (both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        large = cut_lineage(large)
        least = _least_neighbour(large)
        small = large.join(least, "u")
        edges = cut_lineage(small.select(F.col("v").alias("u"), F.col("least").alias("v")).filter("u != v")
                            .unionByName(least.select("u", F.col("least").alias("v"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
