"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``src``, ``dst``) that has a link to another.

    A component is named by its smallest node.  In each round every node tells
    its neighbours the smallest node among them, and those become the new
    edges, until each component is a star around its smallest node.  There are
    never more edges than at the start plus one per node, and rounds grow with
    the logarithm of the longest path.  Self-loops, repeated edges and edges
    with a null end add nothing.  Needs the session's checkpoint folder.
    """
    def oriented(rows: DataFrame) -> DataFrame:
        ends = F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
        return rows.dropna().select(*ends).filter("src > dst").distinct()

    stars, before = oriented(edges.select("src", "dst")).checkpoint(), None
    checksum = F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
    while (state := stars.agg(F.count("*"), checksum).first()) != before:
        before = state
        both = stars.union(stars.select("dst", "src"))
        lowest = both.groupBy("src").agg(F.min("dst").alias("low")).select(
            "src", F.least("src", "low").alias("low"))
        told = both.join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        stars = oriented(told.union(lowest.toDF("src", "dst"))).checkpoint()
    nodes = stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.union(stars.select("dst", "dst").distinct())
