"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``src``, ``dst``); a component is named by its smallest node.

    In each round every node tells its neighbours the smallest node among them,
    and those become the new edges, until each component is a star around its
    smallest node. Rounds grow with the logarithm of the longest path. Self-loops
    and repeated edges do no harm; nodes with a null end are left out.
    """
    oriented = lambda rows: rows.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).filter("src > dst").distinct()
    stars, before = oriented(edges).checkpoint(), None
    while (state := stars.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = stars.union(stars.select("dst", "src"))
        lowest = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
        told = both.join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        stars = oriented(told.union(lowest)).checkpoint()
    return stars.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(stars.select("dst", "dst").distinct())
