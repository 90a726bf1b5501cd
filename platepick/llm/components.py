"""Connected components of a link table, by alternating star contractions.

Every round joins links with the smallest neighbour of each node, in both
directions, until each component is a star around its smallest node. All work
is joins and grouped minima; no component is gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platepick.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has columns ``a`` and ``b``; direction, repeats, self-links and
    nulls don't matter. Returns ``node`` and ``component``, the smallest node it
    reaches; nodes without a link to another node are not returned.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    stars = checkpointed(links.where(F.col("a") != F.col("b")).select(high.alias("a"), low.alias("b")).distinct())
    before = None
    while True:
        stars = checkpointed(to_lowest_below(to_lowest_above(stars)))
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        before = state


def to_lowest_above(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it. Links hold a > b."""
    around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = around.groupBy("a").agg(F.min("b").alias("low"))
    return (around.join(lowest, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def to_lowest_below(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. Links hold a > b."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = (links.join(lowest, "a").where(F.col("b") > F.col("low"))
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
