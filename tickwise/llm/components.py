"""Connected components of a link table by alternating stars, without gathering links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.shared import written


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to its smallest neighbour or itself: the larger ones, or the others."""
    both = links.select("a", "b")
    if larger:
        both = both.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = both.join(least, "a")
    moved = tied.where("b > a") if larger else tied
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return out.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of the links (a, b): the smallest node that its links reach.

    Each round halves the depth of what is left, so the number of rounds grows
    with its logarithm. Links of a node to itself are ignored.
    """
    links = links.where("a != b").select("a", "b").distinct()
    seen = None
    while True:
        links = written(_star(_star(links, True), False), "stars")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    tops = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
