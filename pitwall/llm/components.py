"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; root is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands the smallest
    node it knows first to its larger, then to its smaller neighbours.  Both keep what
    is connected connected, and the links end as one star around each smallest
    node after about log2 of the longest path.  Each step writes its links to
    the shared checkpoint folder, so a lost executor costs one step at most.
    Links from a node to itself are ignored; without links the result is empty.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    now, before = signature(stars), None
    while now != before:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        wide = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = wide.groupBy("node").agg(F.min("root").alias("least"))
        joined = wide.join(least, "node")
        up = joined.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = up.union(least.select("node", F.col("least").alias("root"))).distinct().checkpoint()
        now, before = signature(stars), now
    return stars.union(stars.select("root", "root").distinct())


def signature(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)
