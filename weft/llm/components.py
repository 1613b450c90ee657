"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``, where root is its component's smallest node.

    Alternates two star steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows. The rows never exceed the number of links,
    and a component of any shape takes a number of rounds that grows with the logarithm of its
    size. Each round is checkpointed, so a lost executor costs one round at most. Links with a
    null end, and links of a node to itself, are left out.
    """
    checkpoint_root(links.sparkSession)
    stars = (links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
             .distinct().checkpoint())
    before = None
    while True:
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(stars.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u").where("v <> m")
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        stars = (large.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .union(least).distinct().checkpoint())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        stars.select("lo", "lo").distinct())
