"""Importance of pages in a link graph, with a guaranteed error bound."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from weft.session import scratch_path


def page_rank(edges: DataFrame, pages: DataFrame, damping: float = 0.85, error: float = 0.001) -> DataFrame:
    """``page, rank``: the chance to be on a page when following links, or jumping anywhere now and then.

    ``edges(src, dst)`` counts repeated links, ``pages(page)`` names every page once. The reader follows
    a link with probability ``damping``, and jumps from a page without links. Ranks sum to 1.

    Such jumps reach all pages alike, so they scale every rank by one factor and need no rounds of
    their own. A rank is then the sum of what arrives over paths of every length, a page's own share
    being 1. Each round extends the paths by a link, and two bounds tell how much is still to come,
    since x too much or too little at every page changes each rank by a share of at most x:

    - Arrivals below a small limit go no further; the limits of all rounds together are a part of ``error``.
    - Once every page's arrivals shrink by nearly the same factor from round to round, the rest is the
      sum of a geometric series, and the differences from that factor bound what it gets wrong.

    The links are partitioned once, by source; each round is written to the checkpoint folder.
    """
    spark = edges.sparkSession
    base = scratch_path(spark, "page-rank")
    counted = edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
    out = counted.groupBy("src").agg(F.sum("n").alias("out"))
    steps = (counted.join(out, "src").select("src", "dst", (damping * F.col("n") / F.col("out")).alias("part"))
             .repartition("src").persist(StorageLevel.MEMORY_AND_DISK))
    pages.select("page", F.lit(1.0).alias("arrived")).write.parquet(f"{base}/round=0")
    done, factor, settled = 0, damping, False
    while not settled:
        last = spark.read.schema("page bigint, arrived double").parquet(f"{base}/round={done}")
        # The limits shrink by 1% a round and add up to a fifth of the error.
        far = last.where(F.col("arrived") > 0.002 * error * 0.99 ** done).withColumnRenamed("page", "src")
        arriving = steps.join(far, "src").select(F.col("dst").alias("page"), (F.col("part") * F.col("arrived")).alias("arrived"), F.lit(0.0).alias("last"))
        found = arriving.union(last.select("page", F.lit(0.0), "arrived")).groupBy("page").agg(F.sum("arrived").alias("arrived"), F.sum("last").alias("last"))
        watch = Observation()
        (found.observe(watch, F.sum("arrived").alias("arrived"), F.sum("last").alias("last"), F.max(F.abs(F.col("arrived") - factor * F.col("last"))).alias("off"))
         .where("arrived > 0").select("page", "arrived").write.parquet(f"{base}/round={done + 1}"))
        seen = watch.get
        settled = not seen.get("arrived") or seen["off"] <= 0.2 * error * (1 - factor)
        if not settled:
            done, factor = done + 1, min(seen["arrived"] / seen["last"], damping)
    steps.unpersist()
    rounds = spark.read.option("basePath", base).schema("page bigint, arrived double, round int").parquet(*(f"{base}/round={i}" for i in range(done + 1)))
    rest = factor / (1 - factor) if seen.get("arrived") else 0.0
    total = rounds.groupBy("page").agg(F.sum(F.col("arrived") * F.when(F.col("round") == done, 1 + rest).otherwise(1.0)).alias("share"))
    whole = total.agg(F.sum("share")).first()[0]
    return total.select("page", (F.col("share") / F.lit(whole)).alias("rank"))
