"""Mixing sources to target weights, by hash thresholds and built-in functions only.

Each document has a fixed hash. Words are summed by source and leading hash bits; the bucket in
which a source's running sum crosses its budget is refined by the following bits, all other
buckets are settled. The result is one threshold for each source, and choosing documents is a
filter on their hash: nothing is sorted, and a rerun chooses the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.session import checkpoint_root

BUCKET_BITS = 10
LEVELS = 3


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _targets(totals: DataFrame, weights: list[float], max_repeat: int) -> DataFrame:
    """``source, source_size, target`` from one row for each source.

    A source's target is its weight times a common rate, at most ``max_repeat`` times its size.
    The rate is the first, in the order in which sources reach that limit, at which all later
    ones stay below it.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    filling = Window.orderBy("limit_rate", F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                        (F.row_number().over(order) - 1) % len(weights) + 1))
    rated = (weighted.withColumn("limit_rate", max_repeat * F.col("source_size") / F.col("weight"))
             .withColumn("rate", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum(max_repeat * F.col("source_size")).over(before), F.lit(0)))
                         / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))))
    rate = F.min(F.when(F.col("rate") <= F.col("limit_rate"), F.struct("limit_rate", "rate"))).over(everything)["rate"]
    return rated.select("source", "source_size",
                        F.least(F.coalesce(rate, F.lit(0.0)) * F.col("weight"),
                                (max_repeat * F.col("source_size")).cast("double")).alias("target"))


def _bucket(level: int) -> Column:
    return F.shiftrightunsigned("point", 64 - BUCKET_BITS * level)


def plan_mix(measured: DataFrame, weights: list[float], max_repeat: int = 3) -> DataFrame:
    """``source, source_size, target, copies, cut``: how often and up to which hash to take each source.

    ``measured(source, size, point)`` has a row for each document. All documents of a source are
    taken ``copies`` times, those whose leading hash bits are below ``cut`` once more. Sources,
    null last, take the weights in turn by code point. The mix is as large as the input.
    """
    totals = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = (_targets(totals, weights, max_repeat)
            .withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
            .withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
            .withColumn("cut", F.lit(0).cast("long")).checkpoint())
    for level in range(1, LEVELS + 1):
        p = plan.select(F.col("source").alias("s"), "cut", "budget")
        inside = measured.join(p, F.col("source").eqNullSafe(F.col("s")) & (_bucket(level - 1) == F.col("cut"))) \
            if level > 1 else measured
        sums = inside.groupBy("source", _bucket(level).alias("b")).agg(F.sum("size").alias("n"))
        running = Window.partitionBy("source").orderBy("b")
        crossing = (sums.withColumn("upto", F.sum("n").over(running))
                    .join(p, F.col("source").eqNullSafe(F.col("s")))
                    .where("upto > budget").groupBy("source")
                    .agg(F.min(F.struct("b", "n", "upto")).alias("hit")).withColumnRenamed("source", "s"))
        # The last level's bucket is taken whole if that comes nearer to the budget than leaving it.
        last = (F.col("hit.upto") - F.col("budget") < F.col("budget") - F.col("hit.upto") + F.col("hit.n")).cast("long") \
            if level == LEVELS else F.lit(0)
        plan = (plan.join(crossing, F.col("source").eqNullSafe(F.col("s")), "left")
                .select("source", "source_size", "target", "copies",
                        F.coalesce(F.col("budget") - F.col("hit.upto") + F.col("hit.n"), F.lit(0.0)).alias("left_over"),
                        F.coalesce(F.col("hit.b") + last, F.shiftleft(F.col("cut") + 1, BUCKET_BITS)).alias("cut"))
                .withColumnRenamed("left_over", "budget").checkpoint())
    return plan.drop("budget")


def mix_sources(docs: DataFrame, key: list[str], source: str = "source", text: str = "text",
                weights: tuple[float, ...] = (5, 2, 1), max_repeat: int = 3) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times the mix takes a row.

    ``key`` names the columns whose hash, with the text's, decides; rows equal in them share one
    fate. Null texts have size 0; null is a source of its own. Existing columns with the names
    of the added ones are replaced.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("size", "source_size", "target", "copies")
    size, point = word_count(F.col(text)), F.xxhash64(*key, text)
    measured = docs.select(F.col(source).alias("source"), size.alias("size"), point.alias("point")).checkpoint()
    plan = plan_mix(measured, list(weights), max_repeat).select(
        F.col("source").alias("_mix_source"), "source_size", "target", F.col("copies").alias("_mix_copies"), F.col("cut").alias("_mix_cut"))
    extra = (F.shiftrightunsigned(point, 64 - BUCKET_BITS * LEVELS) < F.col("_mix_cut")).cast("long")
    return (docs.withColumn("size", size).join(plan, F.col(source).eqNullSafe(F.col("_mix_source")), "left")
            .withColumn("copies", F.col("_mix_copies") + extra)
            .drop("_mix_source", "_mix_copies", "_mix_cut"))
