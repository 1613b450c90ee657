"""Seeded, fixed-size sampling of row positions with replacement, and gathering the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.lcg import next_int_parts, state_after

BLOCK = 1 << 20  # generator steps per numbering block


def sample_indexes(spark: SparkSession, seed: int, n: int = 10000, bound: int = 50000) -> DataFrame:
    """``draw, line_no``: the first ``n`` values of ``java.util.Random(seed).nextInt(bound)``.

    Each generator step is one row of ``spark.range``; its state is computed directly from
    the step number. Rejected steps are rare; a step's draw number is its step number minus
    the rejections before it, counted per block and then across the per-block totals.
    """
    if n <= 0:
        return spark.createDataFrame([], "draw int, line_no bigint")
    steps = n + max(64, n // 1000)
    while True:
        gen = spark.range(0, steps).select(
            F.col("id").alias("step"), F.floor(F.col("id") / BLOCK).alias("block"))
        value, accepted = next_int_parts(state_after(seed, F.col("step") + 1), bound)
        gen = gen.select("step", "block", value.alias("v"), accepted.alias("ok"))
        rejected = gen.where(~F.col("ok")).count()
        if steps - rejected >= n:
            break
        steps = n + 2 * rejected + 64
    if rejected == 0:
        draws = gen.select(F.col("step").alias("draw"), "v")
    else:
        per_block = gen.groupBy("block").agg(F.sum(F.when(~F.col("ok"), 1).otherwise(0)).alias("r"))
        before = per_block.select(
            "block", (F.sum("r").over(Window.orderBy("block")) - F.col("r")).alias("r_before"))
        within = Window.partitionBy("block").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
        counted = gen.withColumn(
            "r_in", F.coalesce(F.sum(F.when(~F.col("ok"), 1).otherwise(0)).over(within), F.lit(0)))
        draws = (counted.where("ok").join(F.broadcast(before), "block")
                 .select((F.col("step") - F.col("r_before") - F.col("r_in")).alias("draw"), "v"))
    return draws.where(F.col("draw") < n).select(
        F.col("draw").cast("int").alias("draw"), F.col("v").cast("bigint").alias("line_no"))


def gather_lines(lines: DataFrame, indexes: DataFrame, bound: int | None = None) -> DataFrame:
    """``draw, line_no, text``: the line at each drawn position; a position drawn twice gives two rows.

    Positions lie in [0, bound), so that range is also applied to the line scan, where it
    can skip row groups. The sample side is at most ``n`` rows and is left for the planner
    to broadcast when it is small.
    """
    scan = lines.select("line_no", "text")
    if bound is not None:
        scan = scan.where((F.col("line_no") >= 0) & (F.col("line_no") < bound))
    return indexes.join(scan, "line_no").select("draw", "line_no", "text")
