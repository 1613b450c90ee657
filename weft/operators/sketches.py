"""Bounded-memory summaries: heavy hitters and distinct-count estimates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches that the final merge receives, however many partitions the tokens have.
MERGED_SKETCHES = 256


def heavy_hitters(tokens: DataFrame, share: float = 0.001, error: float = 0.0005) -> DataFrame:
    """``word, est_count`` for every word holding at least ``share`` of all N non-null token rows.

    Frequent-items sketches track enough words to keep each estimate at or above the true count
    and at most ``error`` * N, or (``share`` - ``error``) * N if that is less, above it. So no word
    with count < ``error`` * N is returned. Only sketches are shuffled, never the vocabulary, and
    they merge in two steps. Without tokens there are no rows.
    """
    # A sketch that tracks m words is off by 2.7 * N / m at most.
    tracked = math.ceil(4 / min(error, share - error))
    sketches = (tokens.where("word is not null").groupBy((F.spark_partition_id() % MERGED_SKETCHES).alias("part"))
                .agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"), F.count("*").alias("n")))
    # The final merge groups by a constant, since it cannot merge an empty input without groups.
    merged = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"),
                                                F.sum("n").alias("n"))
    words = merged.select("n", F.expr(f"inline(approx_top_k_estimate(sketch, {math.ceil(1 / error)}))"))
    return words.where(F.col("count") >= share * F.col("n")).select(F.col("item").alias("word"), F.col("count").alias("est_count"))


def distinct_estimate(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """One row, ``distinct_words``: a HyperLogLog++ estimate of the distinct values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias("distinct_words"))
