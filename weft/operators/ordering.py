"""Top-k, ranks and dense output positions without moving a whole result into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.session import materialize

ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k in ``rank_col``.

    ``order`` must be a total order for the result to be deterministic. The limit plans as
    a take-ordered operator, so only k rows per task travel; the numbering runs on those.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def number_small(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number a result already known to be small (a top-k output) 1..n in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number every row 1..n in ``order``, for results of any size.

    The rows are range-partitioned and sorted, then checkpointed so that the per-partition
    row counts and the numbering see the same partitions. A partition's offset is the sum
    of the counts before it; that table has one row per partition.
    """
    ordered = materialize(df.orderBy(*order))
    tagged = (ordered
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit((1 << ROW_BITS) - 1))))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return (numbered
            .withColumn(name, (F.col("_offset") + F.col("_row") + 1).cast("int"))
            .drop("_part", "_row", "_offset"))


def with_versions(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Number the rows of each key 1..n by ``order``, with the interval in which each is current.

    Adds ``version``, ``valid_to`` (the next row's ``order[0]``, null for the last row) and
    ``is_current``. Rows are range-sorted by key and order and checkpointed, so a hot key spreads
    over partitions. Windows run within one partition's share of a key; what lies before and
    after it comes from a table of those shares.
    """
    share = ["_part", *key]
    tagged = materialize(df.orderBy(*key, *order)).withColumn("_part", F.spark_partition_id())
    shares = tagged.groupBy(*share).agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*order)).alias("_first"))
    along = Window.partitionBy(*key).orderBy("_part")
    around = shares.select(*share, (F.sum("_n").over(along) - F.col("_n")).alias("_before"), F.lead("_first").over(along).alias("_next"))
    within = Window.partitionBy(*share).orderBy(*order)
    numbered = (tagged.withColumn("_row", F.row_number().over(within))
                .withColumn("_after", F.lead(F.struct(*order)).over(within)).join(around, share))
    after = F.coalesce("_after", "_next")
    return numbered.select(*df.columns, (F.col("_before") + F.col("_row")).alias("version"),
                           after[order[0]].alias("valid_to"), after.isNull().alias("is_current"))


def rank_by_histogram(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Competition rank from 0: for each row, the number of rows with a strictly smaller ``value``.

    ``value`` must be a count of things, such as links to a page. Counts per distinct value form a
    histogram whose running sum gives the rank. k distinct counts need at least k * (k - 1) / 2
    things, so even ten trillion links give fewer than five million histogram rows, which are
    broadcast; the ranked rows are not shuffled.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranks = hist.select(
        value, (F.sum("_n").over(Window.orderBy(value)) - F.col("_n")).alias(rank_col))
    return df.join(F.broadcast(ranks), value)
