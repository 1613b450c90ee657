"""Lasting changes in yearly series: the periods that describe a series at the least cost."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_AT_ONCE = 128


def period_starts(shares: np.ndarray, totals: np.ndarray, penalties: np.ndarray, shortest: int) -> list[list[int]]:
    """Where the best periods of each series start, by dynamic programming.

    A row of ``shares`` is a series over the same years, weighted by ``totals``. A period costs its
    weighted squared distance from its mean, and its series' penalty. Equal costs go to fewer
    periods, then to earlier starts.
    """
    count, years = shares.shape
    around = shares - (shares @ totals / totals.sum())[:, None]
    sums = lambda values: np.concatenate([np.zeros((len(values), 1)), np.cumsum(values, 1)], 1)
    weight, first, second = sums(totals[None])[0], sums(around * totals), sums(around ** 2 * totals)
    # Costs that differ by rounding alone count as equal.
    each = penalties + 1e-9 * (second[:, -1] + penalties)
    best, came = np.full((count, years + 1), np.inf), np.zeros((count, years + 1), np.int64)
    best[:, 0] = 0.0
    rows = np.arange(count)
    for end in range(shortest, years + 1):
        upto = end - shortest + 1
        spread = second[:, end, None] - second[:, :upto] - (first[:, end, None] - first[:, :upto]) ** 2 / (weight[end] - weight[:upto])
        cost = best[:, :upto] + np.maximum(spread, 0.0) + each[:, None]
        came[:, end] = cost.argmin(1)
        best[:, end] = cost[rows, came[:, end]]
    starts = []
    for row in came:
        found, end = [], years
        while end:
            end = int(row[end])
            found.append(end)
        starts.append(found[::-1])
    return starts


def usage_changes(uses: DataFrame, shortest: int = 20, caution: float = 3.0) -> DataFrame:
    """``word, year, share_before, share_after``: years in which a word's share of all usage changed lastingly.

    ``uses(word, year, n)`` may repeat a word and year. Shares are those of a year's total; years without
    any use are left out. Periods have ``shortest`` or more years, and each further one must pay for
    itself: ``caution * ln(years)`` times what the share varies from one year to the next.

    The yearly totals are brought to the Spark driver, a row for each calendar year. A word travels as
    one row of its years, however often it is used.
    """
    yearly = uses.groupBy("year").agg(F.sum("n").alias("n")).orderBy("year").collect()
    years, totals = [r["year"] for r in yearly], np.array([float(r["n"]) for r in yearly])
    schema = "word string, year int, share_before double, share_after double"
    if len(years) < 2 * shortest:
        return uses.sparkSession.createDataFrame([], schema)
    at = {year: i for i, year in enumerate(years)}

    def search(batches):
        noise = 1 / totals[:-1] + 1 / totals[1:]
        for batch in batches:
            for begin in range(0, batch.num_rows, WORDS_AT_ONCE):
                part = batch.slice(begin, WORDS_AT_ONCE)
                shares = np.zeros((part.num_rows, len(years)))
                for row, used in zip(shares, part.column("used").to_pylist()):
                    for use in used:
                        row[at[use["year"]]] = use["n"]
                shares /= totals
                penalties = caution * math.log(len(years)) * (np.diff(shares, axis=1) ** 2 / noise).mean(1)
                whole = ((shares - (shares @ totals / totals.sum())[:, None]) ** 2) @ totals
                # A second period can save no more than what one period costs.
                open_rows = np.flatnonzero(whole > penalties)
                found = []
                for i, starts in zip(open_rows.tolist(), period_starts(shares[open_rows], totals, penalties[open_rows], shortest)):
                    means = [float(shares[i, a:b] @ totals[a:b] / totals[a:b].sum()) for a, b in zip(starts, [*starts[1:], len(years)])]
                    found += [(part.column("word")[i].as_py(), years[s], *pair) for s, pair in zip(starts[1:], zip(means, means[1:]))]
                columns = list(zip(*found)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.float64(), pa.float64()))],
                                                 ["word", "year", "share_before", "share_after"])

    words = (uses.groupBy("word", "year").agg(F.sum("n").alias("n")).groupBy("word")
             .agg(F.collect_list(F.struct("year", "n")).alias("used")))
    # Few bytes take long to search here, so the words are dealt over all tasks.
    return words.repartition(int(uses.sparkSession.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(search, schema)
