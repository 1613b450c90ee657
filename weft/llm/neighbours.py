"""Approximate nearest neighbours by a forest of hash prefixes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.session import checkpoint_root

HASH_BITS = 32


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and has finite components only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class PrefixForest:
    """Trees of hash strings, each kept as a sorted array.

    A bit of a string tells on which side of a random plane a vector lies. In every tree a query
    descends to its longest matching prefix; then all trees ascend together, one bit at a time,
    until vectors that share a prefix of that length with the query in some tree are enough.
    """

    def __init__(self, rows: np.ndarray, trees: int, seed: int = 11):
        planes = np.random.default_rng([seed, rows.shape[1]]).standard_normal((rows.shape[1], trees * HASH_BITS))
        self.planes, self.trees, self.rows = planes, trees, rows
        strings = self.strings(rows)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, 0)

    def strings(self, rows: np.ndarray) -> np.ndarray:
        bits = (rows @ self.planes > 0).reshape(len(rows), self.trees, HASH_BITS)
        return bits @ (np.int64(1) << np.arange(HASH_BITS - 1, -1, -1))

    def candidates(self, strings: np.ndarray, enough: int):
        """For each query's strings, the rows found when at least ``enough`` are."""
        low = np.empty((HASH_BITS + 1, *strings.shape), np.int64)
        high = np.empty_like(low)
        for depth in range(HASH_BITS + 1):
            step = np.int64(1) << (HASH_BITS - depth)
            first = strings // step * step
            for t in range(self.trees):
                low[depth, :, t] = np.searchsorted(self.sorted[:, t], first[:, t])
                high[depth, :, t] = np.searchsorted(self.sorted[:, t], first[:, t] + step)
        for q in range(len(strings)):
            met = np.zeros(len(self.rows), bool)
            reach = (high[:, q] - low[:, q]).sum(1)
            depth = int(np.flatnonzero(reach >= min(enough, len(self.rows)))[-1])
            while True:
                for t in range(self.trees):
                    met[self.order[low[depth, q, t]:high[depth, q, t], t]] = True
                if depth == 0 or np.count_nonzero(met) >= enough:
                    break
                depth -= 1
            yield np.flatnonzero(met)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = 24, share: float = 0.4,
            block_rows: int = 8192) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` vectors of largest cosine found for each query.

    ``vectors(id, vector)`` are dealt into blocks of about ``block_rows``, each with a forest of its
    own, and ``queries(id, vector)`` meet every block in groups of that size. A forest ascends until
    it has ``share`` of its block; vectors without any structure need that much for a recall of 0.9,
    since their neighbours are hardly nearer than the rest. Scores are exact, ties go to the smaller
    id, and rows with the query's own id are left out. Vectors that are null or zero, or that hold
    null or non-finite components, take no part; only vectors of one length are compared. Repeated
    rows count as vectors of their own; repeated queries as one, by the smallest vector if they differ.
    """
    checkpoint_root(vectors.sparkSession)

    def dealt(df):
        kept = df.select(F.col("id").alias("id"), F.col("vector").alias("vector")).where(F.col("id").isNotNull() & usable(F.col("vector")))
        return kept.withColumn("size", F.size("vector")), max(1, -(-kept.count() // block_rows))

    def numbers(n):
        # As wide as the hashed numbers: grouping both sides by keys of unlike width would keep them apart.
        return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))

    data, blocks = dealt(vectors)
    asked, groups = dealt(queries.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector")))
    data = data.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks))).withColumn("group", F.explode(numbers(groups)))
    asked = asked.withColumn("group", F.pmod(F.xxhash64("id", "vector"), F.lit(groups))).withColumn("block", F.explode(numbers(blocks)))

    def search(here: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(here) and len(wanted):
            rows, ids = unit_rows(here["vector"]), here["id"].to_numpy()
            sought = unit_rows(wanted["vector"])
            forest = PrefixForest(rows, trees)
            enough = max(k + 1, int(np.ceil(share * len(rows))))
            for q, (query, at) in enumerate(zip(wanted["id"], forest.candidates(forest.strings(sought), enough))):
                at = at[ids[at] != query]
                score = np.einsum("ij,j->i", rows[at], sought[q])
                best = np.lexsort((ids[at], -score))[:k]
                found.append(pd.DataFrame({"query_id": query, "id": ids[at][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = ["size", "block", "group"]
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
