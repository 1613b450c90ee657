"""Near-duplicate texts by SimHash fingerprints.

Links between fingerprints are found by the generalised pigeonhole principle. Correlated bits are
grouped into parts, and dynamic programming gives each part its own distance threshold, so that
the estimated number of candidates is smallest while any two fingerprints within the maximum
distance still meet in some part. Fingerprints that meet another one in a part are candidates.
They are verified through meeting points: two fingerprints differ in at most two bits exactly
when some 64-bit value lies within one bit of both. At most 65 fingerprints lie that close to one
value, so the work stays in proportion to the number of fingerprints however many are alike.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.batches import replace_column
from weft.llm.components import connected_components
from weft.session import checkpoint_root

BITS = 64
SHINGLES_AT_ONCE = 1 << 16
SLICE_BITS = 11


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of a text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased and ASCII white space splits. A text with fewer words than a shingle
    counts as one shingle; a null text or one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        n = min(SHINGLES_AT_ONCE, total - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, n), repeat(42)), "<u8", n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str, shingle_words: int = 3) -> DataFrame:
    """Replace the column ``text`` by ``fingerprint``."""
    def prepare():
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]

    return replace_column(docs, text, [T.StructField("fingerprint", T.LongType())], prepare)


def _bit_rows(values) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little")


def _summed(prints: DataFrame, counts, width: int) -> np.ndarray:
    """Sum over all fingerprints of the ``width`` numbers that ``counts`` makes of a block of bit rows."""
    def run(frames):
        total = np.zeros(width, np.int64)
        for frame in frames:
            total += counts(_bit_rows(frame["fingerprint"].to_numpy()))
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "n": total[at]})

    total = np.zeros(width)
    for row in prints.mapInPandas(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        total[row["at"]] = row["n"]
    return total


def group_bits(together: np.ndarray, parts: int) -> list[list[int]]:
    """Deal 64 bits into parts of nearly equal size, the most correlated bits into the same part.

    ``together[i, j]`` counts fingerprints with both bits set, followed by their total number.
    """
    n = max(together[-1], 1)
    share = together[:-1].reshape(BITS, BITS) / n
    p = share.diagonal()
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    alike = np.abs((share - np.outer(p, p)) / np.outer(spread, spread))
    np.fill_diagonal(alike, 0)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [max(sorted(left), key=lambda b: alike[b, sorted(left)].max())]
        while len(group) < size:
            rest = sorted(left - set(group))
            group.append(rest[int(alike[np.ix_(rest, group)].sum(1).argmax())])
        left -= set(group)
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: list[list[float]], max_distance: int) -> list[int]:
    """Thresholds, one for each part, of the least total cost among those that miss no pair.

    ``costs[i][t + 1]`` is the cost of searching part i within t bits; -1 leaves the part out. By
    the generalised pigeonhole principle the thresholds must sum to max_distance - parts + 1.
    """
    best = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t in range(-1, max_distance + 1):
                option = (cost + part[t + 1], [*chosen, t])
                if total + t not in step or option < step[total + t]:
                    step[total + t] = option
        best = step
    return best[max_distance - len(costs) + 1][1]


def _candidate_costs(prints: DataFrame, groups: list[list[int]], max_distance: int) -> list[list[float]]:
    """Estimated candidates of each part and threshold, from histograms of slices of its bits.

    A slice has ``SLICE_BITS`` bits at most, so the histograms' size does not depend on the data;
    slices are taken as independent of each other.
    """
    slices = [(k, g[i:i + SLICE_BITS]) for k, g in enumerate(groups) for i in range(0, len(g), SLICE_BITS)]
    starts = np.cumsum([0] + [1 << len(s) for _, s in slices])

    def counts(bits):
        return np.concatenate([np.bincount(bits[:, s].astype(np.int64) @ (1 << np.arange(len(s))), minlength=1 << len(s))
                               for _, s in slices])

    table = _summed(prints, counts, int(starts[-1]))
    n = max(table[:starts[1]].sum(), 1)
    chance = [np.array([1.0, 0.0, 0.0]) for _ in groups]
    for start, (k, s) in zip(starts, slices):
        h = table[start:start + (1 << len(s))] / n
        at = np.arange(len(h))
        one = sum(h[at ^ (1 << b)] for b in range(len(s)))
        two = sum(h[at ^ (1 << b) ^ (1 << c)] for b in range(len(s)) for c in range(b))
        chance[k] = np.convolve(chance[k], [h @ h, h @ one, h @ two])[:3]
    costs = []
    for group, apart in zip(groups, chance):
        probes = [n, n * len(group), n * (len(group) + 1)]
        costs.append([0.0] + [float(probes[t] + apart[:t + 1].sum() * n * n) for t in range(max_distance + 1)])
    return costs


def _meeting_points(value: Column, bits: list[int], distance: int) -> Column:
    """Keys that two values share exactly when they differ in at most ``distance`` of ``bits``."""
    masks = [1 << b if b < 63 else -(1 << 63) for b in bits]
    if distance == 0:
        return F.array(F.struct(F.lit(-1).alias("bit"), value.alias("point")))
    if distance == 1:
        return F.array(*(F.struct(F.lit(b).alias("bit"), value.bitwiseAND(F.lit(~m)).alias("point"))
                         for b, m in zip(bits, masks)))
    return F.array(*(F.struct(F.lit(-1).alias("bit"), value.bitwiseXOR(F.lit(m)).alias("point"))
                     for m in [0, *masks]))


def fingerprint_links(prints: DataFrame, max_distance: int = 2, parts: int = 2) -> DataFrame:
    """``a, b``: links that join all distinct fingerprints differing in 1 to ``max_distance`` bits.

    ``prints(fingerprint)`` holds each fingerprint once. Every link given is a link in fact or
    leads over fingerprints of which each is near the next, so components are exact.
    ``max_distance`` is 1 or 2. Two parts of 32 bits keep chance meetings rare for hundreds of
    millions of fingerprints, so that what is verified follows the number of true links.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")

    def pairs(bits):
        x = bits.astype(np.float32)
        return np.append((x.T @ x).astype(np.int64).ravel(), len(bits))

    prints = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    groups = group_bits(_summed(prints, pairs, BITS * BITS + 1), parts)
    thresholds = allocate_thresholds(_candidate_costs(prints, groups, max_distance), max_distance)
    keys = []
    for k, (group, threshold) in enumerate(zip(groups, thresholds)):
        if threshold >= 0:
            mask = sum(1 << b for b in group)
            value = F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))
            keys.append(prints.select("fingerprint", F.lit(k).alias("part"),
                                      F.inline(_meeting_points(value, group, threshold))))
    probes = reduce(DataFrame.union, keys)
    shared = (probes.groupBy("part", "bit", "point").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y"))
              .where("x <> y").select("part", "bit", "point"))
    candidates = probes.join(shared, ["part", "bit", "point"], "left_semi").select("fingerprint").distinct()
    return (candidates.select("fingerprint", F.inline(_meeting_points(F.col("fingerprint"), list(range(BITS)), max_distance)))
            .groupBy("bit", "point").agg(F.collect_list("fingerprint").alias("near")).where(F.size("near") > 1)
            .select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b").distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """``<doc_id>, fingerprint, component_id`` for every row of ``docs``.

    Texts whose fingerprints differ in at most ``max_distance`` bits are linked; component_id is
    the smallest doc_id that links lead to, the row's own included (null if all are null).
    Copies share a fingerprint and are folded before the search. Null and empty texts have
    fingerprint 0 and link like others; repeated rows stay repeated; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    marked = with_fingerprint(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), "text",
                              shingle_words).checkpoint()
    first = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected_components(fingerprint_links(first.select("fingerprint"), max_distance))
    rooted = (first.join(roots, first["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return (marked.join(named.select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("id").alias(doc_id), "fingerprint", "component_id"))
