"""Near-duplicate vectors by a robust-pruned proximity graph.

Vectors of one label are clustered. In every cluster a flat graph links each vector to near ones in
different directions. A vector searches its own cluster and all those whose border is so near that
a link may cross it. A greedy search starts at a cluster's medoid and at the vector itself, and
expands over everything in range; what it finds is verified by the exact cosine. Some vectors are
also compared with all others: their links tell how far from a border one must search beyond it,
and whether the graphs were searched thoroughly enough.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.components import connected_components
from weft.llm.neighbours import unit_rows, usable
from weft.session import checkpoint_root

SHARD_ROWS = 2048
SAMPLE_ROWS = 20_000
LEAST_CLUSTERS = 2
NEIGHBOURS = 24
NEAREST = 64
BEAM = 16
AUDITED = 1000
RECALL = 0.99


def cluster_centres(sample: pd.DataFrame, sizes: dict, seed: int = 5) -> dict:
    """Unit centres for each group, one for ``SHARD_ROWS`` vectors but no fewer than two, by spherical k-means."""
    centres = {}
    for key, part in sample.groupby(["label", "size"]):
        rows = unit_rows(part["vector"])
        count = min(len(rows), max(LEAST_CLUSTERS, round(sizes[key] / SHARD_ROWS)))
        means = rows[np.random.default_rng(seed).choice(len(rows), count, replace=False)]
        for _ in range(5):
            near = (rows @ means.T).argmax(1)
            for c in range(count):
                total = rows[near == c].sum(0)
                if np.linalg.norm(total) > 1e-9:
                    means[c] = total / np.linalg.norm(total)
        centres[key] = means
    return centres


def border_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """How far each row is from the border between the cluster of its nearest centre and every other one; 0 for its own."""
    near = rows @ centres.T
    own = near.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * centres[own] @ centres.T, 1e-12))
    return (near.max(1, keepdims=True) - near) / apart


def pruned_graph(rows: np.ndarray, slack: float = 1.2, seed: int = 7) -> list[np.ndarray]:
    """For each row up to ``NEIGHBOURS`` others, none of which is much nearer to one listed before it, and two more.

    Those two are next to the row along a random line. Rows that hardly differ lie side by side there,
    so that a search which meets one of them meets them all.
    """
    n = len(rows)
    rng = np.random.default_rng(seed)
    along = np.argsort(rows @ rng.standard_normal(rows.shape[1]), kind="stable")
    beside = np.empty((n, 2), np.int64)
    beside[along] = np.column_stack([np.roll(along, 1), np.roll(along, -1)])
    lists = []
    for start in range(0, n, 256):
        near = rows[start:start + 256] @ rows.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        top = np.argpartition(-near, min(NEAREST, n - 1) - 1, axis=1)[:, :NEAREST] if n > 1 else np.zeros((1, 0), np.int64)
        for i in range(len(near)):
            at = np.union1d(top[i], rng.integers(0, n, 8))
            at = rng.permutation(at[at != start + i])
            at = at[np.argsort(-near[i, at], kind="stable")]
            apart = np.sqrt(np.maximum(2 - 2 * near[i, at], 0))
            between = np.sqrt(np.maximum(2 - 2 * rows[at] @ rows[at].T, 0))
            left, kept = np.ones(len(at), bool), []
            while left.any() and len(kept) < NEIGHBOURS:
                p = int(left.argmax())
                kept.append(p)
                left &= slack * between[p] >= apart
                left[p] = False
            lists.append(np.union1d(at[kept], beside[start + i]))
    return lists


def in_range(query: np.ndarray, rows: np.ndarray, lists: np.ndarray, starts: list[int], least: float, beam: int = BEAM) -> np.ndarray:
    """Rows of cosine ``least`` or more that a greedy search reaches.

    ``lists`` has a row of neighbours for each row, filled up with ``len(rows)``. All rows in range
    are expanded at once; with none left, the nearest other row is, while it is among the ``beam``
    nearest seen.
    """
    seen = np.zeros(len(rows) + 1, bool)
    seen[-1] = True
    ahead: list[tuple[float, int]] = []
    best: list[float] = []
    found = []
    fresh = np.unique(starts)
    while True:
        close = fresh[:0]
        if len(fresh):
            seen[fresh] = True
            near = rows[fresh] @ query
            close = fresh[near >= least]
            found.append(close)
            bound = best[0] if len(best) == beam else -2.0
            for i in np.flatnonzero(near > bound).tolist():
                s = float(near[i])
                if len(best) < beam:
                    heapq.heappush(best, s)
                elif s > best[0]:
                    heapq.heapreplace(best, s)
                if s < least:
                    heapq.heappush(ahead, (-s, int(fresh[i])))
        if len(close):
            fresh = np.unique(lists[close])
        else:
            if not ahead:
                break
            s, r = heapq.heappop(ahead)
            if -s < best[0]:
                break
            fresh = lists[r]
        fresh = fresh[~seen[fresh]]
    return np.concatenate(found)


def _spanning(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """As few of the pairs as still connect what all of them do."""
    root: dict[int, int] = {}

    def top(x):
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    for a, b in pairs:
        x, y = top(a), top(b)
        if x != y:
            root[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``id, n_links, component_id, kept`` for every row of ``vectors(id, vector, label)``.

    Vectors with equal, non-null labels and a cosine of at least ``least`` are linked. n_links
    counts the other rows linked directly, component_id is the smallest id that links lead to, and
    kept tells whether it is the row's own. Null and zero vectors, and those with null or
    non-finite components, link with nothing; equal vectors are folded before the search. The
    clusters are fitted on a hash sample of about ``SAMPLE_ROWS`` vectors. A cluster with over
    twice the rows expected is split, and a vector that searches it then searches every piece. The
    searching vectors come in groups, so that no task holds all of a crowded cluster.
    About ``AUDITED`` vectors are compared with all others. While less than ``RECALL`` of their links
    is found, the search is repeated more thoroughly.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select("id", F.col("vector").cast("array<double>").alias("vector"), F.col("label").cast("string").alias("label"))
    rows = rows.withColumn("key", F.when(F.col("label").isNotNull() & usable(F.col("vector")), F.xxhash64("label", F.size("vector"), "vector")))
    folded = (rows.where("key is not null").groupBy("key")
              .agg(F.first("vector").alias("vector"), F.first("label").alias("label"), F.count("*").alias("copies"), F.min("id").alias("first"))
              .withColumn("size", F.size("vector")).checkpoint())
    sizes = {(r["label"], r["size"]): r["count"] for r in folded.groupBy("label", "size").count().collect()}
    step = max(1, sum(sizes.values()) // SAMPLE_ROWS)
    one_each = folded.groupBy("label", "size").agg(F.min_by("vector", "key").alias("vector"))
    sample = folded.where(F.pmod("key", F.lit(step)) == 0).select("label", "size", "vector").union(one_each).toPandas()
    centres = spark.sparkContext.broadcast(cluster_centres(sample, sizes) if len(sample) else {})

    chosen = folded.where(F.pmod(F.xxhash64("key"), F.lit(max(1, sum(sizes.values()) // AUDITED))) == 0).select("key", "label", "size", "vector").toPandas()
    queries = {}
    for group, part in chosen.groupby(["label", "size"]):
        unit = unit_rows(part["vector"])
        queries[group] = part["key"].to_numpy(), unit, border_distances(unit, centres.value[group])
    queries = spark.sparkContext.broadcast(queries)

    def in_parts(frames):
        for frame in frames:
            for group, whole in frame.groupby(["label", "size"]):
                for start in range(0, len(whole), 1024):
                    part = whole[start:start + 1024]
                    yield group, part, unit_rows(part["vector"])

    def compare(frames):
        for group, part, unit in in_parts(frames):
            if group in queries.value:
                keys, asked, borders = queries.value[group]
                linked = (asked @ unit.T >= least) & (keys[:, None] != part["key"].to_numpy())
                crossed = np.where(linked, borders[:, (unit @ centres.value[group].T).argmax(1)], 0).max(1)
                some = linked.any(1)
                yield pd.DataFrame({"key": keys, "links": linked @ part["copies"].to_numpy(), "crossed": crossed})[some]

    audited = (folded.mapInPandas(compare, "key long, links long, crossed double")
               .groupBy("key").agg(F.sum("links").alias("links"), F.max("crossed").alias("crossed")).checkpoint())
    crossed = audited.select("crossed").toPandas()["crossed"].to_numpy()
    furthest = float(np.quantile(crossed, (1 + RECALL) / 2, method="higher")) if len(crossed) else 0.0

    def assign(frames):
        for group, part, unit in in_parts(frames):
            # A step as long as a link, in a random direction, crosses a border further off in 1% of cases.
            reach = max(furthest, 2.33 * np.sqrt((2 - 2 * least) / group[1]))
            borders = border_distances(unit, centres.value[group])
            yield part.assign(cluster=borders.argmin(1), asks=[np.flatnonzero(x <= reach) for x in borders])

    shard = ["label", "size", "cluster", "piece"]
    placed = (folded.select("key", "vector", "label", "copies", "size")
              .mapInPandas(assign, "key long, vector array<double>, label string, copies long, size int, cluster int, asks array<int>").checkpoint())
    pieces = placed.groupBy(*shard[:3]).agg(F.ceil(F.count("*") / (2 * SHARD_ROWS)).alias("pieces")).checkpoint()

    def build(part: pd.DataFrame) -> pd.DataFrame:
        keys = part["key"].to_numpy()
        return part.assign(near=[keys[x] for x in pruned_graph(unit_rows(part["vector"]))])

    members = (placed.drop("asks").join(pieces, shard[:3]).withColumn("piece", F.pmod("key", "pieces"))
               .select(*shard, "key", "vector", "copies").groupBy(*shard)
               .applyInPandas(build, "label string, size int, cluster int, piece long, key long, vector array<double>, copies long, near array<long>").checkpoint())

    def numbers(count):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    asked = placed.select("key", "vector", "label", "size", F.explode("asks").alias("cluster"))
    groups = asked.groupBy(*shard[:3]).agg(F.ceil(F.count("*") / (8 * SHARD_ROWS)).alias("groups")).join(pieces, shard[:3]).checkpoint()
    asked = (asked.join(groups, shard[:3]).withColumn("group", F.pmod(F.xxhash64("key"), "groups"))
             .select("key", "vector", *shard[:3], "group", numbers("pieces").alias("piece")))
    members = members.join(groups, shard[:3]).select(*members.columns, numbers("groups").alias("group"))
    shard.append("group")
    beam = BEAM

    def search(here: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(here) or not len(asked):
            return pd.DataFrame({"a": [], "b": [], "n": []})
        keys, rows, copies = here["key"].to_numpy(), unit_rows(here["vector"]), here["copies"].to_numpy()
        at = {k: i for i, k in enumerate(keys.tolist())}
        near = np.full((len(here), max(1, int(here["near"].str.len().max()))), len(here), np.int64)
        for i, found in enumerate(here["near"]):
            near[i, :len(found)] = [at[x] for x in found.tolist()]
        # Rows spread over the shard help to reach dense groups that few others link to.
        entries = [int((rows @ rows.mean(0)).argmax()), *range(0, len(rows), 64)]
        counts, pairs = [], []
        for key, query in zip(asked["key"].tolist(), unit_rows(asked["vector"])):
            found = in_range(query, rows, near, [*entries, at.get(key, entries[0])], least, beam)
            found = found[keys[found] != key]
            counts.append(int(copies[found].sum()))
            pairs += [(key, k) for k in keys[found].tolist()]
            if len(pairs) > 100_000:
                pairs = _spanning(pairs)
        pairs = _spanning(pairs)
        return pd.concat([pd.DataFrame({"a": asked["key"], "b": asked["key"], "n": counts}),
                          pd.DataFrame({"a": [a for a, _ in pairs], "b": [b for _, b in pairs], "n": 0})])

    while True:
        found = (members.groupBy(*shard).cogroup(asked.groupBy(*shard))
                 .applyInPandas(search, "a long, b long, n long").checkpoint())
        counted = found.join(F.broadcast(audited), F.col("a") == F.col("key")).groupBy("key", "links").agg(F.sum("n").alias("n"))
        recall = counted.agg(F.avg(F.col("n") / F.col("links"))).first()[0]
        if recall is None or recall >= RECALL or beam > 4 * SHARD_ROWS:
            break
        beam *= 8
    roots = connected_components(found.select("a", "b")).withColumnRenamed("node", "key")
    named = (folded.select("key", "copies", "first").join(found.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n")), "key")
             .join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")))
    named = named.join(named.groupBy("root").agg(F.min("first").alias("component")), "root")
    return (rows.select("id", "key").join(named, "key", "left")
            .select("id", F.coalesce(F.col("n") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))))


def link_recall(vectors: DataFrame, found: DataFrame, every: int, least: float = 0.93) -> float:
    """Share of all true links of the vectors with an id divisible by ``every`` that ``found`` counts.

    Compares those vectors with all others by brute force; ``found`` is the result of
    ``near_duplicate_vectors``. 1 if there is no link.
    """
    rows = vectors.where("id is not null and label is not null").where(usable(F.col("vector"))).select(
        "id", "label", F.col("vector").cast("array<double>").alias("vector"))
    dot = F.aggregate(F.zip_with("vector", "other", lambda x, y: x * y), F.lit(0.0), lambda t, x: t + x)
    length = lambda c: F.sqrt(F.aggregate(c, F.lit(0.0), lambda t, x: t + x * x))
    asked = rows.where(F.col("id") % every == 0).select(F.col("id").alias("query"), "label", F.col("vector").alias("other"))
    true = (rows.join(asked, "label").where((F.col("id") != F.col("query")) & (F.size("vector") == F.size("other"))
                                           & (dot / length("vector") / length("other") >= least)).count())
    return found.where(F.col("id") % every == 0).agg(F.sum("n_links")).first()[0] / true if true else 1.0
