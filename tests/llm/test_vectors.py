import numpy as np
import pytest
from pyspark import TaskContext

from weft.llm import neighbours, vector_links

NAN, INF = float("nan"), float("inf")


def planted(rng, n, size=16):
    rows = list(rng.standard_normal((n, size)))
    for group in range(6):
        centre = rng.standard_normal(size)
        rows += [centre + 0.1 * rng.standard_normal(size) for _ in range(4 ** (group % 4 + 1) // 2)]
    return [[float(x) for x in r] for r in rows] + [[float(x) for x in rows[0]]] * 3


ODD = [None, [0.0] * 16, [NAN] + [1.0] * 15, [INF] + [1.0] * 15, [None] + [1.0] * 15, []]


def cosines(vectors):
    rows = np.array(vectors)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows @ rows.T


@pytest.mark.parametrize("shard_rows", [2048, 60])
def test_links_match_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_links, "SHARD_ROWS", shard_rows)
    vectors = planted(np.random.default_rng(2), 150)
    labels = [i % 11 % 2 for i in range(len(vectors))]
    rows = [(i, v, l, 0) for i, (v, l) in enumerate(zip(vectors, labels))]
    rows += [(1000 + i, v, 0, 0) for i, v in enumerate(ODD)] + [(2000, vectors[0], None, 0)]
    df = spark.createDataFrame(rows, "id long, vector array<double>, label int, n_links int")
    got = {r["id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_links.near_duplicate_vectors(df).collect()}
    linked = (cosines(vectors) >= 0.93) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(linked, False)
    root = np.arange(len(vectors))
    for _ in root:
        root = np.minimum(root, np.where(linked, root, len(root)).min(1))
    if shard_rows == 2048:
        assert all(got[i] == (linked[i].sum(), root[i], root[i] == i) for i in range(len(vectors)))
    assert sum(got[i][0] for i in range(len(vectors))) >= 0.9 * linked.sum()
    assert all(got[i] == (0, i, True) for i in [*range(1000, 1000 + len(ODD)), 2000])
    assert vector_links.link_recall(df, vector_links.near_duplicate_vectors(df), 3) >= 0.9
    assert vector_links.near_duplicate_vectors(df.limit(0)).count() == 0


def test_links_across_many_clusters(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "SHARD_ROWS", 10)
    monkeypatch.setattr(vector_links, "SAMPLE_ROWS", 200)
    rng = np.random.default_rng(3)
    one = rng.standard_normal((600, 64))
    rows = np.concatenate([one, one + 0.37 * rng.standard_normal(one.shape)])
    df = spark.createDataFrame([(i, [float(x) for x in v], 0) for i, v in enumerate(rows)], "id long, vector array<double>, label int")
    assert vector_links.link_recall(df, vector_links.near_duplicate_vectors(df), 1) >= 0.98


def test_no_task_holds_a_crowded_cluster(spark, monkeypatch):
    def few(vectors):
        assert TaskContext.get() is None or len(vectors) <= 150
        return neighbours.unit_rows(vectors)

    monkeypatch.setattr(vector_links, "SHARD_ROWS", 10)
    monkeypatch.setattr(vector_links, "unit_rows", few)
    base = np.random.default_rng(8).standard_normal(16)
    df = spark.createDataFrame([(i, [float(x) for x in base * 2.0 ** (i - 150)], 0) for i in range(300)], "id long, vector array<double>, label int")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = vector_links.near_duplicate_vectors(df).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(got) == 300 and {(r["n_links"], r["component_id"]) for r in got} == {(299, 0)}


def test_nearest_recall_and_exact_scores(spark):
    vectors = planted(np.random.default_rng(4), 800)
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate([*vectors, *ODD])], "id long, vector array<double>, rank int")
    got = neighbours.nearest(df, df.where("id % 20 = 0"), block_rows=300).collect()
    true = cosines(vectors)
    hits = asked = 0
    for q in range(0, len(vectors), 20):
        rows = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
        assert all(abs(r["score"] - true[q, r["id"]]) < 1e-12 and r["id"] != q for r in rows)
        assert [(-r["score"], r["id"]) for r in rows] == sorted((-r["score"], r["id"]) for r in rows)
        fifth = sorted(np.delete(true[q], q))[-5]
        hits += sum(r["score"] >= fifth - 1e-12 for r in rows)
        asked += 5
    assert hits >= 0.9 * asked


def test_every_query_meets_every_block(spark):
    rng = np.random.default_rng(9)
    df = spark.createDataFrame([(i, [float(x) for x in rng.standard_normal(8)]) for i in range(500)], "id long, vector array<double>")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = neighbours.nearest(df, df.where("id % 5 = 0"), block_rows=40, share=1.0).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    true = cosines([r["vector"] for r in df.orderBy("id").collect()])
    want = {(q, k + 1, int(i)) for q in range(0, 500, 5) for k, i in enumerate([i for i in np.argsort(-true[q]) if i != q][:5])}
    assert {(r["query_id"], r["rank"], r["id"]) for r in got} == want


def test_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 2.0]), (3, [0.0, 0.0])], "id long, vector array<float>")
    assert [(r["rank"], r["id"]) for r in neighbours.nearest(df, df.where("id = 0")).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert neighbours.nearest(df.limit(0), df).count() == 0


def test_repeated_queries_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 9)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    asked = spark.createDataFrame([rows[0], rows[0], (1, [9.0, 9.0])], "id long, vector array<double>")
    got = neighbours.nearest(vectors, asked, share=1.0).orderBy("rank").collect()
    assert [(r["rank"], r["id"]) for r in got] == [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6)]
