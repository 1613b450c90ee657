import re
from collections import defaultdict

import pytest

from weft.llm.mixing import mix_sources


def slow_targets(sizes, weights=(5, 2, 1), most=3):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while free:
        rate = left / sum(weight[s] for s in free)
        full = {s for s in free if rate * weight[s] > most * sizes[s]}
        if not full:
            return {**target, **{s: rate * weight[s] for s in free}}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= full
    return target


def test_mix_meets_targets(spark):
    rows = [(i, "word " * (i % 37), f"s{min(i % 23, 9)}" if i % 11 else None, "x") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mix_sources(docs, ["doc_id"]).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"])) and 0 <= r["copies"] <= 3
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
    want = slow_targets(sizes)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 37
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(3), ["doc_id"]).collect()))


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string"
    rows = [(1, None, "a"), (None, "", None), (2, "x y", "b"), (2, "x y", "b"), (3, "long " * 5000, "c")]
    got = mix_sources(spark.createDataFrame(rows, schema), ["doc_id"]).collect()
    assert len(got) == 5 and sum(r["size"] for r in got) == 5004
    assert mix_sources(spark.createDataFrame([], schema), ["doc_id"]).count() == 0
    assert [r["size"] for r in mix_sources(spark.createDataFrame(rows[:2], schema), ["doc_id"]).collect()] == [0, 0]
