import pytest

from weft.operators.sampling import gather_lines, sample_indexes
from weft.plans import titles


def java_next_ints(seed: int, n: int, bound: int) -> list[int]:
    """Plain-Python version of java.util.Random(seed).nextInt(bound), called n times."""
    mask = (1 << 48) - 1
    state = ((seed & ((1 << 64) - 1)) ^ 0x5DEECE66D) & mask
    out = []
    while len(out) < n:
        state = (state * 0x5DEECE66D + 0xB) & mask
        r = state >> 17
        if bound & (bound - 1) == 0:
            out.append((bound * r) >> 31)
            continue
        v = r % bound
        if r - v + bound - 1 < (1 << 31):
            out.append(v)
    return out


@pytest.mark.parametrize("seed, first, last, total, distinct", [
    (1, [48985, 14588, 41847, 20313, 14254], 17959, 250287739, 9052),
    (8, [2364, 26956, 14930, 31021, 10372], 35626, 251356321, 9071)])
def test_known_sample_vectors(spark, seed, first, last, total, distinct):
    draws = [r.line_no for r in sample_indexes(spark, seed).orderBy("draw").collect()]
    assert len(draws) == 10000 and draws[:5] == first and draws[-1] == last
    assert sum(draws) == total and len(set(draws)) == distinct


@pytest.mark.parametrize("seed, n, bound", [(-42, 500, 1024), (123456789012, 300, 7), (8, 2000, 1 << 30),
                                            (3, 1000, (1 << 30) + 1)])
def test_matches_plain_python_generator(spark, seed, n, bound):
    got = [r.line_no for r in sample_indexes(spark, seed, n, bound).orderBy("draw").collect()]
    assert got == java_next_ints(seed, n, bound)


def test_large_bound_rejections_are_skipped(spark):
    # A bound just above 2^30 rejects about half of all steps.
    got = sample_indexes(spark, 5, 3000, (1 << 30) + 3).orderBy("draw").collect()
    assert [r.draw for r in got] == list(range(3000))
    assert [r.line_no for r in got] == java_next_ints(5, 3000, (1 << 30) + 3)


def test_gather_keeps_repeats_and_drops_misses(spark):
    lines = spark.createDataFrame([(0, "zero"), (1, "one"), (2, "two")], "line_no bigint, text string")
    idx = spark.createDataFrame([(0, 2), (1, 2), (2, 9), (3, 0)], "draw int, line_no bigint")
    got = sorted(tuple(r) for r in gather_lines(lines, idx, bound=10).collect())
    assert got == [(0, 2, "two"), (1, 2, "two"), (3, 0, "zero")]


def test_sampled_top_words_brute_force(spark, sf001):
    lines = {r.line_no: r.text for r in spark.read.parquet(f"{sf001}/titles.parquet").collect()}
    stop = {r.word for r in titles.stop_word_list(spark, sf001).collect()}
    tokens = {r.line_no: [] for r in []}
    for r in titles.title_tokens(spark, sf001).collect():
        tokens.setdefault(r.line_no, []).append(r.word)
    counts: dict[str, int] = {}
    for pos in java_next_ints(1, 10000, 50000):
        if pos in lines:
            for w in tokens.get(pos, []):
                if w not in stop:
                    counts[w] = counts.get(w, 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.word, r["count"]) for r in titles.sampled_title_top_words(spark, sf001).orderBy("rank").collect()]
    assert got == want
