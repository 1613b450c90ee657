import random
from collections import Counter

import pytest

from weft.llm.passages import without_repeats


def slow_spans(texts, length):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * (len(t) + 1)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        edges = [i for i in range(len(t) + 1) if gone[i] != (gone[i - 1] if i else False)]
        out.append(list(zip(edges[::2], edges[1::2])))
    return out


def texts_with_copies(seed, alphabet, n=60):
    rng = random.Random(seed)
    def fresh(k):
        return "".join(rng.choice(alphabet) for _ in range(k))
    passages = [fresh(rng.randint(190, 500)) for _ in range(6)]
    texts = ["", None, fresh(199), passages[0][:200], passages[0][:200], "x" * 700, "é" * 150, "é" * 151]
    for _ in range(n):
        t = fresh(rng.randint(0, 900))
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            a = rng.randint(0, 40)
            at = rng.randint(0, len(t))
            t = t[:at] + p[a:len(p) - rng.randint(0, 40)] + t[at:]
        texts.append(t)
        if rng.random() < 0.3:
            at = rng.randint(0, len(t))
            texts.append(t[:at] + "#" + t[at:])
        if rng.random() < 0.2:
            texts.append(t)
    return texts


@pytest.mark.parametrize("seed,alphabet", [(1, "abcdefgh ijk lmn"), (2, "ab"), (3, "naïve Σ text ")])
def test_matches_brute_force(spark, seed, alphabet):
    texts = texts_with_copies(seed, alphabet)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, kept string, block int").drop("kept")
    rows = {r["doc_id"]: r for r in without_repeats(docs.repartition(5)).collect()}
    raw = [(t or "").encode() for t in texts]
    for i, want in enumerate(slow_spans(raw, 200)):
        assert [tuple(s) for s in rows[i]["removed"]] == want, i
        edges = [0, *(p for s in want for p in s), len(raw[i])]
        assert bytes(rows[i]["kept"]) == b"".join(raw[i][a:b] for a, b in zip(edges[::2], edges[1::2]))


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
