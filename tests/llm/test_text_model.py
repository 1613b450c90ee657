import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from weft.llm import text_model


def log_kt(a, b):
    return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)


class SlowTree:
    """Context-tree weighting by its recursive definition."""

    def __init__(self, texts, depth):
        self.depth, self.counts, self.below = depth, defaultdict(lambda: [0, 0]), defaultdict(set)
        for t in texts:
            s = b"\xff" * depth + t + b"\xff"
            for i in range(depth, len(s)):
                for node, bit in self.path(s[i]):
                    for d in range(depth + 1):
                        self.counts[s[i - d:i], node][bit] += 1
                        if d:
                            self.below[s[i - d + 1:i], node].add(s[i - d:i])
        self.memo = {}

    def path(self, c):
        return [((256 + c) >> (8 - k), (c >> (7 - k)) & 1) for k in range(8)]

    def coded(self, context, node):
        if (context, node) not in self.memo:
            own = log_kt(*self.counts[context, node])
            deeper = sum(self.coded(c, node) for c in self.below[context, node])
            self.memo[context, node] = (own if len(context) == self.depth else np.logaddexp(own, deeper) - math.log(2)), own - deeper
        return self.memo[context, node][0]

    def log10(self, text):
        s, total = b"\xff" * self.depth + text + b"\xff", 0.0
        for i in range(self.depth, len(s)):
            for node, bit in self.path(s[i]):
                p = None
                for d in range(self.depth, -1, -1):
                    pair = self.counts.get((s[i - d:i], node), [0, 0])
                    own = (pair[bit] + 0.5) / (sum(pair) + 1)
                    if p is None:
                        p = own
                    else:
                        self.coded(s[i - d:i], node)
                        w = 1 / (1 + math.exp(-max(-700, min(700, self.memo[s[i - d:i], node][1]))))
                        p = w * own + (1 - w) * p
                total += math.log10(p)
        return total


def test_scores_match_definition(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6))) for _ in range(40)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 30))) for _ in range(60)] + [None, "", "New WORDS\x0bonly", "a" * 9000, "a a", "a a"]
    rows = [(i, t, i % 5 != 1, "x") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in text_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean, score string").drop("score").repartition(3)).collect()}
    lower = [(t or "").encode().lower() for t in texts]
    tokens = [[*t.split(), b"<end>"] for t in lower]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 != 1 for w in t)
    total = sum(counts.values())
    tree = SlowTree([t for i, t in enumerate(lower) if i % 5 != 1], text_model.DEPTH)
    for i in range(len(texts)):
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens[i]), sum(w in counts for w in tokens[i]), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens[i]))
        assert r["score"] == pytest.approx(tree.log10(lower[i]), rel=1e-5)
        assert r["bits_per_byte"] == pytest.approx(-r["score"] * math.log2(10) / (len(lower[i]) + 1))


def test_without_rows_or_training(spark):
    schema = "doc_id long, text string, train boolean"
    assert text_model.score_texts(spark.createDataFrame([], schema)).count() == 0
    row = text_model.score_texts(spark.createDataFrame([(None, "ab", None)], schema)).first()
    assert row["train_tokens"] == 0 and row["score"] == pytest.approx(24 * math.log10(0.5))
