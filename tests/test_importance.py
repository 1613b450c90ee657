import random

import numpy as np
import pytest

from weft.operators.importance import page_rank


def exact_ranks(edges, pages):
    """Solve the linear equations of the ranks."""
    at = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    moves = np.zeros((n, n))
    for a, b in edges:
        moves[at[b], at[a]] += 1
    out = moves.sum(0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    return dict(zip(pages, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


def funnel():
    """Many pages lead over a long path to one page, so that its rank arrives late."""
    return [(i, 1000) for i in range(200)] + [(1000 + i, 1001 + i) for i in range(12)]


def made_up_links():
    rng = random.Random(6)
    edges = [(rng.randrange(40), min(rng.randrange(60), rng.randrange(60))) for _ in range(150)]
    return edges + edges[:30] + [(3, 3), (70, 71), (71, 70), (72, 72)]


@pytest.mark.parametrize("edges", [funnel(), made_up_links(), []])
def test_within_a_thousandth_of_the_exact_ranks(spark, edges):
    pages = sorted({p for e in edges for p in e} | {500})
    got = {r["page"]: r["rank"] for r in page_rank(spark.createDataFrame(edges, "src long, dst long"),
                                                   spark.createDataFrame([(p,) for p in pages], "page long")).collect()}
    want = exact_ranks(edges, pages)
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[p] / want[p] - 1) for p in pages) < 0.001
