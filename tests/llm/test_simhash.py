import random
import re

import numpy as np
import pytest
import xxhash

from weft.llm import simhash
from weft.llm.components import connected_components


def slow_fingerprint(text, k=3):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.mark.parametrize("text", [None, "", "  \n", "One", "One two", "A b c d", "Ünder Über x\x0by z", "a b c " * 5000])
def test_fingerprint_matches_definition(text):
    assert simhash.fingerprint(text) % (1 << 64) == slow_fingerprint(text)


def test_thresholds_cover_every_pair_at_least_cost():
    assert simhash.allocate_thresholds([[0, 5, 50, 90], [0, 5, 50, 90], [0, 5, 50, 90]], 2) == [0, 0, 0]
    assert simhash.allocate_thresholds([[0, 900, 950, 990], [0, 5, 50, 90], [0, 5, 50, 90]], 2) == [-1, 0, 1]


def test_correlated_bits_share_a_part():
    rng = np.random.default_rng(3)
    bits = rng.integers(0, 2, (4000, 64))
    bits[:, 40] = bits[:, 7]
    bits[:, 63] = bits[:, 7]
    groups = simhash.group_bits(np.append((bits.T @ bits).ravel(), len(bits)), 3)
    assert sorted(b for g in groups for b in g) == list(range(64))
    assert any({7, 40, 63} <= set(g) for g in groups)


@pytest.mark.parametrize("distance", [1, 2])
def test_links_join_what_brute_force_joins(spark, distance):
    rng = random.Random(distance)
    prints = {0, -1, -(1 << 63)}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(6):
            prints.add(value - (1 << 64) if value >> 63 else value)
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = simhash.fingerprint_links(df, distance)
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    want = slow_components(sorted(prints), lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= distance)
    assert {p: found.get(p, p) for p in prints} == want


def test_odd_documents(spark):
    rows = [(3, None, "x"), (2, "", "x"), (None, "same words here", None), (9, "same  words\nhere", "y"), (9, "other text of words", "y"),
            (9, "other text of words", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, 9), (2, 2), (3, 2), (9, 9), (9, 9), (9, 9)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, j) for j in range(200, 260)] + [(7, 7), (None, 3)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 100 for i in range(100, 161)}, 5: 5, **{j: 5 for j in range(200, 260)}}
