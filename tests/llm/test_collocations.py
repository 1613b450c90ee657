import random
import re
from collections import Counter

import pytest

from weft.llm import collocations


def slow_collocations(rows, limit, least):
    """The same result from counts of every phrase."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        seen = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                seen.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, seen in counts.items():
        scored = []
        for phrase, a in seen.items():
            if len(phrase) == 1 or a < least:
                continue
            if any(len(o) > len(phrase) and n >= least and 100 * n >= 50 * a and phrase in (o[:2], o[1:]) for o, n in seen.items()):
                continue
            score, k = min((1_000_000 * a * a // (seen[phrase[:k]] * seen[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), seen[phrase[:k]], seen[phrase[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:limit], 1)}
    return out


def made_up_texts(seed):
    rng = random.Random(seed)
    names = [" ".join(rng.choice("abcdefghij") * 2 + "é" for _ in range(rng.choice([2, 3, 4]))) for _ in range(12)]
    rows = []
    for i in range(150):
        words = [rng.choice(names) if rng.random() < 0.4 else rng.choice("ABCDEFGHIJ") * 2 for _ in range(rng.randint(0, 60))]
        text = "".join(w + rng.choice([" ", " ", "\t", "  ", ", ", ".\n", "\x0b"]) for w in words)
        rows.append((rng.choice(["en", "de", None, "und"]), text))
    return rows + [("en", None), ("fr", ""), ("fr", "only  one text"), rows[0], rows[0]]


@pytest.mark.parametrize("seed, limit", [(1, 4), (2, 30), (3, 5000)])
def test_equals_counting_every_phrase(spark, seed, limit):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    got = collocations.top_collocations(docs, limit=limit, min_count=3)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in got.collect()} == slow_collocations(rows, limit, 3)


def test_moves_on_when_longer_phrases_absorb_the_best(spark):
    """All of the best pairs lie in longer phrases, so the first threshold leaves too few."""
    text = ". ".join([f"x{i} y{i} z{i}" for i in range(40)] * 3 + [f"p{i} q{i // 2}" for i in range(60)] * 3)
    got = collocations.top_collocations(spark.createDataFrame([("en", text)], "lang string, text string"), limit=45, min_count=3)
    assert {tuple(r) for r in got.collect()} == slow_collocations([("en", text)], 45, 3)


def test_long_texts_are_cut_between_pieces(monkeypatch, spark):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 40)
    text = "one two three, four five. six\n" * 20
    assert b"".join(collocations._cut(text.encode())) == text.encode()
    assert all(len(c) <= 40 and c[-1:] in b".,\n" for c in collocations._cut(text.encode()) if c)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.top_collocations(docs).count() == 0
