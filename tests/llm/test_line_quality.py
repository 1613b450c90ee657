import itertools
import random
import re

import numpy as np

from weft.llm import labels, line_quality as lq


def slow_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(covered))


def random_field(rng):
    return lq.LineField(rng.normal(size=len(lq.RANGES) * lq.WIDTH), rng.normal(size=(2, 2)))


def score(field, looks, marks):
    total = sum(field.looks[look].sum() for look, mark in zip(looks, marks) if mark)
    return total + sum(field.steps[a, b] for a, b in zip(marks, marks[1:]))


def test_measures_match_definitions():
    rng = random.Random(2)
    texts = [None, "", " \n\n", "a b", "x" * 9, "a b c d e f g h a b c d e f g h", "é ü\x1cz\x0b# $$\n# $$\n\n# $$\r\n"]
    texts += ["".join(rng.choice(["a", "b"]) + rng.choice([" ", "\n", "\t", " | "]) for _ in range(rng.randint(1, 120))) for _ in range(60)]
    for text in texts:
        assert lq.text_measures(text) == slow_measures(text)


def test_decoding_finds_the_best_of_all_marks():
    rng = np.random.default_rng(1)
    for n in range(1, 8):
        field = random_field(rng)
        looks = rng.integers(0, len(field.looks), (n, len(lq.RANGES))).tolist()
        best = max(itertools.product((0, 1), repeat=n), key=lambda marks: score(field, looks, marks))
        assert tuple(lq.decode(field, looks)) == best
    assert lq.decode(field, []) == []


def test_gradient_matches_enumeration():
    rng = np.random.default_rng(3)
    field, lengths = random_field(rng), (5, 2, 1)
    looks = rng.integers(0, len(field.looks), (3, 5, len(lq.RANGES)))
    marks = rng.integers(0, 2, (3, 5))
    real = np.arange(5) < np.array(lengths)[:, None]
    want = [np.zeros(len(field.looks)), np.zeros((2, 2))]
    for i, n in enumerate(lengths):
        every = list(itertools.product((0, 1), repeat=n))
        weights = np.exp([score(field, looks[i, :n], m) for m in every])
        for m, w in [(tuple(marks[i, :n]), 1.0)] + [(m, -w) for m, w in zip(every, weights / weights.sum())]:
            for t in range(n):
                np.add.at(want[0], looks[i, t], w * m[t])
                if t:
                    want[1][m[t - 1], m[t]] += w
    for got, expected in zip(lq._gradient(field, looks, marks, real), want):
        np.testing.assert_allclose(got, expected, atol=1e-9)


def prose(rng):
    return " ".join(rng.choice(["kalo", "miter", "sun", "pel", "tora", "venli"]) + str(rng.randint(0, 3)) * rng.randint(0, 1)
                    for _ in range(rng.randint(8, 20))) + "."


def menu(rng):
    return " | ".join(rng.choice(["Home", "Login", "Next", "Help", "Cart", "Terms"]) + rng.choice(["", ">>"]) for _ in range(rng.randint(4, 12)))


def made_up_page(rng, good):
    lines = [prose(rng) if rng.random() < (0.95 if good else 0.15) else menu(rng) for _ in range(rng.randint(8, 12))]
    return "\n".join(lines)


def test_held_out_pages_and_odd_texts(spark):
    rng = random.Random(8)
    known = spark.createDataFrame([(made_up_page(rng, i % 2), i % 2) for i in range(200)], "text string, quality int")
    field = lq.train(known)
    assert lq.decode(field, lq.line_looks(prose(rng) + "\n" + menu(rng) + "\n" + menu(rng))[0]) == [1, 0, 0]
    rows = [(i, made_up_page(rng, i % 2), True) for i in range(100)]
    rows += [(1000, None, None), (1001, "", None), (1002, "same words " * 300_000, None), (1003, "too few words", None)]
    got = {r["doc_id"]: r for r in lq.with_quality(spark.createDataFrame(rows, "doc_id long, text string, kept boolean"), "text", field).collect()}
    assert len(got) == len(rows)
    assert sum(got[i]["kept"] == bool(i % 2) for i in range(100)) >= 97
    assert all(got[i]["base_failed"] and not got[i]["kept"] for i in (1000, 1001, 1002, 1003))


def test_without_labels(spark):
    docs = spark.createDataFrame([("word " + " ".join(map(str, range(30))),)], "text string")
    assert lq.train(spark.createDataFrame([("some text", 1)], "text string, quality int")) is None
    assert lq.with_quality(docs, "text", None).first()["kept"]
    assert lq.with_quality(docs.limit(0), "text", None).count() == 0


def test_sample_takes_different_texts_of_both_labels(spark):
    docs = spark.createDataFrame([(i, f"text {i // 3}" if i else None) for i in range(60)] + [(None, "none"), (5, "text 1")], "doc_id long, text string")
    known = spark.createDataFrame([(i, i % 2 if i != 7 else None) for i in range(60)] + [(3, 0)], "doc_id long, toxic int")
    rows = labels.labelled_sample(docs, known, "toxic", 4).collect()
    assert len(rows) == len({r["text"] for r in rows})
    assert sum(r["toxic"] == 1 for r in rows) == 4
    everything = labels.labelled_sample(docs, known, "toxic", 1000).collect()
    assert {r["text"] for r in everything} == {f"text {i}" for i in range(20)}
