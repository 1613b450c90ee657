import random

import pytest

from tests.helpers import assert_same_rows
from weft.operators import phrases
from weft.operators.phrases import recurring_phrases
from weft.operators.words import tokenize

STOP = ["the", "of"]


def slow_phrases(texts):
    holders = {}
    for line, text in enumerate(texts):
        words = text.lower().replace("_", " ").split()
        for i, first in enumerate(words):
            for j in range(i + 1, len(words)):
                if first not in STOP and words[j] not in STOP:
                    holders.setdefault(" ".join(words[i:j + 1]), set()).add(line)
    often = {p: len(lines) for p, lines in holders.items() if len(lines) >= 3}
    return [(p, p.count(" ") + 1, n) for p, n in often.items() if not any(m == n and p != q and f" {p} " in f" {q} " for q, m in often.items())]


def made_up_lines(longest):
    rng = random.Random(8)
    words = ["a", "b", "c", "d", "e", *STOP]
    short = [rng.choice(" _").join(rng.choice(words) for _ in range(rng.choice([0, 1, 2, 3, 4, 7]))) for _ in range(600)]
    long = [f"x{i % 29}" if i % 5 else "of" for i in range(longest)]
    return short + [" ".join(long[:longest - n] + ["end"]) for n in (0, 1, 4, 0)] + ["The A b", "A B the of", "a a a a a a", "the", "of the"]


@pytest.mark.parametrize("longest, task_units", [(70, 1_000_000), (9, 50)])
def test_equals_counting_every_phrase(spark, longest, task_units):
    texts = made_up_lines(longest)
    lines = spark.createDataFrame(list(enumerate(texts)), "line_no long, text string")
    stop_words = spark.createDataFrame([(w,) for w in STOP], "word string")
    want = slow_phrases(texts)
    assert len(want) > 50 and max(n for _, n, _ in want) > longest - 5
    assert_same_rows(recurring_phrases(tokenize(lines), stop_words, task_units=task_units), want, ["phrase", "words", "lines"])


def test_no_lines(spark):
    lines = spark.createDataFrame([], "line_no long, text string")
    assert recurring_phrases(tokenize(lines), spark.createDataFrame([], "word string")).isEmpty()


def test_repeats_in_a_line_and_odd_lines(spark):
    # Made-up titles: a phrase counts once a line, lines with one number are one line, and a missing text has no words.
    texts = [(1, "red fox red fox"), (2, "the of red the of the fox the"), (3, "Red fox"), (4, "red the of the fox"), (5, "red the of the fox owl"),
             (6, None), (7, ""), (None, "red fox")]
    lines = spark.createDataFrame([*texts, (3, "Red fox")], "line_no long, text string")
    got = recurring_phrases(tokenize(lines.repartition("line_no")), spark.createDataFrame([("the",), ("of",), (None,)], "word string"))
    assert_same_rows(got, [("red fox", 2, 3), ("red the of the fox", 5, 3)])


def test_short_phrases_are_counted_without_gathering_their_lines(spark, monkeypatch):
    grown, grower = [], phrases._grower
    monkeypatch.setattr(phrases, "_grower", lambda length, min_lines: grown.append(length) or grower(length, min_lines))
    lines = spark.createDataFrame([(i, f"x{i} red the fox y{i}") for i in range(4)], "line_no long, text string")
    got = recurring_phrases(tokenize(lines), spark.createDataFrame([("the",)], "word string"))
    assert_same_rows(got, [("red the fox", 3, 4)], ["phrase", "words", "lines"])
    assert min(grown) >= 4
