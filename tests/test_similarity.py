import random

from tests.helpers import assert_same_rows
from weft.plans import titles

STOP = ["the", "of"]


def slow_pairs(lines):
    names = {}
    for line_no, text in lines:
        words = frozenset(text.lower().replace("_", " ").split()) - set(STOP)
        if words:
            names[words] = min(names.get(words, line_no), line_no)
    sets = sorted((n, w) for w, n in names.items())
    return [(a, b, len(v & w), len(v & w) / len(v | w)) for i, (a, v) in enumerate(sets) for b, w in sets[i + 1:] if 2 * len(v & w) > len(v | w)]


def test_equals_comparing_all_pairs(spark, tmp_out):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(14)] + STOP
    lines = [(i, rng.choice([" ", "_"]).join(rng.choice(words) for _ in range(rng.choice([0, 1, 2, 3, 5, 9])))) for i in range(300)]
    long = [f"x{i}" for i in range(3000)]
    lines += [(900, " ".join(long)), (901, " ".join(reversed(long[:2000]))), (902, "The W1 w1 W2"), (903, " ".join(long[:1000]))]
    spark.createDataFrame(lines, "line_no long, text string").write.parquet(f"{tmp_out}/titles.parquet")
    spark.createDataFrame([(w,) for w in STOP], "word string").write.parquet(f"{tmp_out}/stop_words.parquet")
    want = slow_pairs(lines)
    assert (900, 901, 2000, 2 / 3) in want and len(want) > 100
    assert_same_rows(titles.similar_titles(spark, tmp_out), want, ["line_a", "line_b", "shared", "similarity"])
