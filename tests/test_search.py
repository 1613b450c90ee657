import math
import random
from collections import Counter

from tests.helpers import assert_same_rows
from weft.plans import titles

STOP = ["the"]


def slow_search(lines, every):
    bags = {n: Counter(w for w in text.lower().replace("_", " ").split() if w not in STOP) for n, text in lines}
    spread = Counter(w for bag in bags.values() for w in bag)
    mean = sum(map(Counter.total, bags.values())) / len(bags)
    rarity = {w: math.log(1 + (len(bags) - d + 0.5) / (d + 0.5)) for w, d in spread.items()}
    result = []
    for search in (n for n in bags if n % every == 0):
        scores = [(sum(rarity[w] * 2.2 * bag[w] / (bag[w] + 0.3 + 0.9 * bag.total() / mean) for w in sorted(bags[search]) if w in bag), n)
                  for n, bag in bags.items() if bag.keys() & bags[search].keys()]
        best = sorted(scores, key=lambda s: (-round(s[0], 9), s[1]))[:10]
        result += [(search, i, n, score) for i, (score, n) in enumerate(best, 1)]
    return result


def test_equals_scoring_every_line(spark, tmp_out):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + STOP
    texts = [rng.choice(" _").join(words[min(rng.randrange(61), rng.randrange(61))] for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))) for _ in range(500)]
    # Many equal lines, a long one, one word repeated, and a word found once.
    lines = list(enumerate(texts + ["W3 w4"] * 40 + [" ".join(words * 20), "w5 w5 w5 w5", "only", "", "the"]))
    spark.createDataFrame(lines, "line_no long, text string").write.parquet(f"{tmp_out}/titles.parquet")
    spark.createDataFrame([(w,) for w in STOP], "word string").write.parquet(f"{tmp_out}/stop_words.parquet")
    want = slow_search(lines, 7)
    assert len(want) > 500
    assert_same_rows(titles.title_search_results(spark, tmp_out, every=7), want, ["search_id", "position", "line_no", "score"])


def test_no_titles(spark, tmp_out):
    spark.createDataFrame([], "line_no long, text string").write.parquet(f"{tmp_out}/titles.parquet")
    spark.createDataFrame([], "word string").write.parquet(f"{tmp_out}/stop_words.parquet")
    assert titles.title_search_results(spark, tmp_out).isEmpty()
