import random
import re
from collections import Counter

from weft.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def slow_variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def test_equals_comparison_of_all_words(spark):
    rng = random.Random(4)
    words = set()
    for _ in range(60):
        word = "".join(rng.choice("abéÿ") for _ in range(rng.randint(5, 9)))
        for _ in range(5):
            words.add(word)
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "é"]) + word[at + rng.randint(0, 1):]
    counts = {w: rng.choice([3, 4, 7, 20, 50, 50]) for w in words if len(w) >= 5}
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(got) == len(counts)
    assert {tuple(r) for r in got} == slow_variants(counts)


def test_words_of_odd_texts(spark):
    texts = [None, "", "  ", "Ärger ärger÷ ÄRGER", "Colour colour COLOUR, color color1colorācolor colour colour", "abcd abcd abcd",
             "lengthy " * 200_000, "étude etude etude etude", "colour"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    want = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            want[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    want = {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}
    assert {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()} == want
    rows = {r["word"]: r for r in spelling.spelling_variants(docs).collect()}
    assert rows["color"]["form"] is None and rows["color"]["n_near"] == 1 and rows["colour"]["n"] == 6
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
