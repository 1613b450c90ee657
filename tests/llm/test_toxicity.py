import itertools
import random
import re
from collections import Counter

from weft.llm import toxicity

# Made-up mild insults and made-up disguises of them, for these tests only.
BAD = ["grumblehead", "nitwit", "dunderpate"]


def model_of(words):
    codes, counts = toxicity.letter_trigrams(" ".join(w for w, n in words.items() for _ in range(n)))
    return toxicity.CharacterModel(Counter({"".join(chr(c >> b & 1023) for b in (20, 10, 0)): n for c, n in zip(codes.tolist(), counts.tolist())}))


def make_text(rng, bad=None):
    words = ["".join(rng.choice(["ka", "lo", "mi", "ter", "sun", "pel"]) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(20, 80))]
    for _ in range(3 if bad else 0):
        words.insert(rng.randrange(len(words)), rng.choice(bad))
    return " ".join(words)


def test_restores_disguised_words():
    model = model_of({w: 50 for w in BAD} | {"kalomi": 80, "tersun": 80})
    for noisy, plain in [("n1tw1t", "nitwit"), ("nnniiitwit", "nitwit"), ("n.i.t.w.i.t", "nitwit"), ("n i t w i t", "nitwit"),
                         ("dund3rp@te", "dunderpate")]:
        assert set(toxicity.disguised_words("so " + noisy + " there")) == {noisy}
        assert toxicity.restore(noisy, model) == plain
    assert not toxicity.disguised_words("a plain text, with two words (or three) in 1999")


def test_restores_mixed_and_long_disguises():
    model = model_of({w: 50 for w in BAD} | {"kalomi": 80, "tersun": 80})
    for noisy in ["n 1 t w 1 t", "n ! t w i t", "n/i/t/w/i/t", "n / 1 / t / w / 1 / t", "n   i   t   w   i   t", "ni/tw/it", "n" * 45 + "itwit",
                  "n" + "-._" * 20 + "1twit", "n1tw1" + "t" * 100_000]:
        assert toxicity.disguised_words("so " + noisy + " there") == [noisy]
        assert toxicity.restore(noisy, model) == "nitwit"
    assert not toxicity.disguised_words("so 1 2 3 4 5 | | | | there")


def test_restores_signs_at_the_end_and_short_or_accented_words():
    model = model_of({"idiot": 50, "nit": 50, "müüde": 50, "kalomi": 80, "idol": 20})
    for noisy, plain in [("idio+", "idiot"), ("n i t", "nit"), ("id|ot", "idiot"), ("ido|", "idol"), ("müüüüde", "müüde")]:
        assert toxicity.disguised_words("so " + noisy + " there") == [noisy]
        assert toxicity.restore(noisy, model) == plain


def test_finds_the_cheapest_of_all_readings():
    """Compares with every way to read short made-up words."""
    model = model_of({"idiot": 50, "nitwit": 30, "tool": 40, "solo": 20})
    rng = random.Random(4)

    def price(reading, dropped):
        padded = f"  {reading} "
        return 2.5 * dropped + sum(model.cost(padded[i - 2:i], padded[i]) for i in range(2, len(padded)))

    for _ in range(60):
        word = "".join(rng.choice("1t0o!d+sl.") for _ in range(rng.randint(1, 6)))
        choices = []
        for run in re.finditer(r"(.)\1*", word):
            letters = run[1] if run[1].isalpha() else toxicity.LOOKALIKES.get(run[1], "")
            options = [(x * k, 0) for x in letters for k in range(1, min(len(run[0]), 2) + 1)]
            choices.append(options + ([] if run[1].isalpha() else [("", int(run[1] in toxicity.LOOKALIKES))]))
        best = min(price("".join(x for x, _ in way), sum(d for _, d in way)) for way in itertools.product(*choices))
        found = toxicity.restore(word, model)
        dropped = [sum(d for _, d in way) for way in itertools.product(*choices) if "".join(x for x, _ in way) == found]
        assert abs(price(found, min(dropped)) - best) < 1e-9


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(5)
    labelled = [(make_text(rng, BAD if i % 4 == 0 else None), int(i % 4 == 0)) for i in range(600)]
    labelled += [(None, 1), ("", 0), ("kalo", None)]
    fresh = [(i, make_text(rng, (["n1tw1t", "n i t w i t", "dunnnderpate"] if i % 8 == 0 else BAD) if i % 4 == 0 else None), 0.5)
             for i in range(200)]
    fresh += [(1001, None, None), (1002, "", None), (1003, "kalo " * 50_000, None)]
    docs = spark.createDataFrame(fresh, "doc_id long, text string, extra double")
    scores = {r["doc_id"]: r["score"] for r in toxicity.with_toxicity(docs, "text", spark.createDataFrame(labelled, "text string, toxic int")).collect()}
    assert len(scores) == len(fresh) and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200))
    assert right >= 195
    assert max(scores[1001], scores[1002], scores[1003]) < 0.5


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "text string, toxic int")
    assert toxicity.with_toxicity(docs, "text", none).first()["score"] < 0.5
    assert toxicity.with_toxicity(docs.limit(0), "text", none).count() == 0
