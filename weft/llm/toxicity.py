"""Toxicity scores of texts whose offensive words may be disguised.

A disguised word is read as a noisy copy of a plain one: digits and signs may stand for letters
(``1d10t``), letters may be repeated (``idiooot``) or set apart (``i d i o t``, ``1/d/1/0/t``).
The readings of such a word form a lattice, and the Viterbi algorithm picks the reading that a
character language model of all texts finds likeliest. Words of plain letters have one
reading and need no search. The restored text is then scored by word beginnings learned from
labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.batches import ROWS_AT_ONCE, replace_column

# Letters that a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
LETTER = r"[^\W\d_]"
# Three or more letters or look-alikes, each alone between blanks or signs that stand for no letter.
ALONE = r"[^\W_]|[@$!|+€]"
APART = re.compile(rf"(?<!\w)(?:{ALONE})(?:[\s\"#%&'()*,./:;<=>?\[\\\]^_`{{}}~·•–—-]++(?:{ALONE})){{2,}}(?!\w)")
SIGNS = re.compile(rf"[0-9@$!|+€*._/\\~#^-]{LETTER}|{LETTER}[0-9@$+|€]")
RUN = re.compile(rf"({LETTER})\1\1")
LATIN = re.compile("[a-zªµºß-öø-ɏ]+")
# White space and ASCII punctuation become a blank, A-Z become lower case.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if c < 128 and not (97 <= c <= 122 or 48 <= c <= 57) else c for c in range(256))
PREFIXES = (4, 5, 6)


def plain_words(text: str | None) -> str:
    """Words in lower case (A-Z only), each with a blank on both sides."""
    return " " + " ".join((text or "").encode("utf-8", "surrogatepass").translate(PLAIN).decode("utf-8", "replace").split()) + " "


class CharacterModel:
    """A trigram model of the letters in words, with add-one smoothing against the bigrams."""

    def __init__(self, trigrams: Counter):
        self.three, self.two, self.one = trigrams, Counter(), Counter()
        for letters, n in trigrams.items():
            self.two[letters[1:]] += n
            self.one[letters[2]] += n
        self.total = sum(self.one.values()) + 1
        self.before = Counter()
        for key, n in self.three.items():
            self.before[key[:2]] += n
        self.ahead = Counter()
        for key, n in self.two.items():
            self.ahead[key[0]] += n

    def cost(self, before: str, letter: str) -> float:
        """Negative log probability of a letter after the two before it."""
        one = (self.one[letter] + 0.5) / self.total
        two = (self.two[before[1] + letter] + 2 * one) / (self.ahead[before[1]] + 2)
        return -math.log((self.three[before + letter] + 2 * two) / (self.before[before] + 2))


def restore(word: str, model: CharacterModel) -> str:
    """The likeliest plain reading of a disguised word.

    A look-alike sign reads as one of its letters or as nothing, any other sign as nothing, a run
    of one letter as one or two of it. Nothing costs as much as an average letter, so that
    leaving letters out is no way to a cheap reading.
    """
    # Readings are linked backwards, so that long words cost no more a letter than short ones.
    beams: dict[str, tuple[float, tuple]] = {"  ": (0.0, ())}
    for run in re.finditer(r"(.)\1*", word.lower()):
        sign, n = run[1], len(run[0])
        if sign.isalpha():
            options = [sign] if n == 1 else [sign, sign * 2]
        else:
            options = [x * k for x in LOOKALIKES.get(sign, "") for k in ((1,) if n == 1 else (1, 2))] + [""]
        step: dict[str, tuple[float, tuple]] = {}
        for state, (cost, read) in beams.items():
            for option in options:
                now, c = state, cost + (2.5 if not option and sign in LOOKALIKES else 0.0)
                for letter in option:
                    c += model.cost(now, letter)
                    now = now[1] + letter
                if now not in step or c < step[now][0]:
                    step[now] = (c, (read, option) if option else read)
        beams = step
    read = min((cost + model.cost(state, " "), state, read) for state, (cost, read) in beams.items())[2]
    letters = []
    while read:
        read, option = read
        letters.append(option)
    return "".join(reversed(letters))


def disguised_words(text: str) -> list[str]:
    """Words with signs between or before letters, with a letter three times in a row, or spelled apart."""
    apart = [m[0] for m in APART.finditer(text) if any(map(str.isalpha, m[0]))]
    rest = APART.sub(" ", text) if apart else text
    runs = RUN.search(rest)
    return [w for w in rest.split() if not w.isalpha() and SIGNS.search(w) or runs and RUN.search(w)] + apart


def restored_words(text: str | None, restore_one) -> str:
    """The plain words of a text, followed by the readings of its disguised ones."""
    found = [restore_one(w) for w in disguised_words(text or "")]
    return plain_words(text) + " ".join(found) + " " if found else plain_words(text)


def letter_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The codes of three successive letters in the words of a text, and how often each occurs.

    Words have two blanks before them and one behind. Only letters up to U+024F count, since no
    look-alike stands for another one; their number bounds the size of the result.
    """
    letters = np.frombuffer(("  " + "  ".join(LATIN.findall(text.lower())) + " ").encode("utf-32-le"), "<u4").astype(np.int64)
    codes = (letters[:-2] << 20) | (letters[1:-1] << 10) | letters[2:]
    return np.unique(codes[(letters[1:-1] != 32) | (letters[2:] != 32)], return_counts=True)


def count_letters(docs: DataFrame, text: str) -> Counter:
    """How often three successive letters occur in all texts, for the character model."""
    def count(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                codes, n = letter_trigrams(" ".join(t for t in batch.column(0).slice(start, ROWS_AT_ONCE).to_pylist() if t))
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n, pa.int64())], ["code", "n"])

    rows = docs.select(text).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    return Counter({"".join(chr(r["code"] >> bits & 1023) for bits in (20, 10, 0)): r["n"] for r in rows})


def learn_beginnings(sample: DataFrame, letters: Counter) -> dict[str, float]:
    """Word beginnings (and whole words, which end in a blank) that tell toxic texts, with weights.

    Each is counted once for each different word before it: a passage that copies repeat counts
    once, a word put into many places counts often. It must be too frequent in toxic texts for
    chance, given how many beginnings were tried.
    """
    fields = [T.StructField("words", T.ArrayType(T.StringType()))]

    def prepare():
        model = CharacterModel(letters)
        read = lru_cache(65536)(lambda word: restore(word, model))
        return lambda texts: [[restored_words(t, read).split() for t in texts]]

    words = replace_column(sample, "text", fields, prepare)
    w = F.transform("words", lambda x, i: F.struct(x.alias("w"), F.when(i > 0, F.get("words", i - 1)).alias("prior")))
    tokens = words.select("toxic", F.inline(w)).distinct()
    forms = F.array_distinct(F.array(F.concat("w", F.lit(" ")), *(F.substring("w", 1, n) for n in PREFIXES)))
    counts = (tokens.select("toxic", "prior", F.explode(forms).alias("form")).where("length(form) >= 4").distinct()
              .groupBy("form").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")))
    totals = tokens.agg(F.avg("toxic"), F.count("*")).first()
    share, tried = totals[0] or 0.5, (totals[1] or 1)
    bad, fine = F.col("bad") + 0.0, F.col("n") - F.col("bad") + 0.0
    surprise = (F.when(bad > 0, bad * F.log(bad / (F.col("n") * share))).otherwise(0.0)
                + F.when(fine > 0, fine * F.log(fine / (F.col("n") * (1 - share)))).otherwise(0.0))
    weight = F.log((bad + 0.5) / (fine + 0.5)) - math.log(share / (1 - share)) if 0 < share < 1 else F.lit(0.0)
    chosen = (counts.select("form", surprise.alias("surprise"), weight.alias("weight"))
              .where((F.col("weight") > 1.5) & (F.col("surprise") > math.log(tried))))
    return {r["form"]: r["weight"] for r in chosen.collect()}


def _evidence(beginnings: dict[str, float], letters: Counter):
    """The function that gives a text's summed weights and number of words, as used for scoring."""
    model = CharacterModel(letters)
    read = lru_cache(65536)(lambda word: restore(word, model))
    finder = ahocorasick.Automaton()
    for form, weight in beginnings.items():
        finder.add_word(" " + form, weight)
    finder.make_automaton()

    def of(text: str | None) -> tuple[float, float]:
        words = restored_words(text, read)
        found = sum(w for _, w in finder.iter(words)) if beginnings else 0.0
        return math.log1p(found), math.log1p(words.count(" "))

    return of


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, both classes weighing the same."""
    x = np.column_stack([np.ones(len(x)), x])
    each = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (each * (y - p)) - 0.1 * w
        w += np.linalg.solve((x * (each * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), gradient)
    return w


def with_toxicity(docs: DataFrame, text: str, labelled: DataFrame, score: str = "score") -> DataFrame:
    """Replace the column ``text`` by ``score``: 0 to 1, higher for texts more likely to be toxic.

    ``labelled(text, toxic)`` teaches the words. It must be bounded, as ``labelled_sample`` makes it;
    the character model learns from all of ``docs``. Null and empty texts get the score of a text without evidence. Without any
    labelled text every score is 0. Labels other than 0 and 1 are ignored.
    """
    sample = labelled.select("text", "toxic").where("text is not null and toxic in (0, 1)").checkpoint()
    letters = count_letters(docs, text)
    beginnings = learn_beginnings(sample, letters)

    def features():
        of = _evidence(beginnings, letters)
        return lambda texts: [list(column) for column in zip(*map(of, texts))]

    seen = replace_column(sample, "text", [T.StructField("found", T.DoubleType()), T.StructField("words", T.DoubleType())],
                          features).toPandas()
    weights = _fit(seen[["found", "words"]].to_numpy(), seen["toxic"].to_numpy()) if len(seen) else np.array([-99.0, 0, 0])

    def prepare():
        of = _evidence(beginnings, letters)
        b, found, words = weights.tolist()

        def compute(texts):
            z = [b + found * x + words * n for x, n in map(of, texts)]
            return [[1 / (1 + math.exp(-max(-30.0, min(30.0, v)))) for v in z]]

        return compute

    return replace_column(docs, text, [T.StructField(score, T.DoubleType())], prepare)
