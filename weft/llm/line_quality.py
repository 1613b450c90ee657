"""Quality rules: repetition and length measures, then a conditional random field over a text's lines.

The field marks each line as content or boilerplate. Its factors are the look of a line and the
marks of neighbouring lines; the Viterbi algorithm finds the likeliest marks of a whole text, and a
text stays if content lines hold enough of its words. The field is trained on texts labelled as a
whole: lines start with the label of their text, and lines of poor texts that decode as content are
marked as such before the next fit.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from weft.llm.batches import replace_column

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SIGNS = b"!#$%&*+/<=>?@[\\]^_`{|}~"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
# Upper bounds of the ranges that each measure of a line falls into.
RANGES = {
    "signs a word": (0.001, 0.05, 0.2, 0.5, 1.0, 2.0),
    "capitals a character": (0.001, 0.03, 0.1, 0.3, 0.6),
    "digits a character": (0.001, 0.05, 0.2, 0.5),
    "different words": (0.1, 0.25, 0.5, 0.75, 0.9),
    "copies of the line": (1.5, 2.5, 5.5),
    "words": (2.5, 5.5, 10.5, 20.5, 50.5, 200.5),
    "ends a sentence": (0.5,),
}
WIDTH = 8
# Lines of a training text that are fitted as one sequence.
SEQUENCE = 16


class LineField(NamedTuple):
    """Weights for content, one for each range of each measure, and for each step ``steps[previous][mark]``."""
    looks: np.ndarray
    steps: np.ndarray


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, and words in windows found twice or more.

    Words are separated by ASCII white space. A line repeats if it has a word and equals an earlier line.
    """
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a run of ``WINDOW`` words that occurs more than once."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    runs = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    size = 1
    while size < WINDOW:
        # Runs of twice the size are pairs of runs, numbered anew.
        _, runs, counts = np.unique(runs[:-size] * (runs.max() + 1) + runs[size:], return_inverse=True, return_counts=True)
        size *= 2
    again = np.flatnonzero(counts[runs] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(change)))


def line_looks(text: str | None) -> tuple[list[list[int]], list[int]]:
    """For each line with a word, the range of every measure, and its number of words."""
    lines = [line for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n") if line.strip()]
    copies = Counter(lines)
    looks, sizes = [], []
    for line in lines:
        words = line.split()
        count, length = len(words), len(line)
        measures = ((length - len(line.translate(None, SIGNS))) / count, (length - len(line.translate(None, UPPER))) / length,
                    (length - len(line.translate(None, DIGITS))) / length, len(set(words)) / count, copies[line], count,
                    words[-1][-1:] in b".!?")
        looks.append([i * WIDTH + bisect_right(bounds, m) for i, (bounds, m) in enumerate(zip(RANGES.values(), measures))])
        sizes.append(count)
    return looks, sizes


def decode(field: LineField, looks: list[list[int]]) -> list[int]:
    """The likeliest marks of a text's lines (1: content), by the Viterbi algorithm."""
    if not looks:
        return []
    content = field.looks[np.array(looks)].sum(1).tolist()
    (b_b, b_c), (c_b, c_c) = field.steps.tolist()
    boilerplate, good = 0.0, content[0]
    came = []
    for weight in content[1:]:
        from_b = (boilerplate + b_b >= good + c_b, boilerplate + b_c >= good + c_c)
        came.append(from_b)
        boilerplate, good = (boilerplate + b_b if from_b[0] else good + c_b), (boilerplate + b_c if from_b[1] else good + c_c) + weight
    marks = [int(good >= boilerplate)]
    for from_b in reversed(came):
        marks.append(0 if from_b[marks[-1]] else 1)
    return marks[::-1]


def content_share(field: LineField, text: str | None) -> float:
    """The share of a text's words that lie in content lines; 0 without words."""
    looks, sizes = line_looks(text)
    return sum(n for n, mark in zip(sizes, decode(field, looks)) if mark) / max(sum(sizes), 1)


def _gradient(field: LineField, looks: np.ndarray, marks: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Observed minus expected factors, by the forward-backward algorithm over padded sequences."""
    count, length, _ = looks.shape
    content = field.looks[looks].sum(2)
    forward, backward = np.zeros((length, count, 2)), np.zeros((length, count, 2))
    forward[0, :, 1] = content[:, 0]
    for t in range(1, length):
        forward[t] = np.logaddexp(forward[t - 1, :, :1] + field.steps[0], forward[t - 1, :, 1:] + field.steps[1])
        forward[t, :, 1] += content[:, t]
        forward[t] = np.where(real[:, t, None], forward[t], forward[t - 1])
    for t in range(length - 2, -1, -1):
        ahead = backward[t + 1] + np.stack([np.zeros(count), content[:, t + 1]], 1)
        step = np.logaddexp(ahead[:, :1] + field.steps[:, 0], ahead[:, 1:] + field.steps[:, 1])
        backward[t] = np.where(real[:, t + 1, None], step, 0.0)
    total = np.logaddexp(forward[-1, :, 0], forward[-1, :, 1])
    share = np.exp(forward[:, :, 1] + backward[:, :, 1] - total).T
    off = np.where(real, marks - share, 0.0)
    looked = np.bincount(looks.ravel(), np.repeat(off.ravel(), looks.shape[2]), len(field.looks))
    steps = np.zeros((2, 2))
    both = real[:, 1:]
    for a in (0, 1):
        for b in (0, 1):
            seen = (marks[:, :-1] == a) & (marks[:, 1:] == b)
            expected = np.exp(forward[:-1, :, a].T + field.steps[a, b] + b * content[:, 1:] + backward[1:, :, b].T - total[:, None])
            steps[a, b] = np.where(both, seen - expected, 0.0).sum()
    return looked, steps


def fit(texts: list[list[list[int]]], marks: list[list[int]], rounds: int = 60) -> LineField:
    """The field that makes the marks of the given lines likeliest, with a small penalty on large weights."""
    pieces = [(t[i:i + SEQUENCE], m[i:i + SEQUENCE]) for t, m in zip(texts, marks) for i in range(0, len(t), SEQUENCE)]
    field = LineField(np.zeros(len(RANGES) * WIDTH), np.zeros((2, 2)))
    if not pieces:
        return field
    length = max(len(t) for t, _ in pieces)
    looks = np.zeros((len(pieces), length, len(RANGES)), np.int16)
    known, real = np.zeros((len(pieces), length), np.int8), np.zeros((len(pieces), length), bool)
    for i, (t, m) in enumerate(pieces):
        looks[i, :len(t)], known[i, :len(t)], real[i, :len(t)] = t, m, True
    weights = np.zeros(len(field.looks) + 4)
    pace, before = np.full(len(weights), 0.1), np.zeros(len(weights))
    for _ in range(rounds):
        looked, steps = _gradient(field, looks, known, real)
        slope = np.concatenate([looked, steps.ravel()]) - 0.5 * weights
        # Each weight keeps a pace of its own, faster while its slope keeps its sign.
        pace = np.clip(np.where(slope * before < 0, pace / 2, pace * 1.2), 1e-4, 1.0)
        weights, before = weights + pace * np.sign(slope), slope
        field = LineField(weights[:-4], weights[-4:].reshape(2, 2))
    return field


def train(sample: DataFrame, label: str = "quality") -> LineField | None:
    """Learn from ``text`` and ``label`` (1: good as a whole); None unless both labels occur.

    The sample is brought to the Spark driver as ranges of line measures, so it must be bounded.
    """
    looks = T.StructField("looks", T.ArrayType(T.ArrayType(T.IntegerType())))
    sizes = T.StructField("sizes", T.ArrayType(T.IntegerType()))
    rows = replace_column(sample.select("text", label), "text", [looks, sizes], lambda: lambda texts: [list(c) for c in zip(*map(line_looks, texts))]).collect()
    rows = sorted((r[label], r["looks"], r["sizes"]) for r in rows if r["looks"])
    if len({quality for quality, _, _ in rows}) < 2:
        return None
    texts, marks = [t for _, t, _ in rows], [[quality] * len(t) for quality, t, _ in rows]
    # The first fit sees single lines, since whole texts of one mark would teach that marks never change.
    field = fit([[line] for t in texts for line in t], [[mark] for m in marks for mark in m])
    for _ in range(2):
        for i, (quality, lines, sizes) in enumerate(rows):
            found = decode(field, lines)
            # A poor text keeps its boilerplate marks unless at least half of its words still carry one.
            if not quality and 2 * sum(n for n, mark in zip(sizes, found) if mark) <= sum(sizes):
                marks[i] = found
        field = fit(texts, marks)
    return field


def with_quality(docs: DataFrame, text: str, field: LineField | None, min_content: float = 0.5) -> DataFrame:
    """Replace ``text`` by its measures and verdicts.

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` are those of ``text_measures``.
    ``base_failed`` marks texts of fewer than 20 words, or with over 30% of them in repeated windows;
    ``kept`` is false for these, and else true if content lines hold at least ``min_content`` of the
    words. Without a field every line is content. Null and empty texts fail; whole texts are judged,
    and other columns stay unless they carry one of these names.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    fields = [T.StructField(c, T.LongType()) for c in counts] + [T.StructField(c, T.BooleanType()) for c in ("base_failed", "kept")]

    def judge(value):
        measures = text_measures(value)
        failed = measures[0] < MIN_WORDS or 100 * measures[-1] > MAX_REPEAT_PERCENT * measures[0]
        return *measures, failed, not failed and (field is None or content_share(field, value) >= min_content)

    others = docs.drop(*(f.name for f in fields if f.name != text))
    return replace_column(others, text, fields, lambda: lambda texts: [list(c) for c in zip(*map(judge, texts))])
