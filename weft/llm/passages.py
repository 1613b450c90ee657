"""Removal of passages that occur more than once in a corpus, by prefix-free parsing.

A rolling hash of 16 bytes marks triggers, about one in 32 positions, and texts are parsed into
phrases that run from one trigger to the end of the next. Equal passages have equal triggers, so
they are parsed alike wherever they stand. The corpus-wide dictionary of phrases settles most
places at once: a string that holds a phrase found nowhere else is itself found nowhere else, and
if the whole stretch that the strings starting in a phrase can reach occurs again, so do they all.
Only strings near the ends of repeated passages are left; these, and one copy of each repeated
stretch, are brought into one corpus order, in which equal strings are neighbours. That order is by
64-bit hash, since it only has to bring equal strings together.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm import blocks
from weft.session import checkpoint_root

TRIGGER_BYTES = 16
TRIGGER_BITS = 5
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
SPANS = T.ArrayType(T.StructType().add("start", "long").add("end", "long"))
SYMBOLS = np.random.default_rng(20240229).integers(0, 1 << 64, 256, np.uint64)


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


class Parsed:
    """The texts of a block, end to end, with their phrases and stretches.

    Memory is about 50 bytes for each byte of text.
    """

    def __init__(self, texts: list[bytes], length: int):
        self.length = length
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        n = len(self.text)
        sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(SYMBOLS[self.text] * _powers(n, BASE), out=self.sums[1:])
        self.back = _powers(n + 1, pow(BASE, -1, 1 << 64))
        self.end_of = np.repeat(self.ends, sizes)
        self.valid = np.arange(n) + length <= self.end_of

        rolling = (self.sums[TRIGGER_BYTES:] - self.sums[:-TRIGGER_BYTES]) * self.back[:max(n + 1 - TRIGGER_BYTES, 0)] \
            if n >= TRIGGER_BYTES else np.zeros(0, np.uint64)
        at = np.flatnonzero((rolling * MIX) >> np.uint64(64 - TRIGGER_BITS) == 0)
        at = at[at + TRIGGER_BYTES <= self.end_of[at]]
        same = self.end_of[at[:-1]] == self.end_of[at[1:]]
        a, b = at[:-1][same], at[1:][same] + TRIGGER_BYTES
        fits = b - a <= length
        self.phrases = a[fits], b[fits]

        cuts = np.union1d(at, self.starts[sizes > 0])
        after = np.minimum(np.append(cuts[1:], n), self.end_of[cuts]) if len(cuts) else cuts
        used = self.valid[cuts] if len(cuts) else np.zeros(0, bool)
        self.stretches = cuts[used], after[used]
        reach = np.minimum(self.stretches[1] - 1 + length, self.end_of[self.stretches[0]])
        keys = np.concatenate([self.hash(*self.phrases), self.hash(self.stretches[0], reach) ^ MIX])
        self.keys, self.which, count = np.unique(keys, return_inverse=True, return_counts=True)
        self.counts = np.minimum(count, 2).astype(np.uint8)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the strings between positions; equal strings have equal ones."""
        h = (self.sums[end] - self.sums[start]) * self.back[start]
        return (h ^ (h >> np.uint64(32))) * MIX

    def cover(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Which positions lie in one of the ranges."""
        n = len(self.text) + 1
        return np.cumsum(np.bincount(start, minlength=n) - np.bincount(end, minlength=n))[:-1] > 0

    def settle(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions whose string is known to repeat, those still open, and those to show to others."""
        if not len(self.keys):
            none = np.zeros(len(self.text), bool)
            return none, none, none
        known = answers[self.which]
        a, b = self.phrases
        alone = known[:len(a)] == 0
        single = self.cover(np.maximum(b[alone] - self.length, self.starts[np.searchsorted(self.ends, a[alone], "right")]), a[alone] + 1)
        a, b = self.stretches
        of_stretch = known[len(known) - len(a):]
        repeated = self.cover(a[of_stretch > 0], b[of_stretch > 0]) & self.valid
        mine = np.flatnonzero(of_stretch == 2)
        _, once = np.unique(self.which[len(known) - len(a):][mine], return_index=True)
        shown = self.cover(a[mine[once]], b[mine[once]]) & self.valid
        return repeated, self.valid & ~repeated & ~single, shown

    def strings(self, answers: np.ndarray):
        """What ``settle`` returns, then the distinct hashes of open and shown strings with counts and places."""
        repeated, still_open, shown = self.settle(answers)
        at = np.flatnonzero(still_open | shown)
        keys, which, _ = np.unique(self.hash(at, at + self.length), return_inverse=True, return_counts=True)
        counts = np.minimum(np.bincount(which, 1 + shown[at], len(keys)), 2).astype(np.uint8)
        return repeated, at, keys, which, counts


def _texts(table: pa.Table) -> list[bytes]:
    return [t or b"" for t in table.column("text").cast(pa.binary()).to_pylist()]


def find_repeats(texts: DataFrame, length: int = 200) -> tuple[DataFrame, DataFrame]:
    """Stored blocks of ``texts`` and the answers that tell which strings of ``length`` bytes repeat."""
    checkpoint_root(texts.sparkSession)
    stored = blocks.store_blocks(texts)
    bits = blocks.range_bits(texts.sparkSession)

    def send_phrases(table):
        parsed = Parsed(_texts(table), length)
        return blocks.messages(table.column("block")[0].as_py(), parsed.keys, parsed.counts, bits)

    def dictionary(which, sums, first):
        out = (sums[which] > 1).astype(np.uint8)
        out[first] *= 2
        return out

    phrases = blocks.answer(stored.select("text", "block").groupBy("block").applyInArrow(send_phrases, blocks.MESSAGE),
                            bits, "u1", dictionary).checkpoint()

    def send_strings(table, known):
        if not table.num_rows:
            return blocks.messages(0, np.zeros(0, np.uint64), np.zeros(0, np.uint8), bits)
        _, _, keys, _, counts = Parsed(_texts(table), length).strings(blocks.in_key_order(known, np.uint8))
        return blocks.messages(table.column("block")[0].as_py(), keys, counts, bits)

    sent = (stored.select("text", "block").groupBy("block").cogroup(phrases.groupBy("block"))
            .applyInArrow(send_strings, blocks.MESSAGE))
    strings = blocks.answer(sent, bits, "u1", lambda which, sums, first: (sums[which] > 1).astype(np.uint8))
    return stored, phrases.withColumn("step", F.lit(0)).union(strings.withColumn("step", F.lit(1)))


def repeated_spans(texts: list[bytes], answers: pa.Table, length: int) -> list[list[tuple[int, int]]]:
    """For each text of a block, the maximal runs of bytes covered by repeated strings."""
    parsed = Parsed(texts, length)
    step = answers.column("step").to_numpy()
    repeated, at, keys, which, _ = parsed.strings(blocks.in_key_order(answers.filter(pa.array(step == 0)), np.uint8))
    if len(keys):
        repeated[at[blocks.in_key_order(answers.filter(pa.array(step == 1)), np.uint8)[which] > 0]] = True
    starts = np.flatnonzero(repeated)
    covered = np.concatenate([[False], parsed.cover(starts, starts + length), [False]])
    edges = np.flatnonzero(covered[1:] != covered[:-1])
    edges = np.union1d(edges, parsed.starts[covered[parsed.starts + 1] & covered[parsed.starts]]) if len(edges) else edges
    spans = []
    for start, end in zip(parsed.starts, parsed.ends):
        inside = edges[np.searchsorted(edges, start):np.searchsorted(edges, end)].tolist() if end > start else []
        points = [*inside, int(end)]
        spans.append([(p - int(start), q - int(start)) for p, q in zip(points, points[1:]) if covered[p + 1]])
    return spans


def without_repeats(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """``docs`` with ``kept binary`` and ``removed array<struct<start, end>>`` in place of the text.

    Every byte of UTF-8 text covered by a string of ``length`` bytes that starts anywhere else too,
    in the same or another text, is removed; strings do not cross texts and are judged on the
    input. Null texts count as empty, and repeated rows as texts of their own.
    """
    names = [c for c in docs.columns if c != text]
    plain = docs.select(*(F.col(c).alias(f"c{i}") for i, c in enumerate(names)), F.col(text).alias("text"))
    stored, answers = find_repeats(plain, length)
    schema = plain.drop("text").schema.add("kept", "binary").add("removed", SPANS)

    def cut(table, known):
        texts = _texts(table)
        spans = repeated_spans(texts, known, length) if texts else []
        kept = []
        for value, found in zip(texts, spans):
            edges = [0, *(p for span in found for p in span), len(value)]
            kept.append(b"".join(value[a:b] for a, b in zip(edges[::2], edges[1::2])))
        removed = pa.array([[{"start": a, "end": b} for a, b in s] for s in spans],
                           pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return table.drop_columns(["text", "block"]).append_column("kept", pa.array(kept, pa.binary())).append_column("removed", removed)

    done = stored.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, schema)
    return done.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(names)), "kept", "removed")
