"""Phrases of two or three words that belong together, the best of each language.

A phrase is as good as its weakest cut: ``a * a / (l * r)`` of its count and those of the two
parts. Phrases grow best first. ``count(w1 w2) / count(w1)`` bounds the score of every phrase that
starts with ``w1 w2``, so three-word phrases are counted only where that bound reaches a threshold,
or where they can displace a two-word phrase that does. If too few phrases of some language pass its
threshold and survive, the frontier moves on to lower bounds. Once enough of them do, no uncounted
phrase can enter the result.

Tasks count phrases in bounded chunks. Which two-word phrases are frequent is found by 64-bit hashes
first, and reaches the tasks as a bit map of fixed size. A chance hit in the map costs some counting
and changes no result, since counts are exact and filtered afterwards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weft.session import checkpoint_root

CHUNK_BYTES = 6 << 20
MAP_BITS = 27
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SCALE = 1_000_000
# A-Z become lower case, tabs blanks, and the characters that end a piece line feeds.
PIECES = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else 10 if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))


class Chunk:
    """The words of some texts of one language: ``words``, and for each place its word's index and hash, and its piece."""

    def __init__(self, lang: str, texts: list[bytes]):
        data = np.frombuffer(b"\n".join(texts).translate(PIECES) + b"\n", np.uint8)
        inside = (data != 32) & (data != 10)
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        places = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
        self.lang, self.words = lang, places.dictionary
        self.at = places.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        self.piece = np.searchsorted(np.flatnonzero(data == 10), starts)
        seed = xxhash.xxh32_intdigest(lang)
        self.hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.words.to_pylist()], np.uint64)

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places where a phrase of ``size`` words starts, and the phrases' hashes."""
        n = max(len(self.at) - size + 1, 0)
        starts = np.flatnonzero(self.piece[:n] == self.piece[size - 1:])
        return starts, self.hash(starts, size)

    def hash(self, starts: np.ndarray, size: int) -> np.ndarray:
        total = np.zeros(len(starts), np.uint64)
        for i in range(size):
            total = total * FACTOR + self.hashes[self.at[starts + i]]
        return total

    def counts(self, starts: np.ndarray, size: int) -> pa.RecordBatch:
        """``lang, phrase, hash, n`` of the phrases that start at ``starts``."""
        codes = np.zeros(len(starts), np.int64)
        for i in range(size):
            # Codes are numbered anew for each word, so that they never outgrow 64 bits.
            _, codes = np.unique(codes * len(self.words) + self.at[starts + i], return_inverse=True)
        _, first, n = np.unique(codes, return_index=True, return_counts=True)
        parts = [self.words.take(pa.array(self.at[starts[first] + i])) for i in range(size)]
        phrase = pc.binary_join_element_wise(*parts, " ")
        return pa.RecordBatch.from_arrays([pa.array([self.lang] * len(n), pa.string()), phrase, pa.array(self.hash(starts[first], size).view(np.int64)),
                                           pa.array(n, pa.int64())], ["lang", "phrase", "hash", "n"])


def _cut(text: bytes) -> Iterator[bytes]:
    """The text in parts of about ``CHUNK_BYTES``, cut where a piece ends."""
    while len(text) > CHUNK_BYTES:
        end = max(text.rfind(stop, 0, CHUNK_BYTES) for stop in (b".", b"\n", b",")) + 1
        if not end:
            break
        yield text[:end]
        text = text[end:]
    yield text


def _chunks(batches) -> Iterator[Chunk]:
    """Texts gathered by language until they fill a chunk; batches hold ``lang`` and ``text``."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            for part in _cut((text.as_py() or "").encode("utf-8", "surrogatepass")):
                held[lang.as_py()].append(part)
                size += len(part)
                if size >= CHUNK_BYTES:
                    yield from (Chunk(*item) for item in held.items())
                    held, size = defaultdict(list), 0
    yield from (Chunk(*item) for item in held.items())


def _counted(docs: DataFrame, phrases: Callable[[Chunk], Iterator[pa.RecordBatch]]) -> DataFrame:
    """``lang, phrase, hash, n`` summed over all chunks."""
    def count(batches):
        for chunk in _chunks(batches):
            yield from phrases(chunk)

    return (docs.mapInArrow(count, "lang string, phrase string, hash long, n long")
            .groupBy("lang", "phrase", "hash").agg(F.sum("n").alias("n")))


def _bit_map(hashes: DataFrame) -> np.ndarray:
    """A bit for the lowest ``MAP_BITS`` bits of each ``hash``; 16 MB however many there are."""
    slot = F.col("hash").bitwiseAND((1 << MAP_BITS) - 1)
    rows = (hashes.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, CAST(hash & 63 AS INT)))").alias("bits"))
            .toArrow())
    bits = np.zeros(1 << MAP_BITS - 6, np.int64)
    bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return bits.view(np.uint8)


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes & np.uint64((1 << MAP_BITS) - 1)
    return bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1


def frequent_hashes(docs: DataFrame, min_count: int) -> DataFrame:
    """``hash`` of every two-word phrase with ``min_count`` or more occurrences, and perhaps of a few others."""
    def count(batches):
        for chunk in _chunks(batches):
            keys, n = np.unique(chunk.phrases(2)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], ["hash", "n"])

    sums = docs.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return sums.where(F.col("n") >= min_count).select("hash")


def with_scores(phrases: DataFrame, counts: DataFrame, words: int) -> DataFrame:
    """Add ``l, r, score`` of the lowest-scoring cut to ``phrases(lang, phrase, a)`` of ``words`` words."""
    scored = phrases
    for k in range(1, words):
        for side, part in (("l", F.substring_index("phrase", " ", k)), ("r", F.substring_index("phrase", " ", k - words))):
            found = counts.select("lang", F.col("phrase").alias("_part"), F.col("n").alias(f"{side}{k}"))
            scored = scored.withColumn("_part", part).join(found, ["lang", "_part"]).drop("_part")
    cuts = [F.struct(F.expr(f"CAST(({SCALE} * CAST(a AS DECIMAL(14,0)) * CAST(a AS DECIMAL(14,0))) div "
                            f"(CAST(l{k} AS DECIMAL(14,0)) * CAST(r{k} AS DECIMAL(14,0))) AS BIGINT)").alias("score"),
                     F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in range(1, words)]
    return scored.withColumn("_cut", F.least(*cuts) if words > 2 else cuts[0]).select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")


def _thresholds(pairs: DataFrame, aim: int) -> DataFrame:
    """``lang, threshold``: a score that ``aim`` two-word phrases or a few more reach, 0 where there are fewer.

    Scores are counted in ranges first, so a language is never sorted as a whole.
    """
    ranges = pairs.groupBy("lang", F.floor(8 * F.log2(F.col("score") + 1)).alias("range")).agg(F.count("*").alias("n"), F.min("score").alias("low"))
    reached = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("range")))
    return (ranges.withColumn("reached", reached).groupBy("lang")
            .agg(F.coalesce(F.max(F.when(F.col("reached") >= aim, F.col("low"))), F.lit(0)).alias("threshold")))


def top_collocations(docs: DataFrame, lang: str = "lang", text: str = "text", limit: int = 2000, min_count: int = 10,
                     absorbed_percent: int = 50) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``limit`` best phrases of each language.

    Phrases have two or three words and ``a >= min_count`` occurrences within pieces between
    punctuation marks. ``l`` and ``r`` count the parts of the lowest-scoring cut, ``n`` all words of
    the language; the score is ``a * a / (l * r)`` in millionths. A two-word phrase gives way to a
    longer one around it that has at least ``absorbed_percent`` of its occurrences. Order: score, then
    ``a``, both falling, then phrase.

    A null language is ``und``, a null text empty; repeated rows count each time, other columns are
    ignored, and without phrases the result is empty.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    frequent = _bit_map(frequent_hashes(docs, min_count))

    def shorter(chunk):
        everywhere = np.arange(len(chunk.at))
        yield pa.RecordBatch.from_arrays([pa.array([chunk.lang]), pa.array([""]), pa.array([0], pa.int64()), pa.array([len(everywhere)], pa.int64())],
                                         ["lang", "phrase", "hash", "n"])
        yield chunk.counts(everywhere, 1)
        starts, hashes = chunk.phrases(2)
        yield chunk.counts(starts[_has(frequent, hashes)], 2)

    counts = _counted(docs, shorter).where(F.col("n") >= min_count).checkpoint()
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    two = counts.where("instr(phrase, ' ') > 0").withColumnRenamed("n", "a")
    pairs = with_scores(two, counts, 2).join(two.select("lang", "phrase", "hash"), ["lang", "phrase"]).checkpoint()
    aim = 2 * limit
    while True:
        threshold = _thresholds(pairs, aim)
        open_pairs = pairs.join(threshold, "lang").checkpoint()
        grow = _bit_map(open_pairs.where(F.floor(F.lit(SCALE) * F.col("a") / F.col("l")) + 1 >= F.col("threshold")))
        kept = _bit_map(open_pairs.where("score >= threshold"))

        def longer(chunk):
            starts, _ = chunk.phrases(3)
            before, after = chunk.hash(starts, 2), chunk.hash(starts + 1, 2)
            admitted = _has(grow, before) & _has(frequent, after) | _has(frequent, before) & _has(kept, after)
            yield chunk.counts(starts[admitted], 3)

        three = _counted(docs, longer).where(F.col("n") >= min_count).select("lang", "phrase", F.col("n").alias("a")).checkpoint()
        around = (three.select("lang", F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"), "a")
                  .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
        alone = pairs.join(around, ["lang", "phrase"], "left").where(f"around is null or 100 * around < {absorbed_percent} * a")
        best = (alone.select("lang", "phrase", "a", "l", "r", "score").unionByName(with_scores(three, counts, 3))
                .join(threshold, "lang").where("score >= threshold").checkpoint())
        found = threshold.join(best.groupBy("lang").agg(F.count("*").alias("found")), "lang", "left")
        if found.where(f"threshold > 0 and coalesce(found, 0) < {limit}").isEmpty():
            break
        aim *= 8
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
