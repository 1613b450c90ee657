"""Text scores from a context-tree weighting model and from word counts.

Each byte is split into eight binary decisions. For every decision and every context of 0 to
``DEPTH`` preceding bytes, the training texts give counts of both outcomes, from which a
Krichevsky-Trofimov estimate follows. Context-tree weighting mixes the estimates of all depths;
the weight of a depth comes from how well it and the deeper ones would have coded the training
texts. A text starts after and ends with a byte that UTF-8 never uses, so the probabilities of all
texts sum to one.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm import blocks
from weft.session import checkpoint_root

DEPTH = 5
END = b"\xff"
PAIR_BITS = 16
GRAM_PARTS = 1 << 24
END_WORD = b" "


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series eight steps up."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3)) - np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))


# Most contexts are rare, so the logarithms of small counts are looked up.
SMALL = {plus: log_gamma(np.arange(4096) + plus) for plus in (0.5, 1.0)}


def log_gamma_of_count(count: np.ndarray, plus: float) -> np.ndarray:
    """``log_gamma(count + plus)`` for whole numbers, where ``plus`` is 0.5 or 1."""
    out = SMALL[plus][np.minimum(count, len(SMALL[plus]) - 1).astype(np.int64)]
    large = count >= len(SMALL[plus])
    if large.any():
        out[large] = log_gamma(count[large] + plus)
    return out


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return log_gamma_of_count(zeros, 0.5) + log_gamma_of_count(ones, 0.5) - log_gamma_of_count(zeros + ones, 1.0) - np.log(np.pi)


def decisions(symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte the nodes (1 to 255) and outcomes of its eight binary decisions."""
    place = np.arange(8)
    whole = 256 + symbol.astype(np.int64)[:, None]
    return whole >> (8 - place), (whole >> (7 - place)) & 1


class Weighted:
    """Counts of both outcomes of some decisions, and how each weighs its own estimate against the deeper ones."""

    def __init__(self, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray | None):
        self.zeros, self.ones, self.deepest = zeros, ones, deeper is None
        own = log_estimate(zeros, ones)
        self.odds = np.zeros_like(own) if deeper is None else own - deeper
        self.coded = own if deeper is None else np.logaddexp(own, deeper) - np.log(2)

    def mix(self, at, bit: np.ndarray, deeper: np.ndarray | None) -> np.ndarray:
        """Probability of an outcome of the decisions ``at``, given that by the deeper estimates."""
        zeros, ones = self.zeros[at], self.ones[at]
        own = (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1.0)
        if self.deepest:
            return own
        weight = 1 / (1 + np.exp(-np.clip(self.odds[at], -700, 700)))
        return weight * own + (1 - weight) * deeper


class Subtree:
    """The contexts that end in one pair of bytes.

    ``keys`` are distinct sorted byte strings as numbers: the bytes before, nearest first, then the
    byte itself. In that order, all strings that share a context and the first bits of the byte are
    neighbours, so each decision is a run of strings, and only decisions that occur take room.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.levels = keys, []
        keys = keys >> np.uint64(8 * (7 - DEPTH))
        shorter = below = None
        for depth in range(DEPTH, 1, -1):
            if below is not None:
                # Without the furthest byte of the context.
                keys, shorter = np.unique(keys >> np.uint64(16) << np.uint64(8) | keys & np.uint64(255), return_inverse=True)
                counts = np.bincount(shorter, counts, len(keys))
            level = []
            for place in range(8):
                decision = keys >> np.uint64(8 - place)
                new = np.ones(len(keys), bool)
                new[1:] = decision[1:] != decision[:-1]
                first, run = np.flatnonzero(new), np.cumsum(new) - 1
                every = np.bincount(run, counts, len(first))
                ones = np.bincount(run, counts * (keys >> np.uint64(7 - place) & np.uint64(1)), len(first))
                deeper = None if below is None else np.bincount(run[shorter[below[place][0]]], below[place][2].coded, len(first))
                level.append((first, run, Weighted(every - ones, ones, deeper)))
            self.levels.append((shorter, level))
            below = level
        self.symbols = (keys & np.uint64(255)).astype(np.int64)

    def top(self) -> list[tuple[np.ndarray, Weighted]]:
        """The nodes and weighted counts of the decisions after the pair of bytes alone."""
        return [((256 + self.symbols[first]) >> (8 - place), weighted) for place, (first, _, weighted) in enumerate(self.levels[-1][1])]

    def log10(self, keys: np.ndarray, top: list[Weighted]) -> np.ndarray:
        """Log10 probability of each key's last byte after the others; every key must be in the tree."""
        node, bit = decisions(keys >> np.uint64(8 * (7 - DEPTH)) & np.uint64(255))
        last = (keys >> np.uint64(56)).astype(np.int64)
        at, p, total = np.searchsorted(self.keys, keys), [None] * 8, np.zeros(len(keys))
        for shorter, level in self.levels:
            at = at if shorter is None else shorter[at]
            p = [weighted.mix(run[at], bit[:, i], p[i]) for i, (_, run, weighted) in enumerate(level)]
        for i in range(8):
            after_one = top[0].mix((last, node[:, i]), bit[:, i], p[i])
            total += np.log10(top[1].mix(node[:, i], bit[:, i], after_one))
        return total


class Grams:
    """The strings of ``DEPTH`` bytes and the next one in the texts of a block."""

    def __init__(self, texts: list[bytes]):
        stream = np.frombuffer(b"".join(END * DEPTH + t + END for t in texts), np.uint8)
        sizes = np.array([len(t) + 1 for t in texts], np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        keys = np.zeros(max(0, len(stream) - DEPTH), np.uint64)
        for i, back in enumerate([*range(1, DEPTH + 1), 0]):
            keys |= stream[DEPTH - back:len(stream) - back].astype(np.uint64) << np.uint64(56 - 8 * i)
        # Strings that end in the filling before a text are none of its own.
        inside = np.arange(self.ends[-1] if len(texts) else 0) + np.repeat(DEPTH * np.arange(len(texts)), sizes)
        self.which, distinct = pd.factorize(keys[inside])
        order = np.argsort(distinct)
        self.keys = distinct[order]
        self.rank = np.empty_like(order)
        self.rank[order] = np.arange(len(order))

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each key occurs in the chosen texts."""
        some = self.which[np.repeat(chosen, self.ends - self.starts)]
        out = np.zeros(len(self.keys), np.int64)
        out[self.rank] = np.bincount(some, minlength=len(self.keys))
        return out

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each text the sum of its keys' values."""
        total = np.concatenate([[0.0], np.cumsum(values[self.rank][self.which])])
        return total[self.ends] - total[self.starts]


class Words:
    """The distinct words of a block by hash, with their counts in each text."""

    def __init__(self, texts: list[bytes]):
        numbers: dict[bytes, int] = {END_WORD: 0}
        self.each = []
        for text in texts:
            found = Counter(text.split())
            found[END_WORD] = 1
            at = np.fromiter((numbers.setdefault(w, len(numbers)) for w in found), np.int64, len(found))
            self.each.append((at, np.fromiter(found.values(), np.int64, len(found))))
        keys = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in numbers), np.uint64, len(numbers))
        self.keys, self.rank = np.unique(keys, return_inverse=True)

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.keys), np.int64)
        for (at, n), wanted in zip(self.each, chosen):
            if wanted:
                out[self.rank[at]] += n
        return out


def _texts(table: pa.Table) -> list[bytes]:
    return [(t or b"").lower() for t in table.column("text").cast(pa.binary()).to_pylist()]


def _merge(table: pa.Table, bits: int, keep: bool = False):
    part = table.column("part")[0].as_py() % GRAM_PARTS
    keys = np.concatenate([blocks.unpack_keys(k.as_py(), part, bits) for k in table.column("keys")])
    counts = np.concatenate([np.frombuffer(c.as_py(), "<i8") for c in table.column("counts")])
    distinct, which = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(which, counts, len(distinct)), which


def learn(stored: DataFrame) -> tuple[DataFrame, list[Weighted]]:
    """Counts of all byte strings in the training texts, by their last two context bytes, and the top of the tree.

    The top has 257 contexts of 255 decisions at most, whatever the corpus.
    """
    def count(table):
        grams = Grams(_texts(table))
        counts = grams.counts(np.ones(len(grams.starts), bool))
        return blocks.messages(table.column("block")[0].as_py(), grams.keys, counts, PAIR_BITS)

    def total(table):
        keys, counts, _ = _merge(table, PAIR_BITS)
        return pa.table({"part": table.column("part").slice(0, 1), "keys": pa.array([keys.tobytes()], pa.binary()),
                         "counts": pa.array([counts.astype("<i8").tobytes()], pa.binary())})

    counted = (stored.where("train").select("text", "block").groupBy("block").applyInArrow(count, blocks.MESSAGE)
               .groupBy("part").applyInArrow(total, "part int, keys binary, counts binary").checkpoint())

    def tops(batches):
        for batch in batches:
            for part, keys, counts in zip(*(batch.column(c).to_pylist() for c in ("part", "keys", "counts"))):
                for node, found in Subtree(np.frombuffer(keys, "<u8"), np.frombuffer(counts, "<i8")).top():
                    yield pa.RecordBatch.from_pydict({"last": pa.array([part >> 8] * len(node), pa.int32()), "node": pa.array(node, pa.int32()),
                                                      "zeros": found.zeros, "ones": found.ones, "coded": found.coded})

    rows = (counted.mapInArrow(tops, "last int, node int, zeros double, ones double, coded double").groupBy("last", "node")
            .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("coded").alias("coded")).toPandas())
    counts, coded = np.zeros((256, 256, 2)), np.zeros((256, 256))
    counts[rows["last"], rows["node"]] = rows[["zeros", "ones"]].to_numpy()
    coded[rows["last"], rows["node"]] = rows["coded"]
    first = Weighted(counts[..., 0], counts[..., 1], coded)
    return counted, [first, Weighted(first.zeros.sum(0), first.ones.sum(0), first.coded.sum(0))]


def score_texts(docs: DataFrame, text: str = "text", train: str = "train") -> DataFrame:
    """``docs`` with scores in place of ``text``, learned from the rows whose boolean ``train`` is true.

    A-Z are lower-cased. ``score`` is the log10 probability of the text under the context-tree
    model and ``bits_per_byte`` its code length, the end included. ``n_tokens`` counts the words
    between ASCII white space and one end, ``n_known`` those seen in training, ``train_tokens`` all
    in training; ``base_score`` is the log10 probability of the tokens by smoothed word counts.
    Null texts count as empty; a null ``train`` as false. Scored texts ask for the counts of their own
    words and byte strings only, so neither table is ever in one place.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    names = [c for c in docs.columns if c != text]
    plain = docs.select(*(F.col(c).alias(f"c{i}") for i, c in enumerate(names)), F.coalesce(F.col(train), F.lit(False)).alias("train"),
                        F.col(text).alias("text"))
    stored = blocks.store_blocks(plain)
    bits = blocks.range_bits(spark)
    counted, levels = learn(stored)
    top = spark.sparkContext.broadcast(levels)

    def ask(table):
        texts, block = _texts(table), table.column("block")[0].as_py()
        words, grams = Words(texts), Grams(texts)
        strings = blocks.messages(block, grams.keys, np.zeros(0, np.int64), PAIR_BITS)
        strings = strings.set_column(0, "part", pa.array(strings.column("part").to_numpy() + GRAM_PARTS, pa.int32()))
        return pa.concat_tables([blocks.messages(block, words.keys, words.counts(table.column("train").to_numpy()), bits), strings])

    def reply(asked, known):
        if not asked.num_rows:
            return pa.table({"block": pa.array([], pa.int64()), "part": pa.array([], pa.int32()), "answers": pa.array([], pa.binary())})
        part, block = asked.column("part")[0].as_py(), asked.column("block").to_pylist()
        if part < GRAM_PARTS:
            _, totals, which = _merge(asked, bits)
            answers = totals.astype("<i8")[which]
            extra = [np.array([totals.sum(), (totals > 0).sum()], "<i8").tobytes()]
            sizes = [len(k.as_py()) // 7 for k in asked.column("keys")]
        else:
            each = [blocks.unpack_keys(k.as_py(), part - GRAM_PARTS, PAIR_BITS) for k in asked.column("keys")]
            sizes, extra = [len(k) for k in each], []
            distinct, which = np.unique(np.concatenate(each), return_inverse=True)
            seen, counts = (np.frombuffer(known.column(c)[0].as_py(), t) if known.num_rows else np.zeros(0, t)
                            for c, t in (("keys", "<u8"), ("counts", "<i8")))
            every = np.union1d(distinct, seen)
            n = np.zeros(len(every), np.int64)
            n[np.searchsorted(every, seen)] = counts
            answers = Subtree(every, n).log10(distinct, top.value).astype("<f4")[which]
        cuts = np.cumsum([0, *sizes])
        sent = [answers[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] + extra
        block += [-1] * len(extra)
        return pa.table({"block": pa.array(block, pa.int64()), "part": pa.array([part] * len(block), pa.int32()), "answers": pa.array(sent, pa.binary())})

    asked = stored.select("text", "train", "block").groupBy("block").applyInArrow(ask, blocks.MESSAGE)
    parts = counted.withColumn("part", F.col("part") + GRAM_PARTS)
    answers = asked.groupBy("part").cogroup(parts.groupBy("part")).applyInArrow(reply, blocks.ANSWER).checkpoint()

    def finish(table, known):
        texts = _texts(table)
        if not texts:
            return out_table(table, [], [], [], [], [])
        part = known.column("part").to_numpy()
        words, grams = Words(texts), Grams(texts)
        counts = blocks.in_key_order(known.filter(pa.array(part < GRAM_PARTS)), "<i8")[words.rank]
        scores = grams.sums(blocks.in_key_order(known.filter(pa.array(part >= GRAM_PARTS)), "<f4").astype(np.float64))
        logs = np.log10(counts + 0.5)
        tokens = [int(n.sum()) for _, n in words.each]
        return out_table(table, tokens, [int(n[counts[at] > 0].sum()) for at, n in words.each],
                         [float(logs[at] @ n) for at, n in words.each], scores, -scores * np.log2(10) / (grams.ends - grams.starts))

    def out_table(table, tokens, known, base, scores, per_byte):
        made = table.drop_columns(["text", "train", "block"])
        for name, values, kind in (("n_tokens", tokens, pa.int64()), ("n_known", known, pa.int64()), ("base_score", base, pa.float64()),
                                   ("score", scores, pa.float64()), ("bits_per_byte", per_byte, pa.float64())):
            made = made.append_column(name, pa.array(values, kind))
        return made

    schema = plain.drop("text", "train").schema
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double"), ("bits_per_byte", "double")):
        schema = schema.add(name, kind)
    summary = [np.frombuffer(r["answers"], "<i8") for r in answers.where("block = -1").select("answers").toLocalIterator()]
    total, distinct = (int(x) for x in np.sum(summary, axis=0)) if summary else (0, 0)
    done = stored.groupBy("block").cogroup(answers.where("block >= 0").groupBy("block")).applyInArrow(finish, schema)
    return done.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(names)), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                       (F.col("base_score") - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
                       "score", "bits_per_byte")
