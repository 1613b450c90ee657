"""Spelling variants: words one edit apart, and the commoner form that each one leads to.

Pairs are found with asymmetric q-chunks. The shorter word of a pair is cut into two disjoint
chunks, and one edit leaves at least one of them whole. The other word contributes its positional
grams of the same lengths, and a preserved chunk meets one of them at most one place further on.
The part outside the preserved chunk is cut in two in the same way, since the edit leaves one of
those pieces whole as well; words therefore only meet if all but about a quarter of their letters
agree, and no common ending gathers a large share of the vocabulary. Met pairs are verified by
edit distance.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.session import checkpoint_root

MIN_LETTERS = 5
# Runs of Latin letters; A-Z are lower-cased before.
RUN = re.compile("[a-zÀ-ÿ]{%d,}" % MIN_LETTERS)
WORDS_AT_ONCE = 300_000


def word_counts(docs: DataFrame, text: str = "text", min_count: int = 3) -> DataFrame:
    """``word, n``: runs of five or more Latin letters with ``min_count`` or more occurrences in all texts.

    Only A-Z are lower-cased. A task adds up the words it has seen before it sends them, so a word
    that is everywhere arrives a few times from each task.
    """
    def send(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches):
        counts = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(RUN.findall((value.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "replace")))
                if len(counts) > WORDS_AT_ONCE:
                    yield send(counts)
                    counts = Counter()
        yield send(counts)

    return (docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def _kept_parts(word: Column, letters: Column) -> Column:
    """What one edit to a word of ``letters`` letters may leave of ``word``: its start and its end, in four ways.

    Each way names the lengths of a preserved chunk and of the preserved half of the other chunk.
    """
    chunk = F.ceil(letters / 2).cast("int")
    rest = letters - chunk
    first, last = F.ceil(chunk / 2).cast("int"), rest - F.ceil(rest / 2).cast("int")
    ways = [(first, rest), (F.lit(0), letters - first), (letters - last, F.lit(0)), (chunk, last)]
    return F.array(*(F.concat_ws(" ", letters.cast("string"), F.lit(str(way)), F.substring(word, F.lit(1), start),
                                 F.substring(word, F.length(word) - end + 1, end)) for way, (start, end) in enumerate(ways)))


def near_words(words: DataFrame) -> DataFrame:
    """``a, b, n_a, n_b``: every pair of ``words(word, n)`` exactly one edit apart, once.

    An edit inserts, deletes or replaces one code point. Words have five letters or more.
    """
    letters = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(_kept_parts(F.col("word"), letters)).alias("part"))
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"),
                         F.explode(F.concat(_kept_parts(F.col("word"), letters), F.when(letters > MIN_LETTERS, _kept_parts(F.col("word"), letters - 1))
                                            .otherwise(F.array().cast("array<string>")))).alias("part"))
    one_edit = ((F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)
    return chunks.join(grams, "part").where(one_edit).select("a", "b", "n_a", "n_b").distinct()


def group_variants(words: DataFrame, dominance: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words(word, n)``; words are distinct.

    ``form`` is the commonest word one edit away (ties: the smallest) if it is at least
    ``dominance`` times as common, else null. ``root`` is where following the forms ends. Without
    rows the result is empty.
    """
    checkpoint_root(words.sparkSession)
    words = words.checkpoint()
    pairs = near_words(words)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).union(
        pairs.select("b", "a", "n_a"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.col("best.near").alias("form"), (-F.col("best")["col1"]).alias("form_n"))
    led = F.col("form_n") >= dominance * F.col("n")
    found = found.withColumns({"form": F.when(led, F.col("form")), "form_n": F.when(led, F.col("form_n"))}).checkpoint()
    # Each round doubles the steps taken; a form is at least twice as common, so a few rounds reach every end.
    roots = found.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = longer.drop("moved")
        if longer.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text: str = "text", min_count: int = 3) -> DataFrame:
    """Group the words of all texts by spelling; see ``word_counts`` and ``group_variants``.

    Null and empty texts hold no words, texts of any length are read whole, repeated rows count
    each time, and other columns are ignored.
    """
    return group_variants(word_counts(docs, text, min_count))
