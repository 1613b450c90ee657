"""Word tokens, stop-word removal, word counts and count statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.text import PUNCTUATION_DELIMITERS, WORD_DELIMITERS, raw_pieces, strip_edges, word_tokens
from weft.operators.ordering import top_k

STATISTICS = ("Mean", "Sum", "Min", "Max", "Var")
# Lines whose words one task pairs. Their pairs, many times the words, are counted in its memory.
PAIRED_LINES = 25_000


def tokenize(lines: DataFrame, text: str = "text", delimiters: str = WORD_DELIMITERS,
             keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """One row per token: the ``keep`` columns, its 0-based ``position`` in the line and ``word``."""
    exploded = lines.select(*keep, F.posexplode(word_tokens(F.col(text), delimiters)))
    return exploded.withColumnRenamed("pos", "position").withColumnRenamed("col", "word")


def punct_pieces(lines: DataFrame, text: str = "text",
                 delimiters: str = PUNCTUATION_DELIMITERS) -> DataFrame:
    """One row per untrimmed, lower-cased piece split at punctuation only: ``word``."""
    return lines.select(F.explode(raw_pieces(F.col(text), delimiters)).alias("word"))


def clean_stop_words(stop_words: DataFrame, col: str = "word") -> DataFrame:
    """Distinct stop words, stripped of edge control characters and lower-cased."""
    cleaned = stop_words.select(F.lower(strip_edges(F.col(col))).alias("word"))
    return cleaned.where(F.col("word") != "").distinct()


def drop_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Anti join of tokens against the cleaned stop list.

    The stop list is a small lookup table; Catalyst broadcasts it when its estimated
    size is under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    return tokens.join(clean_stop_words(stop_words), "word", "left_anti")


def word_count(tokens: DataFrame) -> DataFrame:
    """``word, count`` over all token rows; partial aggregation runs before the shuffle."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 10, ties: str = "desc") -> DataFrame:
    """``rank, word, count``: the k largest counts, equal counts ordered by word ``ties``."""
    tie: Column = F.col("word").desc() if ties == "desc" else F.col("word").asc()
    return top_k(counts, [F.col("count").desc(), tie], k).select("rank", "word", "count")


def count_statistics(values: DataFrame, col: str = "count", center: str = "exact") -> DataFrame:
    """Integer Mean, Sum, Min, Max and Var of a column, as ``statistic, value`` rows.

    With n values, S their sum and Q their sum of squares, Mean = S div n. ``center="exact"``
    gives the floored population variance (nQ - S^2) div n^2; ``center="floored"`` centres
    on the floored mean m: (Q - 2mS + n m^2) div n. All arithmetic is exact in decimals.
    Empty input gives null values.
    """
    x = F.col(col).cast("decimal(38,0)")
    agg = values.agg(F.count(x).cast("decimal(38,0)").alias("n"), F.sum(x).alias("s"),
                     F.sum(x * x).alias("q"), F.min(x).alias("lo"), F.max(x).alias("hi"))
    # Every numerator is a non-negative integer, so integer ``div`` is the floor.
    if center == "exact":
        var = "(n * q - s * s) div (n * n)"
    elif center == "floored":
        var = "(q - 2 * (s div n) * s + n * (s div n) * (s div n)) div n"
    else:
        raise ValueError(f"unknown center {center!r}")
    wide = agg.selectExpr(
        "CAST(CASE WHEN n > 0 THEN s div n END AS BIGINT) AS Mean",
        "CAST(s AS BIGINT) AS Sum", "CAST(lo AS BIGINT) AS Min", "CAST(hi AS BIGINT) AS Max",
        f"CAST(CASE WHEN n > 0 THEN {var} END AS BIGINT) AS Var")
    return wide.unpivot([], list(STATISTICS), "statistic", "value")


def word_weights(tokens: DataFrame, lines: int | Column) -> DataFrame:
    """``word, line_no, occurrences, weight``: how strongly each of ``lines`` lines holds each word.

    The weight is occurrences * ln(lines / lines with the word), so a word found everywhere weighs 0.
    """
    held = tokens.groupBy("word", "line_no").agg(F.count(F.lit(1)).alias("occurrences"))
    # A count of rows would not read the occurrences, and Spark would split and group all lines once more for it.
    spread = held.groupBy("word").agg(F.count_if(F.col("occurrences") > 0).alias("_lines"))
    weight = F.col("occurrences") * F.log(F.lit(lines) / F.col("_lines"))
    return held.join(spread, "word").select("word", "line_no", "occurrences", weight.alias("weight"))


def word_pairs(tokens: DataFrame, lines: int, min_lines: int = 2) -> DataFrame:
    """``word_a, word_b, lines, lift``: words that at least ``min_lines`` lines hold together.

    ``tokens`` holds ``line_no, word``. The lift is how many times more lines hold both words than would by
    chance. Words of fewer than ``min_lines`` lines are dropped before pairing, and pairs are
    counted inside each task before they are shuffled. Tasks take equally many lines, however many there are.
    """
    held = tokens.select("line_no", "word").distinct()
    spread = held.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_lines)
    dealt = held.join(spread.select("word"), "word").repartition(lines // PAIRED_LINES + 1, "line_no")
    words = dealt.groupBy("line_no").agg(F.sort_array(F.collect_list("word")).alias("words"))
    first = words.select("words", F.posexplode("words").alias("at", "word_a"))
    pairs = first.select("word_a", F.explode(F.expr("slice(words, at + 2, size(words))")).alias("word_b"))
    counts = pairs.groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= min_lines)
    both = (counts.join(spread.select(F.col("word").alias("word_a"), F.col("n").alias("a")), "word_a")
            .join(spread.select(F.col("word").alias("word_b"), F.col("n").alias("b")), "word_b"))
    return both.select("word_a", "word_b", "lines", (F.col("lines") * F.lit(float(lines)) / (F.col("a") * F.col("b"))).alias("lift"))
