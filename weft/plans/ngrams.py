"""1-gram jobs over ``ngrams(word, count1, count2, count3)``: count1 is a year, count2 occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import ngrams as ng
from weft.operators.changes import usage_changes
from weft.operators.ordering import top_k
from weft.session import scratch_path
from weft.sources.delimited import read_unquoted, write_unquoted
from weft.sources.tables import read_table


def _ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.apply_schema(read_table(spark, data_dir, "ngrams"))


def ngram_load(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """``word, count1, count2, count3`` under the declared schema; rows with a null field are set aside.

    The set-aside rows are written to ``rejects_dir``, or to a fresh folder under the
    checkpoint folder.
    """
    rows = _ngrams(spark, data_dir)
    ng.incomplete_rows(rows).write.mode("error").parquet(rejects_dir or scratch_path(spark, "ngrams-incomplete"))
    return ng.complete_rows(rows)


def ngram_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows ``ngram_load`` sets aside."""
    return ng.incomplete_rows(_ngrams(spark, data_dir))


def ngram_tsv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write complete 1-gram rows as unquoted tab-separated lines and read them back strictly."""
    path = f"{out_dir.rstrip('/')}/ngrams_tsv" if out_dir else scratch_path(spark, "ngrams_tsv")
    write_unquoted(ng.complete_rows(_ngrams(spark, data_dir)), path, "\t")
    return read_unquoted(spark, path, ng.NGRAM_SCHEMA, "\t")


def ngram_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_count``: all rows, nulls and repeats included."""
    return ng.row_count(_ngrams(spark, data_dir))


def ngram_word_match_count(spark: SparkSession, data_dir: str, word: str = "ATTRIBUTE") -> DataFrame:
    """``count``: rows whose word is exactly ``word`` (case-sensitive, untrimmed)."""
    return ng.count_matching(_ngrams(spark, data_dir), "word", word)


def ngram_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count``: rows per distinct word."""
    return ng.group_frequency(_ngrams(spark, data_dir), "word")


def ngram_usage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, year, share_before, share_after``: years in which a word's share of all usage changed lastingly."""
    rows = ng.complete_rows(_ngrams(spark, data_dir)).where("count2 > 0")
    return usage_changes(rows.select("word", F.col("count1").alias("year"), F.col("count2").cast("bigint").alias("n")))


def ngram_top_words(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """``rank, word, count``: the k words with the most rows, ties by word ascending."""
    freq = ng.group_frequency(_ngrams(spark, data_dir).where(F.col("word").isNotNull()), "word")
    return top_k(freq, [F.col("count").desc(), F.col("word").asc()], k).select("rank", "word", "count")


def ngram_distinct_word_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count1``: distinct pairs."""
    return ng.distinct_rows(_ngrams(spark, data_dir), ["word", "count1"])


def _first_distinct(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    pairs = _ngrams(spark, data_dir).where(F.col("word").isNotNull() & F.col("count1").isNotNull())
    order = [F.col("word").asc(), F.col("count1").asc()]
    return top_k(ng.distinct_rows(pairs, ["word", "count1"]), order, n, "position")


def ngram_word_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, occurrences, first_year, last_year, peak_year, peak_share`` of every word.

    The peak is the year in which the word made up the largest share of all occurrences, the
    earliest one if several are equal. Incomplete rows and rows without occurrences do not count.
    """
    rows = read_table(spark, data_dir, "ngrams").dropna().where("count2 > 0")
    yearly = rows.groupBy("word", F.col("count1").alias("year")).agg(F.sum("count2").alias("n"))
    totals = rows.groupBy(F.col("count1").alias("year")).agg(F.sum("count2").alias("total"))
    shared = yearly.join(totals, "year").withColumn("share", F.col("n") / F.col("total"))
    peak = F.max(F.struct("share", (-F.col("year")).alias("earlier")))
    return shared.groupBy("word").agg(F.sum("n").alias("occurrences"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                                      (-peak["earlier"]).alias("peak_year"), peak["share"].alias("peak_share"))


def ngram_first_distinct(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """``position, word, count1``: the first n distinct non-null pairs by word, then year."""
    return _first_distinct(spark, data_dir, n).select("position", "word", "count1")


def ngram_first_distinct_self_join_count(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """``pairs``: size of the self-join on count1 of the first n distinct pairs."""
    return ng.self_join_size(_first_distinct(spark, data_dir, n), "count1")


def ngram_year_self_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pairs``: size of the self-join on count1 over all distinct (word, count1) pairs."""
    return ng.self_join_size(ng.distinct_rows(_ngrams(spark, data_dir), ["word", "count1"]), "count1")


# DuckDB statements over the view ``ngrams``.
_FIRST = ("SELECT DISTINCT word, count1 FROM ngrams WHERE word IS NOT NULL AND count1 IS NOT NULL "
          "ORDER BY word, count1 LIMIT 100")

NGRAM_LOAD_SQL = ("SELECT word, count1, count2, count3 FROM ngrams WHERE word IS NOT NULL AND count1 IS NOT NULL "
                  "AND count2 IS NOT NULL AND count3 IS NOT NULL")
NGRAM_TSV_ROUNDTRIP_SQL = NGRAM_LOAD_SQL
NGRAM_LOAD_REJECTS_SQL = ("SELECT word, count1, count2, count3 FROM ngrams WHERE word IS NULL OR count1 IS NULL "
                          "OR count2 IS NULL OR count3 IS NULL")
NGRAM_ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS row_count FROM ngrams"
NGRAM_WORD_MATCH_COUNT_SQL = "SELECT count(*)::BIGINT AS count FROM ngrams WHERE word = 'ATTRIBUTE'"
NGRAM_WORD_FREQUENCY_SQL = "SELECT word, count(*)::BIGINT AS count FROM ngrams GROUP BY word"
NGRAM_TOP_WORDS_SQL = ("SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count "
                       "FROM (SELECT word, count(*)::BIGINT AS count FROM ngrams WHERE word IS NOT NULL GROUP BY word) "
                       "ORDER BY count DESC, word LIMIT 3")
NGRAM_DISTINCT_WORD_YEARS_SQL = "SELECT DISTINCT word, count1 FROM ngrams"
NGRAM_FIRST_DISTINCT_SQL = (f"SELECT CAST(row_number() OVER (ORDER BY word, count1) AS INTEGER) AS position, "
                            f"word, count1 FROM ({_FIRST})")
NGRAM_FIRST_DISTINCT_SELF_JOIN_COUNT_SQL = (
    f"SELECT count(*)::BIGINT AS pairs FROM ({_FIRST}) a JOIN ({_FIRST}) b ON a.count1 = b.count1")
NGRAM_YEAR_SELF_JOIN_SIZE_SQL = (
    "WITH d AS (SELECT DISTINCT word, count1 FROM ngrams WHERE count1 IS NOT NULL) "
    "SELECT count(*)::BIGINT AS pairs FROM d a JOIN d b ON a.count1 = b.count1")
