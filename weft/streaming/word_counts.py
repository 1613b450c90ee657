"""Title word counts kept current while title lines arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from weft.operators.words import drop_stop_words, tokenize, word_count
from weft.sources.tables import read_table
from weft.streaming.store import StreamRun, run_update_stream, stream_table

COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("count", LongType())])


def stream_word_counts(lines: DataFrame, stop_words: DataFrame, run: StreamRun,
                       available_now: bool = True):
    """Maintain word counts of streamed lines; each micro-batch stores the counts it changed."""
    spark = lines.sparkSession
    store = run.store(spark, "counts", COUNT_SCHEMA)
    counts = word_count(drop_stop_words(tokenize(lines, keep=()).select("word"), stop_words))
    return run_update_stream(counts, run, store.write, available_now), store


def current_counts(store) -> DataFrame:
    """The latest count of every word: the value from the last batch that changed it."""
    rows = store.read()
    return rows.groupBy("word").agg(F.max_by("count", "batch").alias("count"))


def title_word_counts_streaming(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """``word, count``: stream ``titles`` through the counting job until caught up; return the counts."""
    run = StreamRun(spark, run_dir, "title-word-counts")
    lines = stream_table(spark, data_dir, "titles", max_files).select("line_no", "text")
    stop = read_table(spark, data_dir, "stop_words").select("word")
    _, store = stream_word_counts(lines, stop, run)
    return current_counts(store)
