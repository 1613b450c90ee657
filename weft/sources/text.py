"""Line-oriented text files: numbered reads, key/value lines and single-column lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def read_lines(spark: SparkSession, path: str, numbered: bool = False,
               line_sep: str | None = None) -> DataFrame:
    """One row per line: ``text`` and, when ``numbered``, its 0-based ``line_no`` in the input.

    Files are taken in path order and lines in file order. Numbering works per input split:
    the lines of a split are consecutive, so a line's number is the count of lines in all
    earlier splits plus its index within its own split. The table of splits has one row
    per split, which is what goes through the unpartitioned window.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    raw = reader.text(path).withColumnRenamed("value", "text")
    if not numbered:
        return raw
    tagged = raw.select(
        "text",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"))
    splits = tagged.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    starts = splits.select(
        "_file", "_block", "_first",
        (F.sum("_n").over(Window.orderBy("_file", "_block")) - F.col("_n")).alias("_start"))
    numbered_df = tagged.join(F.broadcast(starts), ["_file", "_block"])
    return numbered_df.select(
        (F.col("_start") + F.col("_id") - F.col("_first")).alias("line_no"), "text")


def write_key_values(df: DataFrame, path: str, key: str, value: str | None = None) -> None:
    """Write ``key<TAB>value`` lines, or bare key lines when ``value`` is None.

    A null value leaves the field after the tab empty.
    """
    cols = [F.col(key).cast("string")]
    if value is not None:
        cols.append(F.coalesce(F.col(value).cast("string"), F.lit("")))
    df.select(F.concat_ws("\t", *cols).alias("value")).write.mode("error").text(path)


def read_key_counts(spark: SparkSession, path: str, key: str = "key",
                    value: str = "count") -> DataFrame:
    """Read ``key<TAB>count`` lines back; the count is the text after the last tab.

    An empty count is null. Only LF ends a line, so a key holding a carriage return survives the round trip.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    count = F.substring_index("value", "\t", -1)
    head = F.expr("left(value, length(value) - length(substring_index(value, '\t', -1)) - 1)")
    return lines.select(head.alias(key), F.nullif(count, F.lit("")).cast("bigint").alias(value))


def read_value_list(spark: SparkSession, path: str, split_spaces: bool = False,
                    line_sep: str | None = None) -> DataFrame:
    """A lookup list with one value per line, or several per line separated by spaces."""
    lines = read_lines(spark, path, line_sep=line_sep).select(F.col("text").alias("value"))
    if split_spaces:
        lines = lines.select(F.explode(F.split("value", " +")).alias("value"))
    return lines.where(F.col("value") != "").distinct()
