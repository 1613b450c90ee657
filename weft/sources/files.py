"""Readers for the jobs' raw text inputs: link files, 1-gram TSV files and keyed CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.links import ParsedLinks, parse_adjacency
from weft.operators.ngrams import NGRAM_SCHEMA
from weft.operators.wide import ParsedRows, parse_keyed_lines
from weft.sources.delimited import read_unquoted
from weft.sources.text import read_lines


def read_adjacency(spark: SparkSession, path: str) -> ParsedLinks:
    """Link lines ``SRC: DST DST ...`` as ``src, dsts``, with malformed lines set aside."""
    return parse_adjacency(read_lines(spark, path).withColumnRenamed("text", "line"))


def read_ngrams(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated 1-gram lines under ``word, count1, count2, count3``; a malformed line fails the read."""
    return read_unquoted(spark, path, NGRAM_SCHEMA, "\t")


def read_keyed_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> ParsedRows:
    """Headerless, unquoted CSV whose first field is the row key; all fields stay text.

    Lines are numbered in file order, so a later line for a key can win when loading.
    """
    lines = read_lines(spark, path, numbered=True, line_sep="\n").select("line_no", F.col("text").alias("line"))
    return parse_keyed_lines(lines, columns)
