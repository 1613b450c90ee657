"""1-gram table operators: typed load, row counts, group sizes, distinct pairs, self-join sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

NGRAM_SCHEMA = StructType([
    StructField("word", StringType()), StructField("count1", IntegerType()),
    StructField("count2", IntegerType()), StructField("count3", IntegerType())])


def apply_schema(df: DataFrame, schema: StructType = NGRAM_SCHEMA) -> DataFrame:
    """Project ``df`` onto ``schema``, casting each column to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null field."""
    return df.dropna(how="any")


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with at least one null field: the ones ``complete_rows`` sets aside."""
    cond = None
    for c in df.columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond)


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_matching(df: DataFrame, col: str, value: str, name: str = "count") -> DataFrame:
    """One row, also when zero: rows whose ``col`` equals ``value`` exactly."""
    return df.where(F.col(col) == F.lit(value)).agg(F.count(F.lit(1)).alias(name))


def group_frequency(df: DataFrame, by: str = "word") -> DataFrame:
    """``by, count``: rows per distinct value; null values form one group."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("count"))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct projection; nulls compare equal."""
    return df.select(*cols).distinct()


def self_join_size(df: DataFrame, on: str, name: str = "pairs") -> DataFrame:
    """One row: the size of the equi self-join of ``df`` on ``on``, self-pairs included.

    A group of g equal non-null keys joins into g^2 pairs, so the size is the sum of g^2
    over the groups; computing it from group sizes avoids materialising the pairs.
    """
    groups = df.where(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("g"))
    return groups.agg(F.coalesce(F.sum(F.col("g") * F.col("g")), F.lit(0)).cast("bigint").alias(name))
