"""Keyed column-family tables: rows under a row key, cells grouped into families.

A table is a DataFrame ``row_key string`` plus one struct column per family whose fields
are the family's qualifiers; a family without declared qualifiers is a
``map<string,string>``. A put writes one cell ``(row_key, family, qualifier, value)``; per cell the
latest put wins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

Families = Mapping[str, Sequence[str] | None]


class ParsedRows(NamedTuple):
    """Lines split into fields: ``rows`` with the expected field count, ``malformed`` the rest."""
    rows: DataFrame
    malformed: DataFrame


def parse_keyed_lines(lines: DataFrame, columns: Sequence[str]) -> ParsedRows:
    """Split ``line_no, line`` rows at every comma into ``columns``, verbatim.

    One trailing carriage return is removed first and empty lines are skipped. Lines
    without exactly ``len(columns)`` fields are set aside as ``line_no, line``.
    """
    text = F.regexp_replace("line", "\\r\\z", "")
    base = lines.select("line_no", text.alias("text")).where(F.col("text") != "")
    split = base.select("line_no", "text", F.split("text", ",", -1).alias("f"))
    ok = F.size("f") == len(columns)
    rows = split.where(ok).select("line_no", *[F.col("f")[i].alias(n) for i, n in enumerate(columns)])
    return ParsedRows(rows, split.where(~ok).select("line_no", F.col("text").alias("line")))


class Cell(NamedTuple):
    family: str
    qualifier: str
    column: str


def table_schema(families: Families, key: str = "row_key") -> StructType:
    """Schema of a table: the key, then a struct (declared qualifiers) or a map per family."""
    fields = [StructField(key, StringType(), False)]
    for family, qualifiers in families.items():
        if qualifiers is None:
            fields.append(StructField(family, MapType(StringType(), StringType())))
        else:
            fields.append(StructField(family, StructType([StructField(q, StringType()) for q in qualifiers])))
    return StructType(fields)


def create_table(spark: SparkSession, path: str, families: Families, key: str = "row_key") -> DataFrame:
    """Create an empty table with the given families at ``path`` and return it."""
    schema = table_schema(families, key)
    spark.createDataFrame([], schema).write.mode("error").parquet(path)
    return spark.read.schema(schema).parquet(path)


def by_key(table: DataFrame, key: str = "row_key") -> DataFrame:
    """The table range-partitioned and sorted by key.

    Written in this order, files and row groups can be skipped by their min/max statistics
    when a key is looked up.
    """
    return table.repartitionByRange(key).sortWithinPartitions(key)


def latest_rows(rows: DataFrame, order: str, columns: Sequence[str]) -> DataFrame:
    """``row_key`` and ``columns`` of each key's row with the greatest ``order``; null orders come first."""
    best = rows.groupBy("row_key").agg(F.max(F.struct(order, *columns)).alias("row"))
    return best.select("row_key", *[F.col("row")[c].alias(c) for c in columns])


def with_puts(rows: DataFrame, order: str, puts: DataFrame, put_order: Sequence[str], cells: Sequence[Cell]) -> DataFrame:
    """One row per key: its latest row, each cell overridden by the cell's latest put.

    ``rows`` holds ``row_key``, ``order`` and some of the cells as columns, ``puts`` holds
    ``row_key, family, qualifier, value`` and ``put_order``. Puts with a null value supply nothing, and
    a cell never written is null. Rows and puts meet in a single aggregation, which folds a
    hot key's writes inside each task and runs on a stream as well.
    """
    stored = [c.column for c in cells if c.column in rows.columns]
    whole = rows.select("row_key", F.struct(order, *stored).alias("row"))
    single = puts.where(F.col("value").isNotNull()).select(
        "row_key", "family", "qualifier", F.struct(*put_order, "value").alias("put"))
    latest = [F.max(F.when((F.col("family") == c.family) & (F.col("qualifier") == c.qualifier), F.col("put")))
              .alias(f"put_{c.column}") for c in cells]
    merged = (whole.unionByName(single, allowMissingColumns=True).groupBy("row_key")
              .agg(F.max("row").alias("row"), *latest))
    return merged.select("row_key", *[
        F.coalesce(F.col(f"put_{c.column}")["value"], *([F.col("row")[c.column]] if c.column in stored else []))
        .alias(c.column) for c in cells])


def to_table(flat: DataFrame, families: Mapping[str, Sequence[str]], key: str = "row_key") -> DataFrame:
    """Nest flat columns named after qualifiers into one struct per family."""
    return flat.select(F.col("row_key").alias(key), *[
        F.struct(*[F.col(q) for q in qualifiers]).alias(family) for family, qualifiers in families.items()])


def flatten(table: DataFrame, cells: Sequence[Cell], key: str = "row_key", key_as: str = "row_key") -> DataFrame:
    """Expose ``family.qualifier`` cells as plain columns."""
    return table.select(F.col(key).alias(key_as), *[F.col(f"{c.family}.{c.qualifier}").alias(c.column)
                                                    for c in cells])


def get_rows(flat: DataFrame, gets: Sequence[tuple[int, str, Sequence[str]]], cells: Sequence[str],
             key: str = "row_key") -> DataFrame:
    """Point reads: per request ``(get_no, row_key, cells)`` the requested cells of that key.

    Cells not requested are null; a key that does not exist gives no row. The keys are
    a literal list, so the filter reaches the table scan (or runs below the aggregation
    that builds the table) before the join with the requests.
    """
    spark = flat.sparkSession
    requests = spark.createDataFrame([(n, k, list(c)) for n, k, c in gets],
                                     "get_no int, get_key string, columns array<string>")
    hits = flat.where(F.col(key).isin(sorted({k for _, k, _ in gets})))
    joined = requests.join(hits, requests["get_key"] == hits[key])
    return joined.select("get_no", F.col("get_key").alias(key), *[
        F.when(F.array_contains("columns", c), hits[c]).alias(c) for c in cells])


def pairs_on(flat: DataFrame, on: str, output: Sequence[Column], differ: str | None = None) -> DataFrame:
    """Ordered pairs of rows ``a``, ``b`` with equal non-null ``on``, projected by ``output``.

    With ``differ``, the two rows must also have unequal non-null ``differ``; without it,
    each row also pairs with itself. Both orientations appear.
    """
    side = flat.where(F.col(on).isNotNull())
    if differ is not None:
        side = side.where(F.col(differ).isNotNull())
    a, b = side.alias("a"), side.alias("b")
    cond = F.col(f"a.{on}") == F.col(f"b.{on}")
    if differ is not None:
        cond = cond & (F.col(f"a.{differ}") != F.col(f"b.{differ}"))
    return a.join(b, cond).select(*output)
