"""Delimited files without quoting (TSV, headerless CSV) and quoted CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

# Tells a null from an empty string in a report.
NULL_MARK = "\\N"


def write_unquoted(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write every row as one line of fields joined by ``sep``; no header, quoting or escaping.

    Nulls are not representable, so callers pass rows without nulls.
    """
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns])
    df.select(line.alias("value")).write.mode("error").option("lineSep", "\n").text(path)


def read_unquoted(spark: SparkSession, path: str, schema: StructType, sep: str = "\t") -> DataFrame:
    """Read lines of ``sep``-joined fields under ``schema``, failing on a malformed line.

    A line must have exactly as many fields as the schema and every integer field must
    parse; otherwise the read raises. Empty text fields stay empty strings.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    fields = F.split("value", sep.replace("\\", "\\\\").replace("|", "\\|"), -1)
    parsed = lines.select("value", fields.alias("_f"))
    checks = [F.size("_f") == len(schema.fields)]
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(F.col("_f"), i)
        if isinstance(field.dataType, (IntegerType, LongType)):
            typed = F.expr(f"try_cast(get(_f, {i}) AS {field.dataType.simpleString()})")
            checks.append(typed.isNotNull())
            cols.append(typed.alias(field.name))
        elif isinstance(field.dataType, StringType):
            cols.append(raw.alias(field.name))
        else:
            cols.append(raw.cast(field.dataType).alias(field.name))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    guarded = parsed.withColumn(
        "_ok", F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed line: "), F.col("value")))))
    return guarded.where(F.col("_ok")).select(*cols)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Export a report as CSV with a header row and every field quoted; a null becomes ``NULL_MARK``."""
    df.write.mode("error").option("header", True).option("quoteAll", True).option("nullValue", NULL_MARK).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written with ``write_report_csv``; nulls and empty strings stay apart."""
    return spark.read.schema(schema).option("header", True).option("nullValue", NULL_MARK).csv(path)
