"""The keyed heroes table kept current while lines and cell puts arrive as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from weft.plans.heroes import PUT_CELLS, parse_hero_lines, upsert_lines
from weft.streaming.store import BatchStore, StreamRun, run_update_stream, stream_table

ROW_SCHEMA = StructType([StructField(c, StringType()) for c in ("row_key", *(c.column for c in PUT_CELLS))])


def stream_merged_rows(lines: DataFrame, puts: DataFrame, run: StreamRun, available_now: bool = True):
    """Store the merged row of every key that a micro-batch of lines or puts touches.

    The streaming aggregation holds one state row per key. Arrival order does not matter, so
    a late, older put never displaces a newer value, and a micro-batch costs what its own rows
    and their keys cost, however large the table is.
    """
    store = run.store(puts.sparkSession, "rows", ROW_SCHEMA)
    merged = upsert_lines(parse_hero_lines(lines).rows, puts)
    return run_update_stream(merged, run, store.write, available_now), store


def current_rows(store: BatchStore) -> DataFrame:
    """The merged table: the row of each key as its last micro-batch stored it."""
    names = ROW_SCHEMA.fieldNames()
    last = store.read().groupBy("row_key").agg(F.max_by(F.struct(*names[1:]), "batch").alias("row"))
    return last.select("row_key", "row.*")


def hero_cell_upsert_streaming(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """The heroes table merged with the streamed puts once they have all arrived."""
    run = StreamRun(spark, run_dir, "hero-cells")
    _, store = stream_merged_rows(stream_table(spark, data_dir, "power_lines", max_files),
                                  stream_table(spark, data_dir, "power_puts", max_files), run)
    return current_rows(store)
