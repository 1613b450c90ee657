"""Named Parquet tables in a data folder: ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; filters and projections applied later reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def replace_table(df: DataFrame, table_dir: str) -> str:
    """Store ``df`` as the new current version of the table at ``table_dir``.

    Versions are folders ``version=<n>`` with increasing n; the newest one is the table.
    Older versions stay in place, so readers of an older version are never cut off and
    nothing is deleted.
    """
    version = time.time_ns() // 1000
    path = f"{table_dir.rstrip('/')}/version={version:020d}"
    df.write.mode("error").parquet(path)
    return path


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version of a table written with ``replace_table``, found by folder name alone."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    newest = max(name for name in (entry.getPath().getName() for entry in found) if name.startswith("version="))
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{newest}")
