"""Stream sources over table files and the per-micro-batch result store."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from weft.session import scratch_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet table ``<data_dir>/<name>.parquet`` (a file or a folder of files).

    The file source watches a folder or a glob; a one-alternative brace pattern matches
    exactly the table's own path.
    """
    path = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema
    return stream_files(spark, path, schema, max_files)


def stream_files(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream Parquet files arriving under ``path``; ``max_files`` bounds the files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


class BatchStore:
    """Rows written per micro-batch under ``<root>/batch=<id>/attempt=<n>/``.

    Every write goes to a new attempt folder, so nothing is ever overwritten. A batch
    replayed after a restart gets a second, later attempt with the same rows; readers take
    the latest attempt of each batch. An attempt that crashed before its commit has no
    data files and contributes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.root}/batch=-1/attempt=0")

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Store ``df`` as rows of the batch and return them as stored."""
        attempt = time.time_ns()
        path = f"{self.root}/batch={batch_id}/attempt={attempt}"
        df.select(*self.schema.fieldNames()).write.mode("error").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def read(self, up_to: int | None = None) -> DataFrame:
        """All stored rows with their ``batch`` number, optionally only batches up to ``up_to``."""
        fields = [*self.schema.fields, StructField("batch", LongType()), StructField("attempt", LongType())]
        rows = self.spark.read.schema(StructType(fields)).parquet(self.root).where(F.col("batch") >= 0)
        if up_to is not None:
            rows = rows.where(F.col("batch") <= up_to)
        latest = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
        return rows.join(latest, ["batch", "attempt"], "left_semi").drop("attempt")


class StreamRun:
    """Where a streaming job keeps its checkpoint and its batch stores."""

    def __init__(self, spark: SparkSession, base: str | None = None, name: str = "stream"):
        self.base = base.rstrip("/") if base else scratch_path(spark, name)
        self.checkpoint = f"{self.base}/checkpoint"

    def store(self, spark: SparkSession, name: str, schema: StructType) -> BatchStore:
        return BatchStore(spark, f"{self.base}/{name}", schema)


def run_update_stream(df: DataFrame, run: StreamRun, sink: Callable[[DataFrame, int], None],
                      available_now: bool = True, mode: str = "update") -> StreamingQuery | None:
    """Run ``df`` into ``sink`` per micro-batch; with ``available_now`` process what is there, then stop."""
    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", run.checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()
