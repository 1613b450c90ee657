"""Session helpers: a tuned SparkSession and the shared folder for intermediate data."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Settings for inputs of many terabytes: a high initial shuffle width that adaptive execution
# coalesces to about 256 MB per partition, 256 MB input splits, and skew splitting for joins.
LARGE_INPUT_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "40000",
    "spark.sql.shuffle.partitions": "40000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
}


def build_session(app_name: str = "weft", master: str | None = None,
                  conf: dict[str, str] | None = None, large_input: bool = False) -> SparkSession:
    """Create or reuse a session with adaptive execution and skew-join handling on.

    ``large_input`` adds ``LARGE_INPUT_CONF``. On a cluster, ``spark.checkpoint.dir`` should
    name a shared folder; the jobs keep their intermediate data there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(LARGE_INPUT_CONF if large_input else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder that holds checkpoints and intermediate tables of this session.

    The cluster names it in ``spark.checkpoint.dir``. Where no checkpoint folder is set,
    one is registered under the session's warehouse directory; on a cluster that must not
    be a local disk, which other machines cannot read.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith("file:") and not sc.master.startswith("local"):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all machines share; {warehouse} is on a local disk")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    The rows are cached while the checkpoint is written, so the plan runs once
    rather than once for the count and again for the checkpoint files.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have each query within remove its shuffle files when it ends, rather than when the driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


class LatestRows:
    """The rows of the latest round of a job, in a fresh folder of their own. Those of the round before are removed."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._root, self._round = spark, scratch_path(spark, name), 0

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may be made from the rows of the round before, and read them back."""
        self._round += 1
        rows.write.parquet(f"{self._root}/{self._round}")
        if self._round > 1:
            sc = self._spark.sparkContext
            old = sc._jvm.org.apache.hadoop.fs.Path(f"{self._root}/{self._round - 1}")
            old.getFileSystem(sc._jsc.hadoopConfiguration()).delete(old, True)
        return self._spark.read.schema(rows.schema).parquet(f"{self._root}/{self._round}")
