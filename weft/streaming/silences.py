"""Channels that stopped sending route graphs, found while requests arrive as a stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from weft.streaming.store import BatchStore, StreamRun, run_update_stream, stream_table

LIMIT_DAYS = 30
TIME = TimestampNTZType()
SPAN_SCHEMA = StructType([StructField("channel_id", LongType()), StructField("span", TIME), StructField("first_at", TIME),
                          StructField("last_at", TIME), StructField("request_id", LongType()), StructField("seen_at", TIME)])
ALERT_SCHEMA = StructType([StructField("channel_id", LongType()), StructField("request_id", LongType()), StructField("silent_since", TIME)])


def channel_spans(requests: DataFrame, limit_days: int = LIMIT_DAYS) -> DataFrame:
    """First and last request with a graph in each span of ``limit_days``, and the last request of any kind.

    A silence is longer than a span, so it lies between the last request of one span and the first of the next
    span that has any. Late requests only move these, and a busy channel keeps one row for each span.
    """
    sent = F.col("graph").isNotNull()
    span = F.window("received_at", f"{limit_days} days").start.alias("span")
    last = F.max(F.when(sent, F.struct("received_at", "request_id")))
    return requests.groupBy("channel_id", span).agg(F.min(F.when(sent, F.col("received_at"))).alias("first_at"), last.alias("_last"),
                                                    F.max("received_at").alias("seen_at")).select(
        "channel_id", "span", "first_at", F.col("_last.received_at").alias("last_at"), F.col("_last.request_id").alias("request_id"), "seen_at")


def silences(spans: DataFrame, limit_days: int = LIMIT_DAYS) -> DataFrame:
    """``channel_id, request_id, silent_since, resumed_at`` of every silence; a null ``resumed_at`` means it lasts."""
    now = spans.agg(F.max("seen_at").alias("now"))
    following = Window.partitionBy("channel_id").orderBy("span")
    ends = spans.where("last_at is not null").withColumn("resumed_at", F.lead("first_at").over(following)).join(F.broadcast(now))
    quiet = F.coalesce("resumed_at", "now") - F.col("last_at") > F.lit(timedelta(days=limit_days))
    return ends.where(quiet).select("channel_id", "request_id", F.col("last_at").alias("silent_since"), "resumed_at")


class SilenceStores:
    """The spans and the raised alerts of a run."""

    def __init__(self, spark: SparkSession, run: StreamRun):
        self.spans: BatchStore = run.store(spark, "spans", SPAN_SCHEMA)
        self.alerts: BatchStore = run.store(spark, "alerts", ALERT_SCHEMA)

    def current(self, up_to: int | None = None) -> DataFrame:
        """Every span as last stored."""
        values = SPAN_SCHEMA.fieldNames()[2:]
        last = self.spans.read(up_to).groupBy("channel_id", "span").agg(F.max_by(F.struct(*values), "batch").alias("_last"))
        return last.select("channel_id", "span", "_last.*")

    def raise_new(self, changed: DataFrame, batch: int) -> None:
        """Store the changed spans, then the silences that no earlier batch has raised.

        A batch repeated after a stop replaces its own alerts, so each is raised once.
        """
        self.spans.write(changed, batch)
        raised = self.alerts.read(batch - 1).select(*ALERT_SCHEMA.fieldNames())
        self.alerts.write(silences(self.current(batch)).join(raised, ALERT_SCHEMA.fieldNames(), "left_anti"), batch)


def stream_silences(requests: DataFrame, run: StreamRun, available_now: bool = True):
    """Raise an alert for every silence as soon as a micro-batch shows it."""
    stores = SilenceStores(requests.sparkSession, run)
    return run_update_stream(channel_spans(requests), run, stores.raise_new, available_now), stores


def silent_channels_streaming(spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Silences of over 30 days in each channel once all requests have arrived; alerts that late ones disproved are gone."""
    _, stores = stream_silences(stream_table(spark, data_dir, "route_requests", max_files), StreamRun(spark, run_dir, "silent-channels"))
    return silences(stores.current())


SILENT_CHANNELS_SQL = f"""
SELECT channel_id, request_id, received_at AS silent_since, resumed_at
FROM (SELECT *, lead(received_at) OVER (PARTITION BY channel_id ORDER BY received_at, request_id) AS resumed_at
      FROM route_requests WHERE graph IS NOT NULL)
WHERE coalesce(resumed_at, (SELECT max(received_at) FROM route_requests)) - received_at > INTERVAL {LIMIT_DAYS} DAY
"""
