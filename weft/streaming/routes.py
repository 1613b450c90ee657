"""Route distance tables and answers kept current while requests and asks arrive as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from weft.operators.routes import route_hop_distances
from weft.plans.routes import answer_asks
from weft.streaming.store import StreamRun, run_update_stream, stream_table

HEAD_SCHEMA = StructType([StructField("channel_id", LongType()), StructField("received_at", TimestampNTZType()),
                          StructField("request_id", LongType()), StructField("graph", StringType())])
DISTANCE_SCHEMA = StructType([StructField("channel_id", LongType()), StructField("request_id", LongType()),
                              StructField("source", StringType()), StructField("destination", StringType()),
                              StructField("distance", IntegerType())])
REQUEST_SCHEMA = StructType([StructField("request_id", LongType()), StructField("channel_id", LongType()),
                             StructField("received_at", TimestampNTZType()), StructField("graph", StringType())])
ASK_SCHEMA = StructType([StructField("ask_id", LongType()), StructField("channel_id", LongType()),
                         StructField("asked_at", TimestampNTZType()), StructField("source", StringType()),
                         StructField("destination", StringType())])
ANSWER_SCHEMA = StructType([StructField("ask_id", LongType()), StructField("channel_id", LongType()),
                            StructField("source", StringType()), StructField("destination", StringType()),
                            StructField("request_id", LongType()), StructField("distance", IntegerType())])


def stream_refresh(requests: DataFrame, run: StreamRun, available_now: bool = True):
    """Track each channel's latest graph; when it changes, store the new graph's distances.

    The streaming aggregation keeps the greatest (received_at, request_id) per channel, so
    a late, older request changes nothing. The state also notes in which micro-batch the
    latest graph came in (``-millis``, so that the first of equal copies counts); only channels
    whose latest graph came in with the current one are passed on.
    """
    spark = requests.sparkSession
    heads = run.store(spark, "heads", HEAD_SCHEMA)
    distances = run.store(spark, "distances", DISTANCE_SCHEMA)
    now = -F.unix_millis(F.current_timestamp())
    latest = (requests.where(F.col("graph").isNotNull()).withColumn("came", now).groupBy("channel_id")
              .agg(F.max(F.struct(F.col("received_at").cast("timestamp_ntz").alias("received_at"),
                                  "request_id", "graph", "came")).alias("w"))
              .where(F.col("w.came") == now)
              .select("channel_id", "w.received_at", "w.request_id", "w.graph"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = heads.write(batch, batch_id)
        found = route_hop_distances(changed)
        distances.write(changed.select("channel_id", "request_id").join(found, "request_id"), batch_id)

    return run_update_stream(latest, run, sink, available_now), heads, distances


def current_distances(heads, distances) -> DataFrame:
    """The stored table: per channel, the distances of its latest graph only."""
    best = heads.read().groupBy("channel_id").agg(F.max(F.struct("received_at", "request_id", "batch")).alias("w"))
    current = best.select("channel_id", F.col("w.request_id").alias("request_id"), F.col("w.batch").alias("batch"))
    return distances.read().join(current, ["channel_id", "request_id", "batch"], "left_semi").select(
        "channel_id", "request_id", "source", "destination", "distance")


def route_distance_refresh_streaming(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                                     max_files: int | None = None) -> DataFrame:
    """``channel_id, request_id, source, destination, distance`` once every request has arrived."""
    run = StreamRun(spark, run_dir, "route-refresh")
    _, heads, distances = stream_refresh(stream_table(spark, data_dir, "route_requests", max_files), run)
    return current_distances(heads, distances)


def stream_lookup(requests: DataFrame, asks: DataFrame, run: StreamRun, available_now: bool = True):
    """Answer asks against graphs, both streamed in any order.

    Every micro-batch stores its new requests and asks, then answers its new asks and
    re-answers the stored asks that a newly arrived graph can change (those at or after
    the graph's time in its channel), so an answer is corrected when an earlier-timed
    graph arrives late. The latest answer per ask wins.
    """
    spark = requests.sparkSession
    req_store = run.store(spark, "requests", REQUEST_SCHEMA)
    ask_store = run.store(spark, "asks", ASK_SCHEMA)
    answers = run.store(spark, "answers", ANSWER_SCHEMA)
    tagged = requests.select(F.lit(0).alias("kind"), "channel_id", "request_id",
                             F.col("received_at").cast("timestamp_ntz").alias("ts"), "graph",
                             F.lit(None).cast("bigint").alias("ask_id"), F.lit(None).cast("string").alias("source"),
                             F.lit(None).cast("string").alias("destination")).unionByName(
        asks.select(F.lit(1).alias("kind"), "channel_id", F.lit(None).cast("bigint").alias("request_id"),
                    F.col("asked_at").cast("timestamp_ntz").alias("ts"), F.lit(None).cast("string").alias("graph"),
                    "ask_id", "source", "destination"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new_requests = req_store.write(batch.where("kind = 0").withColumn("received_at", F.col("ts")), batch_id)
        new_asks = ask_store.write(batch.where("kind = 1").withColumn("asked_at", F.col("ts")), batch_id)
        batch.unpersist()
        # An answer changes only for a new ask, or for a stored ask at or after the earliest
        # new graph of its channel; only those asks are answered again.
        earliest = new_requests.where(F.col("graph").isNotNull()).groupBy("channel_id").agg(
            F.min("received_at").alias("since"))
        stored = ask_store.read(batch_id).drop("batch")
        redo = (stored.join(earliest, "channel_id").where(F.col("asked_at") >= F.col("since")).drop("since")
                .unionByName(new_asks))
        channels = redo.select("channel_id").distinct()
        reqs = req_store.read(batch_id).drop("batch").join(channels, "channel_id", "left_semi")
        answers.write(answer_asks(reqs, redo), batch_id)

    return run_update_stream(tagged, run, sink, available_now, mode="append"), answers


def current_answers(answers) -> DataFrame:
    """The latest stored answer of every ask."""
    rows = answers.read()
    best = rows.groupBy("ask_id").agg(F.max_by(F.struct(*ANSWER_SCHEMA.fieldNames()), "batch").alias("a"))
    return best.select(*[F.col(f"a.{c}").alias(c) for c in ANSWER_SCHEMA.fieldNames()])


def route_distance_lookup_streaming(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                                    max_files: int | None = None) -> DataFrame:
    """``ask_id, channel_id, source, destination, request_id, distance`` once both streams are in."""
    run = StreamRun(spark, run_dir, "route-lookup")
    requests = stream_table(spark, data_dir, "route_requests", max_files)
    asks = stream_table(spark, data_dir, "distance_asks", max_files)
    _, answers = stream_lookup(requests, asks, run)
    return current_answers(answers)
