"""Hourly departure delays of airports kept current while flight records arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from weft.operators.flights import scheduled_hour
from weft.streaming.store import BatchStore, StreamRun, run_update_stream, stream_table

HOUR_SCHEMA = StructType([StructField("origin_airport", StringType()), StructField("hour", TimestampNTZType()),
                          *(StructField(c, LongType()) for c in ("flights", "cancelled", "delay_minutes", "delays"))])


def stream_hourly_delays(flights: DataFrame, run: StreamRun, available_now: bool = True):
    """Maintain the totals of every airport and hour; each micro-batch stores the hours it changed.

    A flight delivered again, with every column equal, counts once however much later it comes, so the
    stream remembers a row for each flight. Totals and that memory are kept in one checkpoint: after a
    stop, a batch that was under way is repeated from the state before it.
    """
    store = run.store(flights.sparkSession, "hours", HOUR_SCHEMA)
    totals = (flights.dropDuplicates().withColumn("hour", scheduled_hour()).where("hour is not null").groupBy("origin_airport", "hour").agg(
        F.count("*").alias("flights"), F.count_if(F.col("cancelled") == 1).alias("cancelled"),
        F.coalesce(F.sum("departure_delay"), F.lit(0)).cast("bigint").alias("delay_minutes"), F.count("departure_delay").alias("delays")))
    return run_update_stream(totals, run, store.write, available_now), store


def current_delays(store: BatchStore) -> DataFrame:
    """``origin_airport, hour, flights, cancelled, mean_departure_delay`` as last stored for each hour."""
    values = HOUR_SCHEMA.fieldNames()[2:]
    last = store.read().groupBy("origin_airport", "hour").agg(F.max_by(F.struct(*values), "batch").alias("_last")).select("origin_airport", "hour", "_last.*")
    return last.select("origin_airport", "hour", "flights", "cancelled", F.try_divide("delay_minutes", "delays").alias("mean_departure_delay"))


def hourly_delays_streaming(spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Flights, cancellations and mean departure delay of every airport and hour once all records have arrived."""
    _, store = stream_hourly_delays(stream_table(spark, data_dir, "flights", max_files), StreamRun(spark, run_dir, "hourly-delays"))
    return current_delays(store)


HOURLY_DELAYS_SQL = """
SELECT origin_airport, date_trunc('hour', day0 + to_minutes(scheduled_departure // 100 * 60 + scheduled_departure % 100)) AS hour,
       count(*) AS flights, count(*) FILTER (WHERE cancelled = 1) AS cancelled, avg(departure_delay) AS mean_departure_delay
FROM (SELECT DISTINCT *, TRY_CAST(format('{:04d}-{:02d}-{:02d}', year, month, day) AS TIMESTAMP) AS day0 FROM flights)
WHERE day0 IS NOT NULL GROUP BY ALL
"""
