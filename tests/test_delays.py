import datetime

import duckdb

from tests.helpers import assert_matches_sql, assert_same_rows
from tests.test_flights import SCHEMA, flight
from weft.streaming import delays
from weft.streaming.store import StreamRun, stream_files


def test_equals_sql(spark, sf001, duck001):
    assert_matches_sql(delays.hourly_delays_streaming(spark, sf001), duck001, delays.HOURLY_DELAYS_SQL)


def test_late_repeated_flights_across_a_restart(spark, tmp_out):
    first = [flight(1, "ORD", "JFK", 12, 31, 2400, 200, delay=10), flight(2, "ORD", "JFK", 12, 31, 959, 1200, delay=None, cancelled=1),
             flight(3, "ORD", "JFK", 2, 30, 900, 1200)]
    later = [first[0], first[1], flight(4, "ORD", "SFO", 12, 31, 900, 1200, delay=-3), flight(5, "ORD", "SFO", 12, 31, 2400, 1200, delay=None)]
    run = StreamRun(spark, f"{tmp_out}/run")
    for rows in (first, later):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_out}/flights.parquet")
        _, store = delays.stream_hourly_delays(stream_files(spark, f"{tmp_out}/flights.parquet", spark.read.parquet(f"{tmp_out}/flights.parquet").schema), run)
    got = delays.current_delays(store)
    assert_same_rows(got, [("ORD", datetime.datetime(2027, 1, 1), 2, 0, 10.0), ("ORD", datetime.datetime(2026, 12, 31, 9), 2, 1, -3.0)])
    con = duckdb.connect()
    con.execute(f"CREATE VIEW flights AS SELECT * FROM read_parquet('{tmp_out}/flights.parquet/*.parquet')")
    assert_matches_sql(got, con, delays.HOURLY_DELAYS_SQL)
