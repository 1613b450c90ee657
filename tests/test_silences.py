from datetime import datetime, timedelta

from tests.helpers import assert_matches_sql, assert_same_rows
from weft.streaming import silences
from weft.streaming.store import StreamRun, stream_files

SCHEMA = "request_id bigint, channel_id bigint, received_at timestamp_ntz, graph string"
START = datetime(2026, 1, 10, 12)


def day(n):
    return START + timedelta(days=n)


def test_equals_sql(spark, sf001, duck001):
    assert_matches_sql(silences.silent_channels_streaming(spark, sf001), duck001, silences.SILENT_CHANNELS_SQL)


def test_late_requests_and_a_restart(spark, tmp_out):
    batches = [
        [(1, 1, day(0), "A->B"), (2, 1, day(40), ""), (3, 2, day(0), "A->B"), (4, 2, day(30), "A->B"), (5, 3, day(5), "x"), (6, 3, day(5), "x")],
        # Disproves the first silence of channel 1; a request without a graph only moves the time on.
        [(7, 1, day(20), "B->C"), (8, 9, day(61), None)],
        [(9, 3, day(62), "A->B")]]
    path, run, raised = f"{tmp_out}/requests", StreamRun(spark, f"{tmp_out}/run"), []
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)
        _, stores = silences.stream_silences(stream_files(spark, path, spark.read.parquet(path).schema), run)
        raised.append(stores.alerts.read().count())
    assert_same_rows(silences.silences(stores.current()), [(2, 4, day(30), None), (3, 6, day(5), day(62))])
    assert raised == [2, 3, 3]
    alerts = [tuple(r) for r in stores.alerts.read().select("channel_id", "request_id", "silent_since").collect()]
    assert len(alerts) == len(set(alerts)) and (1, 1, day(0)) in alerts
