import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from weft.plans import routes as batch_routes
from weft.plans.heroes import heroes_table, upsert_cells
from weft.streaming.cells import current_rows, stream_merged_rows
from weft.streaming.routes import current_answers, current_distances, stream_lookup, stream_refresh
from weft.streaming.store import BatchStore, StreamRun, stream_files
from weft.streaming.word_counts import current_counts, stream_word_counts
from weft.plans import titles


def split_into_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` files under ``folder``, in ``order``, one write per file."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_word_counts_stream_survives_restart(spark, sf001, tmp_out):
    lines = spark.read.parquet(f"{sf001}/titles.parquet")
    stop = spark.read.parquet(f"{sf001}/stop_words.parquet")
    src = f"{tmp_out}/incoming"
    # Lines arrive in reverse order, in several files, and the job stops half way.
    split_into_files(lines.where("line_no >= 8000"), src, 3, F.col("line_no").desc())
    run = StreamRun(spark, f"{tmp_out}/run")
    _, store = stream_word_counts(stream_files(spark, src, lines.schema, max_files=1), stop, run)
    first = {r.word: r["count"] for r in current_counts(store).collect()}
    split_into_files(lines.where("line_no < 8000"), src, 3, F.col("line_no").desc())
    _, store = stream_word_counts(stream_files(spark, src, lines.schema, max_files=1), stop, run)
    final = current_counts(store)
    assert_same_rows(final, titles.title_word_counts(spark, sf001).collect())
    after = {r.word: r["count"] for r in final.collect()}
    assert all(after[w] >= c for w, c in first.items())
    assert store.read().select("batch").distinct().count() == 6


@pytest.fixture()
def lost_in_batch_one(monkeypatch):
    """The first stream started stops right after it has stored something of its second micro-batch."""
    write = BatchStore.write

    def write_and_fail(self, df, batch_id):
        stored = write(self, df, batch_id)
        if batch_id == 1:
            monkeypatch.undo()
            raise RuntimeError("lost in mid-batch")
        return stored

    monkeypatch.setattr(BatchStore, "write", write_and_fail)


def test_cell_stream_ignores_late_older_puts_and_survives_a_lost_batch(spark, sf001, tmp_out, lost_in_batch_one):
    puts = spark.read.parquet(f"{sf001}/power_puts.parquet")
    lines = spark.read.parquet(f"{sf001}/power_lines.parquet")
    src = f"{tmp_out}/puts"
    # Newest puts arrive first, so older ones are late.
    split_into_files(puts, src, 4, F.col("put_ts").desc())
    lines.write.parquet(f"{tmp_out}/lines")
    run = StreamRun(spark, f"{tmp_out}/run")

    def start():
        return stream_merged_rows(stream_files(spark, f"{tmp_out}/lines", lines.schema, max_files=1),
                                  stream_files(spark, src, puts.schema, max_files=1), run)[1]

    with pytest.raises(StreamingQueryException):
        start()
    table = heroes_table(spark, sf001)
    assert_same_rows(current_rows(start()), upsert_cells(table, puts).collect())


def test_refresh_stream_equals_batch_after_a_lost_batch(spark, sf001, tmp_out, lost_in_batch_one):
    reqs = spark.read.parquet(f"{sf001}/route_requests.parquet")
    src = f"{tmp_out}/requests"
    split_into_files(reqs, src, 3, F.col("received_at").desc())
    run = StreamRun(spark, f"{tmp_out}/run")
    with pytest.raises(StreamingQueryException):
        stream_refresh(stream_files(spark, src, reqs.schema, max_files=1), run)
    _, heads, distances = stream_refresh(stream_files(spark, src, reqs.schema, max_files=1), run)
    assert_same_rows(current_distances(heads, distances), batch_routes.refresh_distances(reqs).collect())


def test_lookup_stream_corrects_late_graphs(spark, tmp_out):
    t0 = dt.datetime(2026, 5, 1)
    req_schema = "request_id bigint, channel_id bigint, received_at timestamp_ntz, graph string"
    ask_schema = "ask_id bigint, channel_id bigint, asked_at timestamp_ntz, source string, destination string"
    # Made-up requests and asks; the earlier-timed graph 1 arrives after the ask it answers.
    reqs = [[(2, 7, t0 + dt.timedelta(days=3), "A->C")], [(1, 7, t0, "A->B,B->C")]]
    asks = [[(10, 7, t0 + dt.timedelta(days=1), "A", "C"), (11, 7, t0 + dt.timedelta(days=4), "A", "C")],
            [(10, 7, t0 + dt.timedelta(days=1), "A", "C")]]
    run = StreamRun(spark, f"{tmp_out}/run")
    for r, a in zip(reqs, asks):
        spark.createDataFrame(r, req_schema).write.mode("append").parquet(f"{tmp_out}/req")
        spark.createDataFrame(a, ask_schema).write.mode("append").parquet(f"{tmp_out}/ask")
        _, answers = stream_lookup(stream_files(spark, f"{tmp_out}/req", req_schema),
                                   stream_files(spark, f"{tmp_out}/ask", ask_schema), run)
    assert_same_rows(current_answers(answers), [(10, 7, "A", "C", 1, 2), (11, 7, "A", "C", 2, 1)])


def test_lookup_stream_survives_a_lost_batch(spark, sf001, tmp_out, lost_in_batch_one):
    reqs = spark.read.parquet(f"{sf001}/route_requests.parquet")
    asks = spark.read.parquet(f"{sf001}/distance_asks.parquet")
    split_into_files(reqs, f"{tmp_out}/req", 3, F.col("received_at").desc())
    split_into_files(asks, f"{tmp_out}/ask", 3, F.col("asked_at"))
    run = StreamRun(spark, f"{tmp_out}/run")

    def start():
        return stream_lookup(stream_files(spark, f"{tmp_out}/req", reqs.schema, max_files=1),
                             stream_files(spark, f"{tmp_out}/ask", asks.schema, max_files=1), run)[1]

    with pytest.raises(StreamingQueryException):
        start()
    assert_same_rows(current_answers(start()), batch_routes.answer_asks(reqs, asks).collect())
