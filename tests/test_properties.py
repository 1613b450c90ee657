"""Properties: results do not depend on partitioning; ranks and bounds match direct definitions."""

import random

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from weft.operators import links as graph
from weft.operators import wide
from weft.operators.ordering import rank_by_histogram, with_position
from weft.operators.routes import hop_distances, parse_route_edges
from weft.operators.words import drop_stop_words, tokenize, word_count
from weft.plans import heroes


def test_word_counts_ignore_partitioning(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/titles.parquet")
    stop = spark.read.parquet(f"{sf001}/stop_words.parquet")

    def counts(df):
        return word_count(drop_stop_words(tokenize(df, keep=()).select("word"), stop))

    assert_same_rows(counts(lines.repartition(1)), counts(lines.repartition(13, "line_no")).collect())


def test_rank_is_count_of_smaller_values(spark):
    rnd = random.Random(11)
    values = [rnd.randint(0, 20) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(values)), "page long, in_degree long").repartition(7)
    got = {r.page: r["rank"] for r in rank_by_histogram(df, "in_degree").collect()}
    assert got == {i: sum(1 for w in values if w < v) for i, v in enumerate(values)}


def test_positions_are_dense_and_ordered(spark):
    rnd = random.Random(3)
    keys = rnd.sample(range(10 ** 6), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "page long").repartition(9)
    got = [(r.position, r.page) for r in with_position(df, [F.col("page").cast("string")]).collect()]
    assert sorted(got) == list(enumerate(sorted(keys, key=str), start=1))


def test_orphans_ignore_partitioning(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/adjacency.parquet")
    one = graph.parse_adjacency(lines.repartition(1)).links
    many = graph.parse_adjacency(lines.repartition(11)).links
    assert_same_rows(graph.orphan_pages(many, "ignore_if_sole"),
                     graph.orphan_pages(one, "ignore_if_sole").collect())


def test_max_hops_bounds_the_search(spark):
    reqs = spark.createDataFrame([(0, "A->B,B->C,C->D,D->E")], "request_id bigint, graph string")
    got = hop_distances(parse_route_edges(reqs), max_hops=2)
    assert sorted((r.source, r.destination, r.distance) for r in got.collect()) == [
        ("A", "B", 1), ("A", "C", 2), ("B", "C", 1), ("B", "D", 2), ("C", "D", 1), ("C", "E", 2), ("D", "E", 1)]


def test_point_get_filter_reaches_stored_table_scan(spark, sf001, tmp_out):
    stored = heroes.hero_table_load(spark, sf001, out_dir=tmp_out)
    got = wide.get_rows(wide.flatten(stored, heroes.HERO_CELLS), heroes.HERO_GETS, heroes.CELL_NAMES)
    plan = got.sparkSession._jvm.PythonSQLUtils.explainString(got._jdf.queryExecution(), "formatted")
    assert "In(row_key, [row1,row19])" in plan
    assert got.count() == 3


def test_empty_inputs(spark):
    from weft.operators.routes import asof_latest, validity_intervals
    from weft.operators.sketches import heavy_hitters

    pages = spark.createDataFrame([], "page long, in_degree long")
    assert with_position(pages, [F.col("page")]).count() == 0
    assert rank_by_histogram(pages, "in_degree").count() == 0
    assert heavy_hitters(spark.createDataFrame([], "word string")).count() == 0
    facts = spark.createDataFrame([], "channel_id bigint, received_at timestamp_ntz, request_id bigint")
    events = spark.createDataFrame([], "ask_id bigint, channel_id bigint, asked_at timestamp_ntz")
    assert asof_latest(events, facts, "channel_id", "asked_at", "received_at", "request_id", "ask_id").count() == 0
    assert validity_intervals(facts, "channel_id", "received_at", "request_id").count() == 0
