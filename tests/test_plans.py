"""Physical plan checks: no Python in hot paths, no Cartesian products, pushed filters, take-ordered top-k."""

import re

import pytest

from weft.operators.phrases import _common_runs, word_units
from weft.operators.words import word_pairs, word_weights
from weft.plans import flights, heroes, links, ngrams, routes, titles


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


LAZY = [(titles, "title_word_counts_punct_split"), (titles, "top_title_words_ascending_ties"),
        (links, "page_in_degree"), (links, "page_in_degree_rank"), (links, "league_in_degree"),
        (ngrams, "ngram_word_frequency"), (ngrams, "ngram_year_self_join_size"),
        (heroes, "same_color_pairs"), (heroes, "hero_row_gets"), (flights, "one_stop_connection_counts"),
        (flights, "sfo_jfk_one_stop"), (routes, "route_edge_parse")]


@pytest.mark.parametrize("module, name", LAZY)
def test_no_python_or_cartesian(spark, sf001, module, name):
    text = plan(getattr(module, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_top_k_is_take_ordered(spark, sf001):
    text = plan(titles.top_title_words_ascending_ties(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_departure_filters_reach_the_scan(spark, sf001):
    from weft.operators.flights import departures_in_window
    df = departures_in_window(spark.read.parquet(f"{sf001}/flights.parquet"))
    text = plan(df)
    assert "PushedFilters" in text and "EqualTo(origin_airport,ORD)" in text and "LessThan(scheduled_departure,1200)" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(flights.sfo_jfk_one_stop(spark, sf001))
    assert "tail_number" not in text and "cancellation_reason" not in text


def test_word_counts_aggregate_before_shuffle(spark, sf001):
    text = plan(titles.title_word_counts_punct_split(spark, sf001))
    assert "partial_count" in text


def test_hub_join_uses_time_buckets(spark, sf001):
    text = plan(flights.one_stop_connection_counts(spark, sf001))
    assert "bucket" in text


@pytest.fixture()
def fixed_plans(spark):
    """Without adaptive execution, a plan shows beforehand which shuffles are read twice."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_search_index_splits_titles_once(spark, sf001, tmp_out, monkeypatch, fixed_plans):
    made = []
    monkeypatch.setattr(titles, "word_weights", lambda *given: made.append(word_weights(*given)) or made[0])
    titles.title_search_index(spark, sf001, tmp_out)
    text = plan(made[0])
    assert len(re.findall(r"(?m)^\(\d+\) Generate", text)) == 1
    # Titles are read for their numbers, their words and their count, and there is the stop list.
    assert len(re.findall(r"(?m)^\(\d+\) Scan text", text)) == 4 and "Subquery" in text


def test_missed_connections_sort_out_copies_once(spark, sf001, fixed_plans):
    text = plan(flights.missed_connections(spark, sf001))
    assert "ReusedExchange" in text and text.count("Scan parquet") == 2  # once in the tree, once in the details


def test_word_pairs_are_made_in_more_tasks_for_more_lines(spark):
    tokens = spark.createDataFrame([(1, "fox"), (1, "owl")], "line_no long, word string")
    for lines, tasks in ((60_000, 3), (1_000_000, 41)):
        assert re.search(rf"hashpartitioning\(line_no#\d+L, {tasks}\), REPARTITION_BY_NUM", plan(word_pairs(tokens, lines)))


def test_words_of_a_title_meet_without_another_shuffle(spark, sf001, monkeypatch):
    monkeypatch.setattr(titles, "recurring_phrases", word_units)
    ways = re.findall(r"hashpartitioning\(line_no#\d+L?, \d+\), (\w+)", plan(titles.title_phrases(spark, sf001)))
    assert ways == ["REPARTITION_BY_COL"]


def test_short_phrases_are_counted_with_one_shuffle(spark):
    lines = spark.createDataFrame([(1, 1, ["a", "b", "a", "b"])], "line long, lines long, units array<string>")
    text = plan(_common_runs(lines, 2, 3))
    assert text.count("hashpartitioning(phrase") == text.count("hashpartitioning(") == 1 and "partial_sum" in text
