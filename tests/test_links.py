import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_same_rows
from weft.operators import links as graph
from weft.operators.ordering import rank_by_histogram, with_position
from weft.plans import links

EXAMPLE = ["1: 2 3 3", "2: 3 10", "4: 4", "5: 5 2", "6: 10", "7:"]


def parsed(spark, lines):
    return graph.parse_adjacency(spark.createDataFrame([(x,) for x in lines], "line string"))


def test_in_degree_with_zero_rows(spark):
    p = parsed(spark, EXAMPLE).links
    got = graph.in_degree(p)
    assert_same_rows(got, [(3, 3), (2, 2), (10, 2), (4, 1), (5, 1), (1, 0), (6, 0), (7, 0)])


@pytest.mark.parametrize("rule, want", [("ignore", {1, 4, 5, 6, 7}), ("ignore_if_sole", {1, 4, 6, 7})])
def test_orphans_self_link_rules(spark, rule, want):
    p = parsed(spark, EXAMPLE).links
    got = {r.page for r in graph.orphan_pages(p, rule).collect()}
    assert got == want


def test_league_rank_skips_unlinked_members(spark):
    p = parsed(spark, EXAMPLE).links
    league = spark.createDataFrame([(1,), (2,), (3,), (4,), (10,), (10,)], "page_id bigint")
    ranked = graph.popularity_rank(graph.members_in_degree(graph.explode_links(p), league))
    assert {r.page: r.rank for r in ranked.collect()} == {4: 0, 2: 1, 10: 1, 3: 3}


def test_rank_leaves_gaps(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 3, 4, 5, 5, 7])], "page long, in_degree long")
    assert sorted(r["rank"] for r in rank_by_histogram(df, "in_degree").collect()) == [0, 1, 2, 3, 4, 4, 6]


def test_text_order_positions(spark):
    df = spark.createDataFrame([(p,) for p in [3, 10, 2370447, 9, 1]], "page long")
    got = [r.page for r in with_position(df, [F.col("page").cast("string")]).orderBy("position").collect()]
    assert got == [1, 10, 2370447, 3, 9]


def test_malformed_and_blank_lines(spark):
    lines = ["  8 :\t9  9 ", "", "   ", "12x: 3", "n/a", "5 6: 7", "3: 4 y", "99999999999999999999: 1",
             "007: 0008", "1:2", "9: -1"]
    p = parsed(spark, lines)
    assert_same_rows(p.links, [(8, [9, 9]), (7, [8]), (1, [2])])
    assert sorted(r.line for r in p.malformed.collect()) == sorted(
        ["12x: 3", "n/a", "5 6: 7", "3: 4 y", "99999999999999999999: 1", "9: -1"])


def test_edges_keep_repeats_and_empty_lines(spark):
    p = parsed(spark, EXAMPLE).links
    edges = graph.explode_links(p).select("src", "dst")
    assert edges.where("src = 7").collect()[0].dst is None
    assert edges.where("src = 1 AND dst = 3").count() == 2


def test_in_degrees_sum_to_link_count(spark, sf001):
    total = links.page_in_degree(spark, sf001).agg(F.sum("in_degree")).first()[0]
    assert total == links.link_edges(spark, sf001).where(F.col("dst").isNotNull()).count()


def test_hub_skew_does_not_change_counts(spark):
    # One hub page takes a third of all links.
    lines = [f"{i}: 1 {i + 1000} 1" for i in range(2, 300)]
    p = parsed(spark, lines).links
    deg = {r.page: r.in_degree for r in graph.in_degree(p.repartition(8)).collect()}
    assert deg[1] == 2 * 298 and sum(deg.values()) == 3 * 298


SQL_PLANS = [n[:-4].lower() for n in dir(links) if n.endswith("_SQL") and not n.startswith("_")]


@pytest.mark.parametrize("name", SQL_PLANS)
def test_plans_match_sql(spark, sf001, duck001, name):
    assert_matches_sql(getattr(links, name)(spark, sf001), duck001, getattr(links, name.upper() + "_SQL"))


def test_rejects_written_with_text(spark, sf001, tmp_out):
    links.adjacency_parse(spark, sf001, rejects_dir=f"{tmp_out}/rejects")
    back = spark.read.text(f"{tmp_out}/rejects")
    assert back.count() == links.adjacency_malformed(spark, sf001).count() > 0


def test_line_ending_in_another_line_break_is_malformed(spark):
    p = parsed(spark, ["1: 2\u0085", "1: 2 ", "1: 2\r\n"])
    assert p.links.count() == 1 and p.malformed.count() == 2
