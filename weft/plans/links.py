"""Link-graph jobs over ``adjacency(line)`` and ``league(page_id)``.

Pages are 64-bit ids. Every job parses the link lines, explodes them into links and
aggregates; outputs meant as files are written as text lines and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import links as graph
from weft.operators.importance import page_rank as importance
from weft.operators.link_groups import mutual_groups
from weft.operators.ordering import number_small, top_k, with_position
from weft.operators.reach import page_reach as reach
from weft.operators.routes import hop_distances
from weft.session import scratch_path
from weft.sources.tables import read_table
from weft.sources.text import read_key_counts, write_key_values


def _parsed(spark: SparkSession, data_dir: str) -> graph.ParsedLinks:
    return graph.parse_adjacency(read_table(spark, data_dir, "adjacency").select("line"))


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    links = _parsed(spark, data_dir).links
    return links, graph.explode_links(links)


def _league(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "league").select("page_id")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else scratch_path(spark, name)


def _pages_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").cast("bigint").alias("page"))


def _pairs_back(spark: SparkSession, path: str, value: str) -> DataFrame:
    back = read_key_counts(spark, path, "page", value)
    return back.select(F.col("page").cast("bigint").alias("page"), value)


def adjacency_parse(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """``src, dsts``: one row per valid link line; malformed lines are written aside with their text.

    The set-aside lines go to ``rejects_dir``, or to a fresh folder under the checkpoint folder.
    """
    parsed = _parsed(spark, data_dir)
    parsed.malformed.write.mode("error").text(rejects_dir or scratch_path(spark, "adjacency-malformed"))
    return parsed.links


def adjacency_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line``: the non-blank link lines that do not parse."""
    return _parsed(spark, data_dir).malformed


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src, dst``: one row per link, repeats kept; a line without targets gives a null ``dst``."""
    return _graph(spark, data_dir)[1].select("src", "dst")


def link_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page``: every page named as a source or a target."""
    return graph.vertices(_parsed(spark, data_dir).links)


def page_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, in_degree`` for every page, 0 for pages nothing links to."""
    return graph.in_degree(_parsed(spark, data_dir).links, with_zero=True)


def page_in_degree_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, in_degree, rank`` of every linked page; rank counts pages with fewer links."""
    return graph.popularity_rank(graph.in_degree(_parsed(spark, data_dir).links, with_zero=False))


def orphan_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``page``: sources no other page links to (a self-link never saves a page), written one per line."""
    path = _out(spark, out_dir, "orphan_pages")
    write_key_values(graph.orphan_pages(_parsed(spark, data_dir).links, self_links="ignore"), path, "page")
    return _pages_back(spark, path)


def orphan_pages_sole_self_link(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``page``: orphans when a self-link saves its page unless it is its line's only target."""
    path = _out(spark, out_dir, "orphan_pages_sole_self_link")
    write_key_values(graph.orphan_pages(_parsed(spark, data_dir).links, self_links="ignore_if_sole"), path, "page")
    return _pages_back(spark, path)


def orphan_pages_text_order(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``position, page``: orphans under the sole-self-link rule, ordered by page id compared as text, written in order."""
    orphans = graph.orphan_pages(_parsed(spark, data_dir).links, self_links="ignore_if_sole")
    ordered = with_position(orphans, [F.col("page").cast("string")])
    # Numbered rows stay in order within and across partitions, and files are named by partition.
    write_key_values(ordered, _out(spark, out_dir, "orphan_pages_text_order"), "page")
    return ordered.select("position", "page")


def top_popular_links(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """``rank, page, in_degree``: the k most linked pages, unlinked pages included; ties to the larger id."""
    order = [F.col("in_degree").desc(), F.col("page").desc()]
    top = top_k(graph.in_degree(_parsed(spark, data_dir).links, with_zero=True), order, k)
    path = _out(spark, out_dir, "top_popular_links")
    write_key_values(top, path, "page", "in_degree")
    return number_small(_pairs_back(spark, path, "in_degree"), order, "rank").select("rank", "page", "in_degree")


def top_popular_links_script(spark: SparkSession, data_dir: str, k: int = 10,
                             out_dir: str | None = None) -> DataFrame:
    """``position, page, in_degree``: the k highest counts among linked pages, listed by id as text."""
    order = [F.col("in_degree").desc(), F.col("page").desc()]
    top = top_k(graph.in_degree(_parsed(spark, data_dir).links, with_zero=False), order, k)
    path = _out(spark, out_dir, "top_popular_links_script")
    write_key_values(top, path, "page", "in_degree")
    back = _pairs_back(spark, path, "in_degree")
    return number_small(back, [F.col("page").cast("string")]).select("position", "page", "in_degree")


def league_link_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source, page, distance``: fewest links from each league page to every page it reaches."""
    edges = _graph(spark, data_dir)[1].where("dst is not null").select(F.lit(0).alias("graph"), "src", "dst")
    seeds = _league(spark, data_dir).select(F.lit(0).alias("graph"), F.col("page_id").alias("source"))
    found = hop_distances(edges, "graph", seeds)
    return found.select("source", F.col("destination").alias("page"), "distance")


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, rank``: importance of every page, where a link from an important page counts for more."""
    links, edges = _graph(spark, data_dir)
    return importance(edges.where("dst is not null"), graph.vertices(links))


def page_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, group_id, group_size``: groups of pages that all reach one another by following links."""
    links, edges = _graph(spark, data_dir)
    return mutual_groups(edges.where("dst is not null"), graph.vertices(links))


def page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, reachable, closeness``: how many pages each page leads to, and how close they are."""
    links, edges = _graph(spark, data_dir)
    return reach(edges.where("dst is not null"), graph.vertices(links))


def league_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, in_degree`` of the league members with at least one inbound link."""
    _, edges = _graph(spark, data_dir)
    return graph.members_in_degree(edges, _league(spark, data_dir))


def popularity_league_rank(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``page, rank``: a member's rank is the number of members with strictly fewer inbound links."""
    ranked = graph.popularity_rank(league_in_degree(spark, data_dir))
    path = _out(spark, out_dir, "popularity_league_rank")
    write_key_values(ranked, path, "page", "rank")
    back = _pairs_back(spark, path, "rank")
    return back.select("page", F.col("rank").cast("int").alias("rank"))


def popularity_league_report_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """``position, page, rank``: league ranks ordered by page id compared as text."""
    ranked = graph.popularity_rank(league_in_degree(spark, data_dir))
    ordered = with_position(ranked, [F.col("page").cast("string")])
    return ordered.select("position", "page", F.col("rank").cast("int").alias("rank"))


def popularity_league_report_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """``position, page, rank``: league ranks ordered by page id descending."""
    ranked = graph.popularity_rank(league_in_degree(spark, data_dir))
    ordered = with_position(ranked, [F.col("page").desc()])
    return ordered.select("position", "page", F.col("rank").cast("int").alias("rank"))


# DuckDB statements over views ``adjacency`` and ``league``.
_SPACE = "[ \\t\\n\\x{B}\\f\\r]"
_TRIMMED = f"SELECT line, regexp_replace(line, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS t FROM adjacency"
_SPLIT = ("list_transform(list_filter(string_split_regex(regexp_extract(t, ':(.*)$', 1), '[ \\t]+'), "
          "lambda x: x <> ''), lambda x: TRY_CAST(x AS BIGINT))")
_CANDIDATES = (f"SELECT line, TRY_CAST(regexp_extract(t, '^([0-9]+)', 1) AS BIGINT) AS src, {_SPLIT} AS dsts, "
               f"regexp_full_match(t, '[0-9]+[ \\t]*:[ \\t]*([0-9]+([ \\t]+[0-9]+)*)?[ \\t]*') AS shape "
               f"FROM ({_TRIMMED}) WHERE t <> ''")
_PARSED = (f"SELECT src, dsts FROM ({_CANDIDATES}) WHERE shape AND src IS NOT NULL "
           f"AND len(list_filter(dsts, lambda x: x IS NULL)) = 0")
_EDGES = (f"SELECT src, unnest(CASE WHEN len(dsts) = 0 THEN [NULL::BIGINT] ELSE dsts END) AS dst, "
          f"len(dsts) AS fanout FROM ({_PARSED})")
_DEGREE = (f"SELECT page, sum(w)::BIGINT AS in_degree FROM (SELECT dst AS page, 1 AS w FROM ({_EDGES}) "
           f"WHERE dst IS NOT NULL UNION ALL SELECT src, 0 FROM ({_PARSED})) GROUP BY page")
_LINKED = f"SELECT dst AS page, count(*)::BIGINT AS in_degree FROM ({_EDGES}) WHERE dst IS NOT NULL GROUP BY dst"


def _orphans_sql(rule: str) -> str:
    return (f"SELECT DISTINCT src AS page FROM ({_PARSED}) WHERE src NOT IN "
            f"(SELECT dst FROM ({_EDGES}) WHERE dst IS NOT NULL AND {rule})")


_ORPHANS = _orphans_sql("dst <> src")
_ORPHANS_SOLE = _orphans_sql("NOT (dst = src AND fanout = 1)")
_LEAGUE_DEGREE = f"SELECT * FROM ({_LINKED}) WHERE page IN (SELECT page_id FROM league)"
_LEAGUE_RANK = (f"SELECT page, CAST(rank() OVER (ORDER BY in_degree) - 1 AS INTEGER) AS rank "
                f"FROM ({_LEAGUE_DEGREE})")

ADJACENCY_PARSE_SQL = _PARSED
ADJACENCY_MALFORMED_SQL = (f"SELECT line FROM ({_CANDIDATES}) WHERE NOT (shape AND src IS NOT NULL "
                           f"AND len(list_filter(dsts, lambda x: x IS NULL)) = 0)")
LINK_EDGES_SQL = f"SELECT src, dst FROM ({_EDGES})"
LINK_GRAPH_VERTICES_SQL = (f"SELECT src AS page FROM ({_PARSED}) UNION "
                           f"SELECT dst FROM ({_EDGES}) WHERE dst IS NOT NULL")
PAGE_IN_DEGREE_SQL = _DEGREE
PAGE_IN_DEGREE_RANK_SQL = (f"SELECT page, in_degree, (rank() OVER (ORDER BY in_degree) - 1)::BIGINT AS rank "
                           f"FROM ({_LINKED})")
ORPHAN_PAGES_SQL = _ORPHANS
ORPHAN_PAGES_SOLE_SELF_LINK_SQL = _ORPHANS_SOLE
ORPHAN_PAGES_TEXT_ORDER_SQL = (f"SELECT CAST(row_number() OVER (ORDER BY CAST(page AS VARCHAR)) AS INTEGER) "
                               f"AS position, page FROM ({_ORPHANS_SOLE})")
TOP_POPULAR_LINKS_SQL = (f"SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, page DESC) AS INTEGER) AS rank, "
                         f"page, in_degree FROM ({_DEGREE}) ORDER BY in_degree DESC, page DESC LIMIT 10")
TOP_POPULAR_LINKS_SCRIPT_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY CAST(page AS VARCHAR)) AS INTEGER) AS position, page, in_degree "
    f"FROM (SELECT * FROM ({_LINKED}) ORDER BY in_degree DESC, page DESC LIMIT 10)")
LEAGUE_IN_DEGREE_SQL = _LEAGUE_DEGREE
POPULARITY_LEAGUE_RANK_SQL = _LEAGUE_RANK
POPULARITY_LEAGUE_REPORT_TEXT_ORDER_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY CAST(page AS VARCHAR)) AS INTEGER) AS position, page, rank "
    f"FROM ({_LEAGUE_RANK})")
POPULARITY_LEAGUE_REPORT_DESC_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY page DESC) AS INTEGER) AS position, page, rank "
    f"FROM ({_LEAGUE_RANK})")
