"""Link graphs from ``SRC: DST DST ...`` lines: parsing, edges, in-degrees, orphans and ranks."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.operators.ordering import rank_by_histogram

# White space trimmed from both ends of a link line.
LINE_SPACE = "[ \\t\\n\\x{B}\\f\\r]"
# A valid trimmed line: decimal source, optional blanks, a colon, then only digits and blanks, so
# that splitting the rest at runs of blanks gives decimal targets. Character classes only, no
# repeated groups, so matching stays iterative on lines with thousands of targets.
LINK_LINE = "^[0-9]+[ \\t]*:[0-9 \\t]*\\z"


class ParsedLinks(NamedTuple):
    """Valid lines as ``src, dsts`` and the malformed ones as ``line``."""
    links: DataFrame
    malformed: DataFrame


def parse_adjacency(lines: DataFrame, col: str = "line") -> ParsedLinks:
    """Parse link lines; blank lines are skipped and malformed lines are set aside.

    Ids must fit a signed 64-bit integer. Targets keep their order, repeats and self-links;
    a line with no targets gets an empty list.
    """
    trimmed = F.regexp_replace(F.col(col), f"^{LINE_SPACE}+|{LINE_SPACE}+$", "")
    base = lines.select(F.col(col).alias("line"), trimmed.alias("t")).where(F.col("t") != "")
    rest = F.trim(F.regexp_extract("t", ":(.*)$", 1), F.lit(" \t"))
    parts = F.when(rest == "", F.array().cast("array<string>")).otherwise(F.split(rest, "[ \\t]+"))
    parsed = base.select(
        "line",
        F.expr("try_cast(regexp_extract(t, '^([0-9]+)', 1) AS BIGINT)").alias("src"),
        F.transform(parts, lambda p: p.try_cast("bigint")).alias("dsts"),
        F.col("t").rlike(LINK_LINE).alias("shape_ok"))
    ok = (F.col("shape_ok") & F.col("src").isNotNull()
          & ~F.exists("dsts", lambda d: d.isNull()))
    checked = parsed.withColumn("ok", F.coalesce(ok, F.lit(False)))
    return ParsedLinks(checked.where("ok").select("src", "dsts"),
                       checked.where(~F.col("ok")).select("line"))


def explode_links(links: DataFrame) -> DataFrame:
    """``src, dst, fanout``: one row per listed target; a line without targets gives a null ``dst``.

    ``fanout`` is the number of targets on the link's line.
    """
    return links.select("src", F.explode_outer("dsts").alias("dst"), F.size("dsts").alias("fanout"))


def _marked_pages(links: DataFrame, counts) -> DataFrame:
    """``page, source, linked``: a row for every source (1, 0) and every target (0, 1 or 0 by ``counts``).

    One pass over the links serves sources and targets alike.
    """
    source = F.array(F.struct(F.col("src").alias("page"), F.lit(1).alias("source"), F.lit(0).alias("linked")))
    targets = F.transform("dsts", lambda d: F.struct(d.alias("page"), F.lit(0).alias("source"), counts(d).alias("linked")))
    return links.select(F.inline(F.concat(source, targets)))


def vertices(links: DataFrame) -> DataFrame:
    """``page``: every source and every target, once each."""
    return links.select(F.explode(F.concat(F.array("src"), "dsts")).alias("page")).distinct()


def in_degree(links: DataFrame, with_zero: bool = True) -> DataFrame:
    """``page, in_degree``: links per target; with ``with_zero`` every page appears, unlinked ones with 0.

    Partial aggregation collapses a hub's links within each task before the shuffle.
    """
    degrees = (_marked_pages(links, lambda d: F.lit(1)).groupBy("page")
               .agg(F.sum("linked").cast("bigint").alias("in_degree")))
    return degrees if with_zero else degrees.where("in_degree > 0")


def orphan_pages(links: DataFrame, self_links: str = "ignore") -> DataFrame:
    """``page``: sources of a line that no counting link points to.

    ``self_links="ignore"``: a link to its own page never counts. ``"ignore_if_sole"``: it
    counts unless it is the only target on its line.
    """
    if self_links == "ignore":
        counting = lambda d: (d != F.col("src")).cast("int")
    elif self_links == "ignore_if_sole":
        counting = lambda d: ((d != F.col("src")) | (F.size("dsts") > 1)).cast("int")
    else:
        raise ValueError(f"unknown self_links {self_links!r}")
    marks = _marked_pages(links, counting).groupBy("page").agg(F.max("source").alias("source"), F.max("linked").alias("linked"))
    return marks.where("source = 1 and linked = 0").select("page")


def members_in_degree(edges: DataFrame, members: DataFrame, member_col: str = "page_id") -> DataFrame:
    """``page, in_degree`` of the distinct members with at least one inbound link.

    Links are semi-joined to the member list before aggregating, so only member links
    reach the shuffle.
    """
    distinct_members = members.select(F.col(member_col).alias("dst")).where(F.col("dst").isNotNull()).distinct()
    member_links = edges.where(F.col("dst").isNotNull()).join(distinct_members, "dst", "left_semi")
    return member_links.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("in_degree"))


def popularity_rank(degrees: DataFrame) -> DataFrame:
    """``page, in_degree, rank``: rank = number of pages with strictly fewer inbound links."""
    return rank_by_histogram(degrees, "in_degree").select("page", "in_degree", "rank")
