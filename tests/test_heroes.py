import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_same_rows
from weft.operators import wide
from weft.plans import heroes

LINES = ["row1,yes,glide,ash,5,teal\r", "row2,yes,glide,birch,7,teal\r", "row10,no,glide,ash,9,teal",
         "", "row3,maybe,fly,cedar\r", "row4,Yes,glide,dune,1,teal,extra", "row2,yes,glide,birch,8,teal\r\r"]


@pytest.fixture()
def table(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_no bigint, line string")
    rows = heroes.parse_hero_lines(lines).rows
    empty = spark.createDataFrame([], wide.table_schema(heroes.HERO_FAMILIES))
    return heroes.load_rows(empty, rows)


def test_parse_sets_aside_wrong_field_counts(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_no bigint, line string")
    parsed = heroes.parse_hero_lines(lines)
    assert sorted(r.line_no for r in parsed.rows.collect()) == [0, 1, 2, 6]
    assert sorted(r.line_no for r in parsed.malformed.collect()) == [4, 5]
    assert parsed.rows.where("line_no = 6").first().color == "teal\r"


def test_later_line_wins_and_scan_order(table):
    flat = wide.flatten(table, heroes.HERO_CELLS)
    assert [r.row_key for r in flat.orderBy("row_key").collect()] == ["row1", "row10", "row2"]
    assert flat.where("row_key = 'row2'").first().xp == "8"
    assert flat.where("row_key = 'row2'").first().color == "teal\r"


def test_pairs(spark):
    lines = spark.createDataFrame(list(enumerate(LINES[:3])), "line_no bigint, line string")
    empty = spark.createDataFrame([], wide.table_schema(heroes.HERO_FAMILIES))
    flat = wide.flatten(heroes.load_rows(empty, heroes.parse_hero_lines(lines).rows), heroes.HERO_CELLS)
    colour = wide.pairs_on(flat, "color", [F.col("a.name"), F.col("b.name")], differ="name")
    assert colour.count() == 4
    yes = flat.where("hero = 'yes'")
    power = wide.pairs_on(yes, "power", [F.col("a.name"), F.col("b.name")])
    assert power.count() == 4 and power.where("a.name = b.name").count() == 2


def test_gets_mask_cells(table):
    flat = wide.flatten(table, heroes.HERO_CELLS)
    got = wide.get_rows(flat, [(1, "row1", ["hero", "color"]), (2, "missing", ["hero"])], heroes.CELL_NAMES)
    assert_same_rows(got, [(1, "row1", "yes", None, None, None, "teal")])


def test_upsert_semantics(spark, table):
    t = dt.datetime(2026, 1, 1)
    puts = spark.createDataFrame([
        (1, "row1", "custom", "color", "red", t),
        (2, "row1", "custom", "color", "blue", t),            # same time, larger put_id wins
        (2, "row1", "custom", "color", "blue", t),            # a delivered copy
        (3, "row1", "custom", "color", "old", t - dt.timedelta(days=1)),
        (4, "row1", "personal", "hero", None, t),              # null supplies nothing
        (5, "row99", "professional", "team", "blue team", t),
    ], "put_id bigint, row_key string, family string, qualifier string, value string, put_ts timestamp_ntz")
    merged = heroes.upsert_cells(table, puts)
    got = {r.row_key: r for r in merged.collect()}
    assert got["row1"].color == "blue" and got["row1"].hero == "yes" and got["row1"].name == "ash"
    assert got["row99"].team == "blue team" and got["row99"].hero is None
    assert_same_rows(heroes.upsert_cells(table, puts.unionByName(puts)), merged.collect())


SQL_PLANS = [n[:-4].lower() for n in dir(heroes) if n.endswith("_SQL") and not n.startswith("_")]


@pytest.mark.parametrize("name", SQL_PLANS)
def test_plans_match_sql(spark, sf001, duck001, name):
    assert_matches_sql(getattr(heroes, name)(spark, sf001), duck001, getattr(heroes, name.upper() + "_SQL"))


def test_table_load_writes_tables(spark, sf001, tmp_out):
    loaded = heroes.hero_table_load(spark, sf001, out_dir=tmp_out)
    assert loaded.count() == heroes.hero_flat_view(spark, sf001).count()
    assert spark.read.parquet(f"{tmp_out}/food").count() == 0
    assert [f.name for f in spark.read.parquet(f"{tmp_out}/food").schema] == ["row_key", "nutrition", "taste"]


def test_line_parse_writes_rejects(spark, sf001, tmp_out):
    rows = heroes.hero_line_parse(spark, sf001, rejects_dir=f"{tmp_out}/rejects")
    rejects = spark.read.parquet(f"{tmp_out}/rejects")
    assert rejects.columns == ["line_no", "line"] and rejects.count() > 0
    assert rows.join(rejects, "line_no").count() == 0


def test_versions_of_a_hot_cell_reach_across_partitions(spark, tmp_out):
    # Made-up puts: one cell takes nearly all of them, some at the same time, some delivered twice.
    t = dt.datetime(2026, 1, 1)
    puts = [(i, "hot", "custom", "color", str(i), t + dt.timedelta(hours=i // 2)) for i in range(4000)]
    puts += [*puts[:50], (9000, "cold", "custom", "motto", "x", t), (9001, "cold", "custom", "motto", None, t)]
    spark.createDataFrame(puts, "put_id bigint, row_key string, family string, qualifier string, value string, "
                                "put_ts timestamp_ntz").repartition(8).write.parquet(f"{tmp_out}/power_puts.parquet")
    spark.createDataFrame([(0, "hot,yes,glide,ash,5,teal")], "line_no bigint, line string").write.parquet(f"{tmp_out}/power_lines.parquet")
    found = heroes.hero_cell_versions(spark, tmp_out)
    color = found.where("row_key = 'hot' and qualifier = 'color'").orderBy("version").collect()
    assert [(r.version, r.value) for r in color] == [(1, "teal")] + [(i + 2, str(i)) for i in range(4000)]
    assert [r.valid_from for r in color[1:]] == [r.valid_to for r in color[:-1]] and color[0].valid_from is None
    assert [r.is_current for r in color] == [False] * 4000 + [True] and color[-1].valid_to is None
    assert_same_rows(found.where("row_key = 'cold'"), [("cold", "custom", "motto", 1, "x", t, None, True)])


def test_each_upsert_writes_a_new_version(spark, sf001, tmp_out):
    first = heroes.hero_cell_upsert(spark, sf001, out_dir=tmp_out)
    assert_same_rows(heroes.hero_cell_upsert(spark, sf001, out_dir=tmp_out), first.collect())
