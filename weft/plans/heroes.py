"""Keyed heroes table jobs over ``power_lines(line_no, line)`` and ``power_puts``.

Lines are headerless, unquoted CSV ``row_key,hero,power,name,xp,color``. The table
``powers`` has families personal(hero, power), professional(name, xp) and custom(color);
a later line for a key overwrites its cells. Puts write single cells; per cell the put
with the greatest (put_ts, put_id) wins over the loaded value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import wide
from weft.operators.ordering import with_position, with_versions
from weft.session import scratch_path
from weft.sources.tables import read_current, read_table, replace_table

FIELDS = ("row_key", "hero", "power", "name", "xp", "color")
HERO_FAMILIES = {"personal": ("hero", "power"), "professional": ("name", "xp"), "custom": ("color",)}
FOOD_FAMILIES = {"nutrition": None, "taste": None}
HERO_CELLS = [wide.Cell(f, q, q) for f, qs in HERO_FAMILIES.items() for q in qs]
# Cells the puts may write: the loaded ones plus professional.team and custom.motto.
PUT_CELLS = [wide.Cell("personal", "hero", "hero"), wide.Cell("personal", "power", "power"),
             wide.Cell("professional", "name", "name"), wide.Cell("professional", "xp", "xp"),
             wide.Cell("professional", "team", "team"), wide.Cell("custom", "color", "color"),
             wide.Cell("custom", "motto", "motto")]
CELL_NAMES = [c.column for c in HERO_CELLS]


def parse_hero_lines(lines: DataFrame) -> wide.ParsedRows:
    """Split lines at every comma; lines of exactly six fields are rows, other non-empty lines are set aside.

    One trailing carriage return is removed first; fields are kept verbatim.
    """
    return wide.parse_keyed_lines(lines, FIELDS)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "power_lines").select("line_no", "line")


def load_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Load parsed rows into ``table``: stored rows lose to any loaded line, later lines win."""
    stored = wide.flatten(table, HERO_CELLS).withColumn("line_no", F.lit(None).cast("bigint"))
    return wide.to_table(wide.latest_rows(stored.unionByName(rows), "line_no", CELL_NAMES), HERO_FAMILIES)


def heroes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded heroes table, computed without writing it."""
    empty = spark.createDataFrame([], wide.table_schema(HERO_FAMILIES))
    return load_rows(empty, parse_hero_lines(_lines(spark, data_dir)).rows)


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.flatten(heroes_table(spark, data_dir), HERO_CELLS)


def hero_line_parse(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """``line_no, row_key, hero, power, name, xp, color`` for every six-field line.

    Lines with another field count are written aside as ``line_no, line`` to ``rejects_dir``,
    or to a fresh folder under the checkpoint folder.
    """
    parsed = parse_hero_lines(_lines(spark, data_dir))
    parsed.malformed.write.mode("error").parquet(rejects_dir or scratch_path(spark, "hero-lines-rejected"))
    return parsed.rows


def hero_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, line``: non-empty lines without exactly six fields."""
    return parse_hero_lines(_lines(spark, data_dir)).malformed


def hero_table_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create tables ``powers`` and an empty ``food``, load the lines into ``powers`` and read it back."""
    base = out_dir.rstrip("/") if out_dir else scratch_path(spark, "heroes")
    wide.create_table(spark, f"{base}/food", FOOD_FAMILIES)
    created = spark.createDataFrame([], wide.table_schema(HERO_FAMILIES))
    replace_table(created, f"{base}/powers")
    loaded = load_rows(read_current(spark, f"{base}/powers"), parse_hero_lines(_lines(spark, data_dir)).rows)
    return spark.read.parquet(replace_table(wide.by_key(loaded), f"{base}/powers"))


def hero_flat_view(spark: SparkSession, data_dir: str, view: str = "powers_flat") -> DataFrame:
    """``id, hero, power, name, xp, color``: the table as six text columns, registered as a view."""
    flat = wide.flatten(heroes_table(spark, data_dir), HERO_CELLS, key_as="id")
    flat.createOrReplaceTempView(view)
    return spark.table(view)


# The three point reads: (get number, row key, cells read).
HERO_GETS = [(1, "row1", ["hero", "power", "name", "xp", "color"]),
             (2, "row19", ["hero", "color"]),
             (3, "row1", ["hero", "name", "color"])]


def hero_row_gets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``get_no, row_key`` and the five cells: the requested ones of each read, others null."""
    return wide.get_rows(_flat(spark, data_dir), HERO_GETS, CELL_NAMES)


def hero_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """``position, row_key`` and the five cells of every row with a cell, in row-key byte order."""
    flat = _flat(spark, data_dir)
    any_cell = F.coalesce(*[F.col(c) for c in CELL_NAMES]).isNotNull()
    ordered = with_position(flat.where(any_cell), [F.col("row_key").asc()])
    return ordered.select("position", "row_key", *CELL_NAMES)


def upsert_lines(rows: DataFrame, puts: DataFrame) -> DataFrame:
    """``row_key`` and seven cells: each key's last parsed line, overridden by the latest put of each cell.

    Puts rank by (put_ts, put_id). Copies of a put tie with themselves, so they need no removal.
    """
    return wide.with_puts(rows, "line_no", puts, ["put_ts", "put_id"], PUT_CELLS)


def upsert_cells(table: DataFrame, puts: DataFrame) -> DataFrame:
    """``upsert_lines`` for a stored table."""
    return upsert_lines(wide.flatten(table, HERO_CELLS).withColumn("line_no", F.lit(0)), puts)


def hero_cell_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``row_key`` and seven cells after applying the puts; written as a new version of table ``upserted``."""
    merged = upsert_lines(parse_hero_lines(_lines(spark, data_dir)).rows, read_table(spark, data_dir, "power_puts"))
    base = out_dir.rstrip("/") if out_dir else scratch_path(spark, "heroes")
    return spark.read.parquet(replace_table(wide.by_key(merged), f"{base}/upserted"))


CELL = ["row_key", "family", "qualifier"]


def hero_cell_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_key, family, qualifier, version, value, valid_from, valid_to, is_current`` of every cell write.

    A cell's lines come first, by line number and without a time, then its puts by time.
    """
    rows = parse_hero_lines(_lines(spark, data_dir)).rows
    entries = F.array(*[F.struct(F.lit(c.family).alias("family"), F.lit(c.qualifier).alias("qualifier"),
                                 F.col(c.column).alias("value")) for c in HERO_CELLS])
    loaded = rows.select("row_key", F.inline(entries), F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                         F.col("line_no").alias("write_no"))
    puts = read_table(spark, data_dir, "power_puts").where("value is not null").dropDuplicates(["put_id"])
    written = puts.select(*CELL, "value", F.col("put_ts").cast("timestamp_ntz").alias("valid_from"),
                          F.col("put_id").alias("write_no"))
    found = with_versions(loaded.unionByName(written), CELL, ["valid_from", "write_no"])
    return found.select(*CELL, "version", "value", "valid_from", "valid_to", "is_current")


def same_color_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, power, name1, power1, color``: heroes sharing a color under different names."""
    out = [F.col("a.name").alias("name"), F.col("a.power").alias("power"), F.col("b.name").alias("name1"),
           F.col("b.power").alias("power1"), F.col("a.color").alias("color")]
    return wide.pairs_on(_flat(spark, data_dir), "color", out, differ="name")


def same_power_hero_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Name1, Name2, Power``: heroes marked exactly 'yes' sharing a power, self-pairs included."""
    heroes = _flat(spark, data_dir).where(F.col("hero") == "yes")
    out = [F.col("a.name").alias("Name1"), F.col("b.name").alias("Name2"), F.col("a.power").alias("Power")]
    return wide.pairs_on(heroes, "power", out)


# DuckDB statements over views ``power_lines`` and ``power_puts``.
_TEXT = "SELECT line_no, regexp_replace(line, '\\r$', '') AS text FROM power_lines"
_SPLIT = f"SELECT line_no, text, string_split(text, ',') AS f FROM ({_TEXT}) WHERE text <> ''"
_PARSE = (f"SELECT line_no, f[1] AS row_key, f[2] AS hero, f[3] AS power, f[4] AS name, f[5] AS xp, "
          f"f[6] AS color FROM ({_SPLIT}) WHERE len(f) = 6")
_TABLE = (f"SELECT row_key, hero, power, name, xp, color FROM (SELECT *, row_number() OVER "
          f"(PARTITION BY row_key ORDER BY line_no DESC) AS rn FROM ({_PARSE})) WHERE rn = 1")
_PUT_WINNERS = ("SELECT row_key, family, qualifier, value FROM (SELECT *, row_number() OVER (PARTITION BY "
                "row_key, family, qualifier ORDER BY put_ts DESC, put_id DESC) AS rn FROM power_puts "
                "WHERE value IS NOT NULL) WHERE rn = 1")


def _cell(family: str, qualifier: str, column: str) -> str:
    put = (f"(SELECT value FROM ({_PUT_WINNERS}) p WHERE p.row_key = k.row_key AND p.family = '{family}' "
           f"AND p.qualifier = '{qualifier}')")
    base = f"(SELECT {column} FROM ({_TABLE}) t WHERE t.row_key = k.row_key)" if column in FIELDS else "NULL"
    return f"coalesce({put}, {base}) AS {column}"


HERO_LINE_PARSE_SQL = _PARSE
HERO_LINE_REJECTS_SQL = f"SELECT line_no, text AS line FROM ({_SPLIT}) WHERE len(f) <> 6"
HERO_FLAT_VIEW_SQL = f"SELECT row_key AS id, hero, power, name, xp, color FROM ({_TABLE})"
HERO_ROW_GETS_SQL = (
    f"SELECT 1 AS get_no, row_key, hero, power, name, xp, color FROM ({_TABLE}) WHERE row_key = 'row1' "
    f"UNION ALL SELECT 2, row_key, hero, NULL, NULL, NULL, color FROM ({_TABLE}) WHERE row_key = 'row19' "
    f"UNION ALL SELECT 3, row_key, hero, NULL, name, NULL, color FROM ({_TABLE}) WHERE row_key = 'row1'")
HERO_TABLE_SCAN_SQL = (f"SELECT CAST(row_number() OVER (ORDER BY row_key) AS INTEGER) AS position, row_key, hero, "
                       f"power, name, xp, color FROM ({_TABLE}) WHERE coalesce(hero, power, name, xp, color) "
                       f"IS NOT NULL")
HERO_CELL_UPSERT_SQL = (
    f"SELECT k.row_key, {', '.join(_cell(c.family, c.qualifier, c.column) for c in PUT_CELLS)} "
    f"FROM (SELECT row_key FROM ({_TABLE}) UNION SELECT row_key FROM ({_PUT_WINNERS})) k")
_WRITES = " UNION ALL ".join(
    [f"SELECT row_key, '{c.family}' AS family, '{c.qualifier}' AS qualifier, {c.column} AS value, "
     f"NULL::TIMESTAMP AS valid_from, line_no AS write_no FROM ({_PARSE})" for c in HERO_CELLS]
    + ["SELECT DISTINCT row_key, family, qualifier, value, put_ts::TIMESTAMP, put_id FROM power_puts WHERE value IS NOT NULL"])
HERO_CELL_VERSIONS_SQL = (
    f"SELECT row_key, family, qualifier, row_number() OVER w AS version, value, valid_from, "
    f"lead(valid_from) OVER w AS valid_to, lead(true) OVER w IS NULL AS is_current FROM ({_WRITES}) "
    f"WINDOW w AS (PARTITION BY row_key, family, qualifier ORDER BY valid_from NULLS FIRST, write_no)")
SAME_COLOR_PAIRS_SQL = (f"SELECT a.name, a.power, b.name AS name1, b.power AS power1, a.color FROM ({_TABLE}) a "
                        f"JOIN ({_TABLE}) b ON a.color = b.color AND a.name <> b.name")
SAME_POWER_HERO_PAIRS_SQL = (f"SELECT a.name AS Name1, b.name AS Name2, a.power AS Power FROM "
                             f"(SELECT * FROM ({_TABLE}) WHERE hero = 'yes') a JOIN "
                             f"(SELECT * FROM ({_TABLE}) WHERE hero = 'yes') b ON a.power = b.power")
