"""Comparison helpers: a Spark result against DuckDB SQL or against a list of rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("titles", "stop_words", "adjacency", "league", "ngrams", "power_lines", "power_puts",
          "flights", "route_requests", "distance_asks")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, expected_rows, columns: list[str] | None = None) -> None:
    got = bag(df.collect())
    want = bag(expected_rows)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum((want - got).values())} missing {missing}; "
                             f"{sum((got - want).values())} extra {extra}")
    if columns is not None:
        assert df.columns == columns


def assert_matches_sql(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    assert_same_rows(df, con.execute(sql).fetchall())
