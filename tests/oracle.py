"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "quotes", "companies", "movies", "ratings", "games", "tweets", "posts",
    "game_aliases", "chat_examples", "events",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _row(values):
    return tuple(_norm(v) for v in values)


def rows_of(df) -> list[tuple]:
    return [_row(r) for r in df.collect()]


def sql_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    rel = con.sql(sql)
    return rel.columns, [_row(r) for r in rel.fetchall()]


def assert_matches_sql(df, root: str, sql: str, ordered: bool = False) -> None:
    cols, expected = sql_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    if not ordered:
        def key(r):
            return tuple((x is None, str(x)) for x in r)

        got, expected = sorted(got, key=key), sorted(expected, key=key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
