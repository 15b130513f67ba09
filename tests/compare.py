"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "access_lines logins ip_ranges video_lines user_lines person_lines score_lines "
    "word_lines messages stored_offsets seed_counts blocked_tokens"
).split()


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    """The Spark DataFrame holds the same bag of rows (and column names) as the SQL."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        got_n = [tuple(_norm(v) for v in r) for r in got]
        exp_n = [tuple(_norm(v) for v in r) for r in expected]
    else:
        got_n, exp_n = normalized(got), normalized(expected)
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    mismatches = [(g, e) for g, e in zip(got_n, exp_n) if g != e]
    assert not mismatches, mismatches[:5]
