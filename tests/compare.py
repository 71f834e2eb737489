"""Compare a Spark result with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["lap_records", "race_events", "strategy_scenarios"]


def run_reference(sql: str, base_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t)}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x) if not isinstance(x, (int, float)) else x) for x in row)


def rows_match(
    got: list[tuple], want: list[tuple], tol: float = 1e-6, ordered: bool = False, atol: float = 0.0
) -> None:
    """Assert the two row lists are equal, floats within a relative or absolute tolerance.

    `atol` allows a last-digit difference in values rounded at an exact half.
    """
    g = [tuple(_norm(x) for x in r) for r in got]
    w = [tuple(_norm(x) for x in r) for r in want]
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    for a, b in zip(g, w):
        assert len(a) == len(b), (a, b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, b)
                assert abs(x - y) <= max(tol * max(1.0, abs(y)), atol), (a, b)
            else:
                assert x == y, (a, b)


def check_job(df, sql: str, base_dir: str, tol: float = 1e-6, ordered: bool = False, atol: float = 0.0) -> None:
    got = [tuple(r) for r in df.collect()]
    want = run_reference(sql, base_dir)
    rows_match(got, want, tol=tol, ordered=ordered, atol=atol)
