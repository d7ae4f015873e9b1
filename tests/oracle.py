"""Compare Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("sleep_survey", "heart_exam", "score_requests", "prediction_log", "model_runs")


def duck_rows(sql: str, base: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if os.path.exists(f"{base}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None and not isinstance(x, float) else round(x or 0.0, 6)) for x in row)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in (r.asDict(recursive=True).values() if hasattr(r, "asDict") else r)) for r in rows]
    return sorted(out, key=_key)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck, tol: float = 1e-9):
    left, right = normalize(spark_rows), normalize(duck)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b)), f"{a} != {b}"
