"""Jobs over the prediction-request feed: typing, validation, quarantine and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens import workspace
from cohortlens.operators import requests as rq
from cohortlens.sources import tables


def parse_score_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct request with its six form fields typed and an ``is_valid`` flag."""
    return rq.parse_requests(tables.score_requests(spark, base))


def quarantine_invalid_requests(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write requests whose fields cannot be typed to a quarantine table; returns that table."""
    bad = rq.invalid_requests(tables.score_requests(spark, base))
    return workspace.materialize(bad, out_dir or workspace.run_folder(spark, "quarantine/score_requests"))


def request_validation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per form field, how many requests left it missing or unparseable."""
    return rq.validation_summary(tables.score_requests(spark, base))


def requests_by_client(spark: SparkSession, base: str) -> DataFrame:
    """Request volume, invalid count and time span per posting client."""
    return rq.by_client(tables.score_requests(spark, base))


def late_request_report(spark: SparkSession, base: str) -> DataFrame:
    """Requests submitted more than an hour before requests that arrived earlier."""
    return rq.late_requests(tables.score_requests(spark, base))


# DuckDB restatements.

_WS = "' ' || chr(9) || chr(13) || chr(10)"


def _int_sql(f: str) -> str:
    t = f"trim({f}, {_WS})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _double_sql(f: str) -> str:
    t = f"trim({f}, {_WS})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END"


def _typed_sql(f: str) -> str:
    return _int_sql(f) if f in ("age", "gender", "quality") else _double_sql(f)


_FIELDS = ("age", "gender", "exercise", "quality", "duration", "stress")

PARSED_REQUESTS_SQL = (
    "SELECT request_id, client_id, received_at, "
    + ", ".join(f"{_typed_sql(f)} AS {f}" for f in _FIELDS)
    + ", "
    + " AND ".join(f"({_typed_sql(f)}) IS NOT NULL" for f in _FIELDS)
    + " AS is_valid FROM (SELECT DISTINCT * FROM score_requests) AS d"
)

QUARANTINE_SQL = (
    "SELECT request_id, client_id, received_at, list_filter(["
    + ", ".join(f"CASE WHEN ({_typed_sql(f)}) IS NULL THEN '{f}' END" for f in _FIELDS)
    + "], lambda x: x IS NOT NULL) AS bad_fields, ["
    + ", ".join(_FIELDS)
    + "] AS raw FROM (SELECT DISTINCT * FROM score_requests) AS d WHERE NOT ("
    + " AND ".join(f"({_typed_sql(f)}) IS NOT NULL" for f in _FIELDS)
    + ")"
)

VALIDATION_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, count(*) AS requests,
       count(*) FILTER (WHERE {f} IS NULL OR trim({f}, {_WS}) = '' OR trim({f}, {_WS}) = 'Anonymous') AS missing,
       count(*) FILTER (WHERE ({_typed_sql(f)}) IS NULL AND NOT ({f} IS NULL OR trim({f}, {_WS}) = '' OR trim({f}, {_WS}) = 'Anonymous')) AS unparseable
FROM (SELECT DISTINCT * FROM score_requests) AS d"""
    for f in _FIELDS
)

REQUESTS_BY_CLIENT_SQL = f"""
SELECT client_id, count(*) AS requests, count(*) FILTER (WHERE NOT is_valid) AS invalid,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ({PARSED_REQUESTS_SQL}) AS p GROUP BY client_id
"""

LATE_REQUEST_SQL = """
WITH d AS (SELECT DISTINCT request_id, client_id, received_at FROM score_requests WHERE received_at IS NOT NULL),
h AS (SELECT *, max(received_at) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM d)
SELECT request_id, client_id, received_at,
       (epoch_us(high) - epoch_us(received_at)) / 1000000.0 AS lateness_seconds
FROM h WHERE (epoch_us(high) - epoch_us(received_at)) / 1000000.0 > 3600
"""
