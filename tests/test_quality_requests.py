"""Raw-collection checks and request-feed jobs against DuckDB restatements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import parse_double, parse_int
from cohortlens.plans import quality as q
from cohortlens.plans import requests as r
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (q.column_null_profile, q.COLUMN_NULL_PROFILE_SQL),
    (q.duplicate_documents, q.DUPLICATE_DOCUMENTS_SQL),
    (q.cohort_overview, q.COHORT_OVERVIEW_SQL),
    (q.heart_document_checks, q.HEART_DOCUMENT_CHECKS_SQL),
    (q.sleep_document_checks, q.SLEEP_DOCUMENT_CHECKS_SQL),
    (q.repeat_participants, q.REPEAT_PARTICIPANTS_SQL),
    (r.parse_score_requests, r.PARSED_REQUESTS_SQL),
    (r.quarantine_invalid_requests, r.QUARANTINE_SQL),
    (r.request_validation_summary, r.VALIDATION_SUMMARY_SQL),
    (r.requests_by_client, r.REQUESTS_BY_CLIENT_SQL),
    (r.late_request_report, r.LATE_REQUEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, medium, job, sql):
    assert_same_rows(job(spark, medium).collect(), duck_rows(sql, medium))


def test_odd_tables_match_oracle(spark):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for job, sql in CASES:
        assert_same_rows(job(spark, odd).collect(), duck_rows(sql, odd))


def test_distinct_persons_within_two_percent(spark, medium):
    from tests.oracle import duck_rows as d

    exact = d("SELECT count(DISTINCT person_id), count(person_id) FROM sleep_survey", medium)[0]
    got = q.distinct_persons_estimate(spark, medium).first()
    assert got.answers == exact[1]
    assert abs(got.persons - exact[0]) <= 0.02 * exact[0]


def test_field_parsing_edges(spark):
    # Made-up form texts covering each accepted and refused shape.
    texts = ["42", " +7\t", "-3", "7.5", "", "Anonymous", "1e3", "NaN", "７", "12,5", ".5", "5.", ".", "99999999999", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_int(F.col("t")).alias("i"), parse_double(F.col("t")).alias("d")).collect()
    assert [g.i for g in got] == [42, 7, -3, None, None, None, None, None, None, None, None, None, None, None, None]
    assert [g.d for g in got] == [42.0, 7.0, -3.0, 7.5, None, None, None, None, None, None, 0.5, 5.0, None, 99999999999.0, None]


def test_late_requests_across_many_id_ranges(spark, medium):
    from cohortlens.operators.requests import late_requests
    from cohortlens.sources import tables

    got = late_requests(tables.score_requests(spark, medium), rows_per_range=500).collect()
    assert_same_rows(got, duck_rows(r.LATE_REQUEST_SQL, medium))


def test_repeated_ids_tell_identical_from_differing_copies(spark):
    from cohortlens.operators.quality import repeated_ids

    # Made-up documents: 'a' copied exactly (NULLs included), 'b' copied with one changed field.
    rows = [("a", None, 1.5), ("a", None, 1.5), ("b", 3, None), ("b", 4, None), ("c", 1, 0.0)]
    df = spark.createDataFrame(rows, "id string, x int, y double")
    got = sorted(tuple(r) for r in repeated_ids(df, "t").collect())
    assert got == [("t", "a", 2, True), ("t", "b", 2, False)]


def test_repeat_participants_ignore_null_categories(spark):
    from cohortlens.operators.quality import repeat_participants

    # Made-up survey answers: person 1 answered three times (one copy repeated), person 2 once.
    cols = "id string, person_id bigint, bmi_category string, age int"
    rows = [("d1", 1, "Obese", 40), ("d2", 1, None, 41), ("d2", 1, None, 41), ("d3", 1, " Obese", None), ("d4", 2, "Normal", 30)]
    got = [tuple(r) for r in repeat_participants(spark.createDataFrame(rows, cols)).collect()]
    assert got == [(1, 3, [" Obese", "Obese"], 40, 41)]


def test_late_requests_with_a_burst_and_a_copied_request(spark):
    from cohortlens.operators.requests import late_requests

    # Made-up feed: ids 1..1000 spread out, a burst of 2000 ids packed into 1000000..1002000,
    # one request copied 500 times, and two requests submitted hours before earlier arrivals.
    hour = 3600
    rows = [(i * 1000, "c", i * 60) for i in range(1, 1001)]
    rows += [(1_000_000 + i, "k", 60_000 + i) for i in range(2000)]
    rows += [(500_500, "copy", 30_000)] * 500
    rows += [(400_500, "late", 24_000 - 3 * hour), (1_002_500, "late2", 50_000)]
    df = spark.createDataFrame(rows, "request_id long, client_id string, t long").selectExpr(
        "request_id", "client_id", "timestamp_seconds(t) AS received_at",
        *[f"CAST(NULL AS STRING) AS {f}" for f in ("age", "gender", "exercise", "quality", "duration", "stress")],
    )
    got = {r.request_id: r.lateness_seconds for r in late_requests(df, rows_per_range=100).collect()}
    expected = {}
    ordered = sorted(set(rows))
    high = None
    for rid, _, t in ordered:
        if high is not None and high - t > hour:
            expected[rid] = float(high - t)
        high = t if high is None else max(high, t)
    assert got == expected and len(expected) >= 2
