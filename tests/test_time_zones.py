"""Day, hour and month buckets are UTC whatever the session time zone."""

from __future__ import annotations

import pytest

from cohortlens.plans import monitoring, quality, streams
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (monitoring.accuracy_by_month, monitoring.ACCURACY_BY_MONTH_SQL),
    (monitoring.predicted_class_mix_by_month, monitoring.PREDICTED_CLASS_MIX_SQL),
    (streams.client_daily_requests, streams.CLIENT_DAILY_REQUESTS_SQL),
    (streams.request_quality_by_hour, streams.REQUEST_QUALITY_BY_HOUR_SQL),
    (quality.cohort_overview, quality.COHORT_OVERVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_buckets_ignore_session_time_zone(spark, small, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = job(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(rows, duck_rows(sql, small))
