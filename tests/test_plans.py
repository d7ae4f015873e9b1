"""Physical-plan checks: native expressions only, and no full-row shuffles where none are needed."""

from __future__ import annotations

import pytest

from cohortlens.plans import cohort, monitoring, quality, requests


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        cohort.cohort_table,
        cohort.correlation_report,
        cohort.pairwise_correlations,
        requests.parse_score_requests,
        requests.late_request_report,
        quality.sleep_document_checks,
        monitoring.f1_by_class,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, small, job):
    plan = _plan(job(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_cohort_table_shuffles_only_the_one_row_means(spark, small):
    plan = _plan(cohort.cohort_table(spark, small))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line and "Broadcast" not in line]
    assert exchanges and all("SinglePartition" in line for line in exchanges)
    assert "BroadcastNestedLoopJoin" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(cohort.correlation_report(spark, small))
    assert "occupation" not in plan and "daily_steps" not in plan and "thalachh" not in plan
