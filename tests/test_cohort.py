"""The cohort table and its statistics against DuckDB restatements of the rules."""

from __future__ import annotations

import pytest

from cohortlens.plans import cohort
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (cohort.clean_sleep_records, cohort.SLEEP_ROWS_SQL),
    (cohort.clean_heart_records, cohort.HEART_ROWS_SQL),
    (cohort.harmonize_with_source, cohort.HARMONIZED_WITH_SOURCE_SQL),
    (cohort.harmonize_with_sex_recode, cohort.SEX_RECODED_ROWS_SQL),
    (cohort.sleep_donor_means, cohort.DONOR_MEANS_SQL),
    (cohort.correlation_report, cohort.CORRELATION_REPORT_SQL),
    (cohort.pressure_correlation_report, cohort.PRESSURE_CORRELATION_REPORT_SQL),
    (cohort.correlation_by_source, cohort.CORRELATION_BY_SOURCE_SQL),
    (cohort.pairwise_correlations, cohort.PAIRWISE_CORRELATIONS_SQL),
    (cohort.bmi_class_counts, cohort.BMI_CLASS_COUNTS_SQL),
    (cohort.feature_profile_by_bmi_class, cohort.FEATURE_PROFILE_SQL),
    (cohort.training_exclusions, cohort.TRAINING_EXCLUSIONS_SQL),
    (cohort.preview_harmonized, cohort.PREVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, medium, job, sql):
    assert_same_rows(job(spark, medium).collect(), duck_rows(sql, medium))


def test_written_cohort_equals_lazy_table(spark, small):
    written = cohort.harmonize_cohorts(spark, small)
    assert_same_rows(written.collect(), duck_rows(cohort.HARMONIZED_ROWS_SQL, small))


def test_identity_sex_map_leaves_the_cohort_unchanged(spark, small):
    from cohortlens.operators import harmonize as hz
    from cohortlens.sources import tables

    sleep, heart = tables.sleep_survey(spark, small), tables.heart_exam(spark, small)
    values = [r[0] for r in heart.select("sex").distinct().collect() if r[0] is not None]
    recoded = hz.harmonize(sleep, heart, sex_codes={v: v for v in values})
    plain = hz.harmonize(sleep, heart)
    assert recoded.exceptAll(plain).count() == 0 and plain.exceptAll(recoded).count() == 0


def test_correlation_ignores_scale_and_row_order(spark, small):
    from pyspark.sql import functions as F

    from cohortlens.operators import cohort_stats

    base = cohort.cohort_table(spark, small)
    scaled = base.withColumn("age", F.col("age") * 3).withColumn("exercise", F.col("exercise") * 0.25)
    shuffled = base.orderBy(F.xxhash64("id", "bmi"))
    a = {r.feature: r.corr for r in cohort_stats.correlation_report(base).collect()}
    for other in (scaled, shuffled):
        b = {r.feature: r.corr for r in cohort_stats.correlation_report(other).collect()}
        for k in a:
            assert (a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-9
