"""Served-prediction monitoring jobs against DuckDB restatements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import snap_prediction
from cohortlens.operators.cohort_stats import fingerprint
from cohortlens.plans import monitoring as m
from cohortlens.plans import training
from cohortlens.plans.cohort import cohort_table
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (m.snap_predictions, m.SNAP_PREDICTIONS_SQL),
    (m.filter_correct, m.FILTER_CORRECT_SQL),
    (m.prediction_row_counts, m.ROW_COUNTS_SQL),
    (m.prediction_accuracy, m.ACCURACY_SQL),
    (m.accuracy_by_run, m.ACCURACY_BY_RUN_SQL),
    (m.accuracy_by_month, m.ACCURACY_BY_MONTH_SQL),
    (m.confusion_matrix, m.CONFUSION_MATRIX_SQL),
    (m.f1_by_class, m.F1_BY_CLASS_SQL),
    (m.weighted_f1, m.WEIGHTED_F1_SQL),
    (m.bp_error_by_run, m.BP_ERROR_BY_RUN_SQL),
    (m.majority_class_baseline, m.MAJORITY_CLASS_BASELINE_SQL),
    (m.predicted_class_mix_by_month, m.PREDICTED_CLASS_MIX_SQL),
    (m.latest_prediction_per_request, m.LATEST_PREDICTION_SQL),
    (m.orphan_predictions, m.ORPHAN_PREDICTIONS_SQL),
    (m.run_comparison, m.RUN_COMPARISON_SQL),
    (m.group_error_audit, m.GROUP_ERROR_SQL),
    (training.followup_training_rows, training.FOLLOWUP_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, medium, job, sql):
    assert_same_rows(job(spark, medium).collect(), duck_rows(sql, medium))


def test_snapping_edges(spark):
    values = [-0.05, 0.9, 1.95, 0.1, 0.5, 1.1, 1.9, 2.1, 3.02, None]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r[0] for r in df.select(snap_prediction(F.col("p"))).collect()]
    assert got == [0.0, 1.0, 2.0, 0.1, 0.5, 1.1, 1.9, 2.1, 3.02, None]


def test_counts_laws(spark, medium):
    counts = m.prediction_row_counts(spark, medium).first()
    assert counts.correct <= counts.evaluated <= counts.entries
    assert counts.correct == m.filter_correct(spark, medium).count()


def test_fingerprint_follows_rows_not_order(spark, small):
    rows = cohort_table(spark, small).cache()
    print_of = lambda df: fingerprint(df).first().fingerprint
    one = rows.limit(1)
    same = print_of(rows)
    assert same == print_of(rows.repartition(7)) == print_of(rows.withColumn("duration", F.col("duration") + 1e-12))
    others = [rows.union(one), rows.exceptAll(one), rows.withColumns({"age": F.col("gender"), "gender": F.col("age")}), rows.limit(0)]
    assert len({same, *map(print_of, others)}) == 5
