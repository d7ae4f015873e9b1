"""Cross-validated settings and retraining with follow-up results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.operators import harmonize as hz
from cohortlens.operators import models as ml
from cohortlens.plans import cohort, scoring, selection, training
from cohortlens.sources import tables


def test_settings_left_null_keep_their_defaults(spark, small):
    runs = selection.candidate_settings(tables.model_runs(spark, small))
    kinds = {(r.algorithm, r.params) for r in tables.model_runs(spark, small).collect()}
    assert {(r.algorithm, r.params) for r in runs} == kinds and len(runs) == len(kinds)
    assert ml.overrides("logistic", {"max_iter": 7, "reg_param": None, "seed": 3}) == {"maxIter": 7}
    assert ml.overrides("gbt", {"max_iter": None, "seed": 3}) == {"seed": 3}


def test_every_row_is_tested_and_the_best_setting_saved(spark, small):
    report = selection.select_model_settings(spark, small).collect()
    rows = hz.training_rows(cohort.cohort_table(spark, small), "bmi").count()
    assert all(r.tested == rows and 0 < r.accuracy <= 1 for r in report)
    best = min(report, key=lambda r: (-r.accuracy, -r.weighted_f1, r.run_id))
    assert [r.run_id for r in report if r.chosen] == [best.run_id]
    saved = training.saved_models(spark, small, selection.SELECTED)
    assert list(saved) == ["bmi"]
    run = training.latest_run(spark, selection.SELECTED, source=small)
    assert f"run {best.run_id} " in run.notes and run.params.max_iter in (None, *(r.params.max_iter for r in tables.model_runs(spark, small).collect()))


@pytest.fixture(scope="module")
def retrained(spark, small):
    return {(r.target, r.model): r for r in selection.retrain_with_followups(spark, small).collect()}


def test_retraining_keeps_the_model_with_less_error(spark, small, retrained):
    table, followed = cohort.cohort_table(spark, small), training.followup_training_rows(spark, small)
    for target in schemas.TARGETS:
        own, more = retrained[target, "cohort"], retrained[target, "cohort_and_followups"]
        assert own.training_rows == hz.training_rows(table, target).count()
        assert own.test_rows == more.test_rows > 0
        assert more.training_rows + more.test_rows - own.training_rows == followed.where(F.col(target).isNotNull()).count()
        assert (own.kept, more.kept) == (own.rmse <= more.rmse, own.rmse > more.rmse)
        assert (own.accuracy is None) == (target == "bp")


def test_scoring_loads_the_kept_models(spark, small, retrained):
    predictions = scoring.predict_requests(spark, small, selection.WITH_FOLLOWUPS)
    assert predictions.columns == ["request_id", "bp_prediction", "bmi_prediction"]
    assert predictions.where("bp_prediction is null or bmi_prediction is null").count() == 0
