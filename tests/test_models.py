"""Model training and scoring: properties that hold for any fitted model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.operators import harmonize as hz
from cohortlens.operators import models as ml
from cohortlens.operators.requests import parse_requests
from cohortlens.plans import scoring, training
from cohortlens.sources import tables


@pytest.fixture(scope="module")
def logistic_report(spark, small):
    return {r.target: r for r in training.train_logistic_models(spark, small).collect()}


@pytest.fixture(scope="module")
def gbt_report(spark, small):
    return {r.target: r for r in training.train_gbt_models(spark, small).collect()}


def test_logistic_report(spark, small, logistic_report):
    cohort = training.written_cohort(spark, small)
    for t in schemas.TARGETS:
        rows = hz.training_rows(cohort, t)
        assert logistic_report[t].training_rows == rows.count()
        top = rows.agg(F.max(t)).first()[0]
        assert logistic_report[t].classes == int(top) + 1
        assert 0.0 <= logistic_report[t].accuracy <= 1.0


def test_logistic_predicts_argmax_of_coefficients(spark, small, logistic_report):
    models = training.saved_models(spark, small, "logistic")
    lr = models["bmi"].stages[-1]
    rows = hz.training_rows(training.written_cohort(spark, small), "bmi").limit(50)
    scored = models["bmi"].transform(ml.label_ready(rows, "bmi")).select(*schemas.FEATURES, "bmi_prediction").collect()
    coef = lr.coefficientMatrix.toArray()
    icpt = lr.interceptVector.toArray()
    for r in scored:
        x = np.array([float(r[f]) for f in schemas.FEATURES])
        assert float(np.argmax(coef @ x + icpt)) == r.bmi_prediction


def test_gbt_report(gbt_report, spark, small):
    cohort = training.written_cohort(spark, small)
    for t in schemas.TARGETS:
        assert gbt_report[t].trees == 30
        sd = hz.training_rows(cohort, t).agg(F.stddev_pop(t)).first()[0]
        assert gbt_report[t].rmse < sd
    assert gbt_report["bp"].accuracy is None


def test_saved_models_reload_with_same_predictions(spark, small, gbt_report, scratch):
    models = training.saved_models(spark, small, "gbt")
    rows = hz.training_rows(training.written_cohort(spark, small), "bmi")
    before = ml.score(models, rows).select("id", "bmi_prediction", "bp_prediction")
    models["bmi"].write().save(f"{scratch}/bmi")
    models["bp"].write().save(f"{scratch}/bp")
    again = {t: PipelineModel.load(f"{scratch}/{t}") for t in ("bmi", "bp")}
    after = ml.score(again, rows).select("id", "bmi_prediction", "bp_prediction")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    assert models["bmi"].stages[-1].getNumTrees == 30
    assert len(models["bmi"].stages[0].getInputCols()) == 6


def test_predict_requests_logistic_laws(spark, small, logistic_report):
    out = scoring.predict_requests_logistic(spark, small)
    parsed = parse_requests(tables.score_requests(spark, small))
    assert out.count() == parsed.filter("is_valid").count() == out.select("request_id").distinct().count()
    assert out.filter(~F.col("bmi_prediction").isin(0.0, 1.0, 2.0)).count() == 0
    top_bp = hz.training_rows(training.written_cohort(spark, small), "bp").agg(F.max("bp")).first()[0]
    assert out.filter((F.col("bp_prediction") < 0) | (F.col("bp_prediction") > top_bp) |
                      (F.col("bp_prediction") != F.floor("bp_prediction"))).count() == 0
    # Equal typed fields give equal predictions.
    joined = parsed.filter("is_valid").join(out, "request_id")
    per_fields = joined.groupBy(*schemas.FEATURES).agg(F.countDistinct("bp_prediction", "bmi_prediction").alias("k"))
    assert per_fields.filter("k > 1").count() == 0


def test_single_request_matches_table_scoring(spark, small, logistic_report):
    # Made-up form answers: one valid, one with a word in a number field.
    one = scoring.predict_single_request(spark, small, "45", "1", "60", "7", "7.5", "4").first()
    assert one.is_valid
    models = training.saved_models(spark, small, "logistic")
    row = spark.createDataFrame([(45, 1, 60.0, 7, 7.5, 4.0)], "age int, gender int, exercise double, quality int, duration double, stress double")
    same = ml.score(models, row).first()
    assert (one.bp_prediction, one.bmi_prediction) == (same.bp_prediction, same.bmi_prediction)
    bad = scoring.predict_single_request(spark, small, "45", "1", "sixty", "7", "7.5", "4").first()
    assert not bad.is_valid and bad.bp_prediction is None and bad.bmi_prediction is None


def test_form_is_answered_without_a_job(spark, small, logistic_report):
    # Made-up form answers: two valid ones and one with a word in a number field.
    fields = ("age", "gender", "exercise", "quality", "duration", "stress")
    answers = [("45", "1", "60", "7", "7.5", "4"), (" 61", "0", "1e1", "5", "6", "8"), ("45", "1", "sixty", "7", "7.5", "4")]
    for family in ("logistic", "gbt"):
        models = training.saved_models(spark, small, family)
        for answer in answers:
            form = dict(zip(fields, answer, strict=True))
            want = scoring.predict_single_request(spark, small, **form, family=family).first()
            spark.sparkContext.setJobGroup("form", "answers of the test")
            got = scoring.answer_form(spark, models, form)
            assert not spark.sparkContext.statusTracker().getJobIdsForGroup("form")
            spark.sparkContext.setJobGroup("other", "rest of the test")
            assert got == ({"bp": want.bp_prediction, "bmi": want.bmi_prediction} if want.is_valid else None)


def test_scoring_latency(spark, small, logistic_report):
    rows = scoring.model_scoring_latency(spark, small, forms=20).collect()
    assert [(r.algorithm, r.forms) for r in rows] == [("logistic", 20), ("gbt", 20)]
    assert all(0 < r.median_ms <= r.p99_ms <= r.longest_ms for r in rows)


def test_indexed_pressure_model(spark, small):
    r = training.fit_logistic_bp_indexed(spark, small).first()
    rows = hz.training_rows(training.written_cohort(spark, small), "bp")
    assert r.training_rows == rows.count()
    assert r.classes == rows.select("bp").distinct().count()


def test_holdout_split_is_repeatable_and_by_id(spark, small):
    rows = hz.training_rows(training.written_cohort(spark, small), "bmi")
    train, test = training.holdout_split(rows)
    assert train.count() + test.count() == rows.count()
    assert train.select("id").intersect(test.select("id")).count() == 0
    share = test.count() / rows.count()
    assert 0.1 < share < 0.3


def test_refresh_retrains_only_when_the_cohort_changes(spark, small):
    first = {r.algorithm: r for r in training.refresh_models_on_new_data(spark, small).collect()}
    again = {r.algorithm: r for r in training.refresh_models_on_new_data(spark, small).collect()}
    assert set(again) == {"logistic", "gbt"}
    assert not any(r.retrained for r in again.values())
    for family in ("logistic", "gbt"):
        assert again[family].fingerprint == first[family].fingerprint
        assert again[family].model_path == training.latest_run(spark, family, source=small)["model_path"]
        models = training.load_models(again[family].model_path)
        assert set(models) == set(schemas.TARGETS)


def test_acceptance_judges_served_runs_like_the_monitoring_jobs(spark, small):
    from cohortlens.plans import monitoring

    verdicts = {r.subject: r for r in training.acceptance_criteria_check(spark, small).collect()}
    assert {"logistic (held-out cohort rows)", "gbt (held-out cohort rows)"} <= set(verdicts)
    for run in monitoring.accuracy_by_run(spark, small).filter("evaluated > 0").collect():
        v = verdicts[f"run {run.run_id}"]
        assert v.evaluated == run.evaluated and abs(v.accuracy - run.accuracy) < 1e-12
    weighted = {r.run_id: r.weighted_f1 for r in monitoring.weighted_f1(spark, small).collect()}
    for run_id, f1 in weighted.items():
        assert abs(verdicts[f"run {run_id}"].weighted_f1 - f1) < 1e-12
    for v in verdicts.values():
        assert v.meets_criterion == (v.accuracy > v.baseline_accuracy and v.weighted_f1 >= 0.5)


def test_holdout_rows_and_errors(spark, small):
    rows = {(r.model, r.target): r for r in training.holdout_evaluation(spark, small).collect()}
    assert set(rows) == {(m, t) for m in ("logistic", "gbt") for t in ("bmi", "bp")}
    assert len({r.test_rows for r in rows.values()}) == 1
    for (m, t), r in rows.items():
        assert (r.accuracy is None) == (t == "bp") and r.mae >= 0


def test_run_record_reports_left_out_rows(spark, small, logistic_report):
    from cohortlens.plans import cohort

    run = training.latest_run(spark, "logistic", source=small)
    excluded = {r.target: r for r in cohort.training_exclusions(spark, small).collect()}
    for t in schemas.TARGETS:
        assert f"{t}: {excluded[t].bad_label} bad label, {excluded[t].null_feature} null feature" in run["notes"]


def test_missing_families_are_trained_on_one_cohort_table(spark, small, monkeypatch):
    again = f"{small}/../{small.rstrip('/').rsplit('/', 1)[-1]}"  # the same tables under a path without runs
    written, write = [], training.written_cohort

    def counted(*args):
        written.append(args)
        return write(*args)

    monkeypatch.setattr(training, "written_cohort", counted)
    models = training.saved_families(spark, again)
    assert len(written) == 1 and {family: set(found) for family, found in models.items()} == dict.fromkeys(ml.FAMILIES, set(schemas.TARGETS))
    assert training.saved_families(spark, again, ["gbt"]).keys() == {"gbt"} and len(written) == 1
