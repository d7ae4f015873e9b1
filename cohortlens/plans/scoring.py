"""Scoring jobs: predicted systolic pressure and BMI class for prediction requests.

Models are loaded from the registry once per job (trained only when the
current cohort has none saved) and applied to every valid request as a
narrow map: no shuffle beyond the one that drops repeated request ids.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas, workspace
from cohortlens.operators import models as ml
from cohortlens.operators.requests import parse_fields, parse_requests, typed_field
from cohortlens.plans.training import saved_families, saved_models
from cohortlens.sources import tables

PREDICTION_COLUMNS = ("request_id", "bp_prediction", "bmi_prediction")


def score_valid_requests(models, parsed: DataFrame) -> DataFrame:
    """request_id, bp_prediction, bmi_prediction for the valid rows of ``parsed``."""
    valid = parsed.filter(F.col("is_valid"))
    return ml.score(models, valid).select(*PREDICTION_COLUMNS)


def predict_requests(spark: SparkSession, base: str, family: str, out_dir: str | None = None) -> DataFrame:
    """Score every valid request with the newest models saved under ``family``; writes and returns the predictions."""
    models = saved_models(spark, base, family)
    predictions = score_valid_requests(models, parse_requests(tables.score_requests(spark, base)))
    return workspace.materialize(predictions, out_dir or workspace.run_folder(spark, f"predictions/{family}"))


def predict_requests_logistic(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Score every valid request with the saved logistic models; writes and returns the predictions."""
    return predict_requests(spark, base, "logistic", out_dir)


def predict_requests_gbt(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Score every valid request with the saved boosted-tree models; writes and returns the predictions."""
    return predict_requests(spark, base, "gbt", out_dir)


def predict_single_request(
    spark: SparkSession,
    base: str,
    age: str | None,
    gender: str | None,
    exercise: str | None,
    quality: str | None,
    duration: str | None,
    stress: str | None,
    family: str = "logistic",
) -> DataFrame:
    """Answer one person's six form fields: is_valid, bp_prediction, bmi_prediction.

    An invalid form gives one row with both predictions NULL.  Pressure comes
    first, BMI class second.
    """
    form = spark.createDataFrame(
        [(0, None, None, age, gender, exercise, quality, duration, stress)], schemas.SCORE_REQUESTS
    )
    parsed = parse_fields(form)
    models = saved_models(spark, base, family)
    scored = score_valid_requests(models, parsed)
    return parsed.select("request_id", "is_valid").join(scored, "request_id", "left").select(
        "is_valid", "bp_prediction", "bmi_prediction"
    )


def answer_form(
    spark: SparkSession, models: dict[str, PipelineModel], form: Mapping[str, str | None]
) -> dict[str, float] | None:
    """The predictions of ``predict_single_request`` by target, from loaded models and without a Spark job.

    None if a field is invalid.  An Arrow table of one row is a local relation,
    which the planner types on the spot; the models then predict from one vector.
    """
    texts = spark.createDataFrame(pa.table({f: pa.array([form[f]], pa.string()) for f in schemas.REQUEST_FIELDS}))
    typed = texts.select(*(typed_field(f, F.col(f)).alias(f) for f in schemas.REQUEST_FIELDS)).first()
    if None in tuple(typed):
        return None
    answer = {}
    for target, model in models.items():
        assembler, estimator = model.stages
        answer[target] = estimator.predict(Vectors.dense([typed[name] for name in assembler.getInputCols()]))
    return answer


def model_scoring_latency(spark: SparkSession, base: str, forms: int = 200) -> DataFrame:
    """How long loaded models of each family take to answer one form, in milliseconds.

    A measurement over ``forms`` requests of the feed, answered one after the
    other as a web form would ask.  Times are NULL if the feed is empty.
    """
    asked = [row.asDict() for row in tables.score_requests(spark, base).select(*schemas.REQUEST_FIELDS).limit(forms).collect()]
    report = []
    for family, models in saved_families(spark, base).items():
        taken = []
        for form in asked[:1] + asked:  # the first answer also loads classes
            begin = time.perf_counter()
            answer_form(spark, models, form)
            taken.append(1000 * (time.perf_counter() - begin))
        times = np.percentile(taken[1:], [50, 99, 100]).tolist() if asked else [None] * 3
        report.append((family, len(asked), *times))
    return spark.createDataFrame(report, "algorithm string, forms int, median_ms double, p99_ms double, longest_ms double")
