"""Logistic models are fitted on distinct features and agree with MLlib's own fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.operators import logistic
from cohortlens.operators import models as ml


@pytest.fixture(scope="module")
def answers(spark):
    # Made-up training rows: 300 different answers, each given by six people of whom some have another BMI class.
    columns = ["cast(20 + id % 60 as int) age", "cast(id % 2 as int) gender", "id % 7 * 10.0D exercise"]
    columns += ["cast(1 + id % 9 as int) quality", "5 + id % 31 / 10.0D duration", "cast(id * id % 8 as int) stress"]
    people = spark.range(300).selectExpr("id as person", *columns).select("*", F.explode(F.sequence(F.lit(1), F.lit(6))).alias("n"))
    bmi = F.when(F.col("n") < 3, F.col("person") % 3).when(F.col("age") > 50, 2).otherwise(F.col("n") % 2).cast("double")
    return people.select(F.concat_ws("-", "person", "n").alias("id"), bmi.alias("bmi"), *schemas.FEATURES).cache()


@pytest.mark.parametrize("settings", [{}, {"regParam": 0.1}])
def test_same_model_as_a_fit_on_every_row(answers, settings):
    want = Pipeline(stages=ml.logistic_pipeline("bmi", **settings).getStages()).fit(answers).stages[-1]
    got = ml.fit("logistic", "bmi", answers, **settings).stages[-1]
    assert got.numClasses == want.numClasses == 3
    assert abs(got.coefficientMatrix.toArray() - want.coefficientMatrix.toArray()).max() < 0.01
    asked = [row.x for row in ml._assembler("bmi", schemas.FEATURES).setOutputCol("x").transform(answers).select("x").distinct().collect()]
    assert sum(got.predict(x) != want.predict(x) for x in asked) <= len(asked) // 100


def test_passes_go_over_distinct_features(spark, answers, monkeypatch):
    rows = spark.sparkContext.accumulator(0)
    calls = spark.sparkContext.accumulator(0)
    one_pass = logistic._pass

    def counted(weights, block):
        rows.add(len(block))
        return one_pass(weights, block)

    def first_pass_only(loss, start, iterations, tolerance):
        loss(start)
        calls.add(1)
        return start

    monkeypatch.setattr(logistic, "_pass", counted)
    monkeypatch.setattr(logistic, "minimize", first_pass_only)
    ml.fit("logistic", "bmi", answers)
    assert calls.value == 1 and rows.value == answers.select(*schemas.FEATURES).distinct().count()


def test_grid_of_feature_halves_gives_the_same_pass():
    draw = np.random.default_rng(5)
    values = np.stack(np.meshgrid(*[np.linspace(-1, 1, n) for n in (9, 2, 5, 4, 6, 3)], indexing="ij"), -1).reshape(-1, 6)
    rows = values[draw.random(len(values)) < 0.5]
    block = np.column_stack([rows, np.ones(len(rows)), draw.integers(1, 9, len(rows))])
    grid = logistic._grid(block, 40)
    assert isinstance(grid, tuple) and grid[2].sum() == block[:, -1].sum()
    for steepness in (1, 1000):  # at the second, sums of products would vanish
        weights = steepness * draw.normal(size=(40, 7))
        assert np.allclose(logistic._grid_pass(weights, grid), logistic._pass(weights, block), rtol=1e-9, atol=1e-9)
    scattered = np.column_stack([draw.normal(size=(500, 6)), np.ones((500, 2))])
    assert logistic._grid(scattered, 40) is scattered


def test_fit_on_a_grid_of_answers_looks_at_no_single_rows(spark, monkeypatch):
    # Made-up training rows: every combination of a few answers, with a pressure that follows from most of them.
    columns = ["cast(20 + id % 10 as int) age", "cast(id div 10 % 2 as int) gender", "id div 20 % 5 * 10.0D exercise"]
    columns += ["cast(id div 100 % 4 as int) quality", "5 + id div 400 % 6 / 2.0D duration", "cast(id div 2400 % 3 as int) stress"]
    rows = spark.range(7200).selectExpr("cast((id % 10 + id div 400 + id * id % 7) as double) bp", *columns).cache()
    with monkeypatch.context() as patch:
        patch.setattr(logistic, "_grid", lambda block, classes: block)
        want = ml.fit("logistic", "bp", rows, maxIter=10).stages[-1]

    def never(weights, block):
        raise AssertionError("a pass went over single rows")

    monkeypatch.setattr(logistic, "_pass", never)
    got = ml.fit("logistic", "bp", rows, maxIter=10).stages[-1]
    assert abs(got.coefficientMatrix.toArray() - want.coefficientMatrix.toArray()).max() < 1e-6
