"""Large training tables are fitted with equal rows taken together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.operators import models as ml
from cohortlens.operators import prediction_log as pl

COPIES = 5


@pytest.fixture(scope="module")
def answers(spark):
    # Made-up training rows: 600 answers of different people, each given five times and one of them 400 times more.
    columns = ["cast(id % 3 as double) bmi", "cast(20 + id % 60 as int) age", "cast(id % 2 as int) gender", "id % 7 * 10.0D exercise"]
    columns += ["cast(1 + id % 9 as int) quality", "5 + id % 31 / 10.0D duration", "cast(id * id % 8 as int) stress"]
    people = spark.range(600).selectExpr("id as person", *columns)
    times = F.when(F.col("person") == 0, COPIES + 400).otherwise(COPIES)
    rows = people.select("*", F.explode(F.sequence(F.lit(1), times)).alias("n"))
    return rows.select(F.concat_ws("-", "person", "n").alias("id"), "bmi", *schemas.FEATURES).cache()


def test_weights_stand_for_every_row(answers, monkeypatch):
    columns = ["bmi", *schemas.FEATURES]
    alone = ml.weighted(answers, "bmi")
    assert alone.drop(ml.WEIGHT).exceptAll(answers).isEmpty() and alone.where("weight <> 1").isEmpty()
    monkeypatch.setattr(ml, "LIGHTEST_SHARE", 200)
    rows = ml.weighted(answers, "bmi").cache()
    heaviest = -(-answers.count() // 200)
    assert rows.agg(F.max(ml.WEIGHT)).first()[0] == heaviest and rows.count() < answers.count() / 4
    every = rows.select(*columns, F.explode(F.sequence(F.lit(1), F.col(ml.WEIGHT).cast("int")))).select(columns)
    assert every.exceptAll(answers.select(columns)).isEmpty() and every.count() == answers.count()


@pytest.mark.parametrize(("family", "settings"), [("gbt", {"maxIter": 3}), ("logistic", {})])
def test_equal_rows_taken_together_give_the_same_model(answers, monkeypatch, family, settings):
    plain = ml.fit(family, "bmi", answers, **settings)
    monkeypatch.setattr(ml, "LIGHTEST_SHARE", 200)
    together = ml.fit(family, "bmi", answers, **settings)
    asked = answers.select(*schemas.FEATURES).distinct()
    both = together.transform(plain.transform(asked).withColumnsRenamed({"bmi_prediction": "want", "bmi_features": "f"}))
    assert both.where(F.abs(F.col("want") - F.col("bmi_prediction")) > 1e-6).count() <= asked.count() // 100


def test_scores_count_copies(spark):
    rows = [(1, 0.0, 0.0, 3), (1, 0.0, 1.0, 2), (1, 1.0, 1.0, 4), (1, 2.0, None, 1)]
    scored = spark.createDataFrame(rows, "run_id long, bmi_label double, predicted double, copies long")
    every = scored.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    assert sorted(map(str, pl.class_scores(scored, copies="copies").collect())) == sorted(map(str, pl.class_scores(every).collect()))
