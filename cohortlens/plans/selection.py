"""Jobs that compare models on rows they have not seen, and save the better ones for scoring."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas, workspace
from cohortlens.functions import snap_prediction
from cohortlens.operators import harmonize as hz
from cohortlens.operators import models as ml
from cohortlens.operators import prediction_log as pl
from cohortlens.plans.training import followup_training_rows, save_and_register, written_cohort
from cohortlens.sources import tables

# Names under which the chosen models are registered.
SELECTED = "selected"
WITH_FOLLOWUPS = "gbt_with_followups"

PARTS = 3
HELD_OUT_PERCENT = 20


def candidate_settings(runs: DataFrame) -> list:
    """Distinct algorithm and params of the registered runs, each with its smallest run_id."""
    # One row per distinct setting of a registry of runs.
    return runs.groupBy("algorithm", "params").agg(F.min("run_id").alias("run_id")).orderBy("run_id").collect()


def select_model_settings(spark: SparkSession, base: str, cohort: str | None = None) -> DataFrame:
    """Judge every registered setting by cross-validation, then fit and save the best one.

    Rows are dealt into parts by a hash of their id, so copies of a document are
    never in training and test rows at once.  Each setting predicts every BMI
    training row with a model that has not seen its part.  The chosen setting is
    fitted on all rows and registered as ``SELECTED``.
    """
    table = written_cohort(spark, base, cohort)
    rows = ml.label_ready(hz.training_rows(table, "bmi"), "bmi").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    rows = workspace.materialize(ml.weighted(rows, "bmi", "part"), workspace.run_folder(spark, "training_parts"))
    copies = F.col(ml.WEIGHT).cast("long").alias("copies")
    candidates = candidate_settings(tables.model_runs(spark, base))
    cases = [(run, part) for run in candidates for part in range(PARTS)]

    def fit(run, training: DataFrame):
        return ml.fit(run.algorithm, "bmi", training.drop("part"), **ml.overrides(run.algorithm, run.params.asDict()))

    fitted = ml.side_by_side([partial(fit, run, rows.where(F.col("part") != part)) for run, part in cases])
    predicted = [
        model.transform(rows.where(F.col("part") == part)).select(
            F.lit(run.run_id).alias("run_id"), F.col("bmi").alias("bmi_label"), "bmi_prediction", copies
        )
        for (run, part), model in zip(cases, fitted, strict=True)
    ]
    scored = predicted[0]
    for more in predicted[1:]:
        scored = scored.union(more)
    scored = pl.with_outcome(scored).checkpoint()
    tested, right = F.sum("copies"), F.sum(F.when(F.col("correct"), F.col("copies")).otherwise(0))
    accuracy = scored.groupBy("run_id").agg(tested.alias("tested"), (right / tested).alias("accuracy"))
    report = accuracy.join(pl.weighted_f1(pl.class_scores(scored, copies="copies")).select("run_id", "weighted_f1"), "run_id")
    # One row per setting.
    found = {r.run_id: r for r in report.collect()}
    judged = [(run, found.get(run.run_id)) for run in candidates]
    order = [(-r.accuracy, -r.weighted_f1, run.run_id, run) for run, r in judged if r]
    best = min(order, key=lambda x: x[:3])[3] if order else None
    if best:
        settings = ml.overrides(best.algorithm, best.params.asDict())
        note = f"settings of run {best.run_id} ({best.algorithm}), chosen by {PARTS}-fold cross-validation"
        save_and_register(spark, SELECTED, {"bmi": fit(best, rows)}, table, base, note, settings)
    result = [
        (run.run_id, run.algorithm, r.tested if r else 0, r and r.accuracy, r and r.weighted_f1, run is best) for run, r in judged
    ]
    return spark.createDataFrame(
        result, "run_id long, algorithm string, tested long, accuracy double, weighted_f1 double, chosen boolean"
    )


def retrain_with_followups(spark: SparkSession, base: str, cohort: str | None = None) -> DataFrame:
    """Compare boosted trees fitted with and without follow-up results, and save the better model of each target.

    About a fifth of the followed-up requests, chosen by a hash of their id, are
    held out to judge both.  The kept models are registered as ``WITH_FOLLOWUPS``.
    """
    table = written_cohort(spark, base, cohort)
    followed = workspace.materialize(followup_training_rows(spark, base), workspace.run_folder(spark, "followup_rows"))
    held_out = F.pmod(F.xxhash64("request_id"), F.lit(100)) < HELD_OUT_PERCENT

    cases = []
    for target in schemas.TARGETS:
        columns = ["id", target, *schemas.FEATURES]
        known = ml.label_ready(followed.where(F.col(target).isNotNull()), target)
        new = known.where(~held_out).withColumn("id", F.col("request_id").cast("string")).select(columns)
        own = ml.label_ready(hz.training_rows(table, target), target).select(columns)
        cases += [("cohort", target, own, known.where(held_out)), ("cohort_and_followups", target, own.union(new), known.where(held_out))]
    fitted = ml.side_by_side([partial(ml.fit, "gbt", target, rows) for _, target, rows, _ in cases])

    judged = []
    for (name, target, rows, test), model in zip(cases, fitted, strict=True):
        prediction = F.col(ml.prediction_column(target))
        right = (snap_prediction(prediction) == F.col(target)).cast("double") if target == "bmi" else F.lit(None).cast("double")
        error = F.sqrt(F.avg((prediction - F.col(target)) ** 2))
        measured = model.transform(test).agg(F.count(F.lit(1)).alias("n"), error.alias("rmse"), F.avg(right).alias("accuracy")).first()
        judged.append((name, target, rows.count(), measured.n, measured.rmse, measured.accuracy, model))
    best = {}
    for row in judged:  # the cohort's own model comes first and wins ties
        if row[1] not in best or (row[4] is not None and row[4] < best[row[1]][4]):
            best[row[1]] = row
    note = "; ".join(f"{target}: {row[0]}" for target, row in best.items())
    save_and_register(spark, WITH_FOLLOWUPS, {target: row[-1] for target, row in best.items()}, table, base, note)
    result = [(*row[:-1], row is best[row[1]]) for row in judged]
    return spark.createDataFrame(
        result, "model string, target string, training_rows long, test_rows long, rmse double, accuracy double, kept boolean"
    )
