"""Jobs that monitor served predictions: accuracy, confusion, F1, error and drift per model run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import prediction_log as pl
from cohortlens.operators.requests import parse_requests
from cohortlens.plans.requests import PARSED_REQUESTS_SQL
from cohortlens.sources import tables


def snap_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Logged BMI predictions with near-class values snapped onto the class code."""
    return pl.snapped_predictions(tables.prediction_log(spark, base))


def filter_correct(spark: SparkSession, base: str) -> DataFrame:
    """Logged BMI predictions that proved right at follow-up."""
    return pl.correct_predictions(tables.prediction_log(spark, base))


def prediction_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Logged entries, those with a usable follow-up label, and the correct ones."""
    return pl.row_counts(tables.prediction_log(spark, base))


def prediction_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Share of evaluated BMI predictions that matched the follow-up class."""
    return pl.accuracy(tables.prediction_log(spark, base))


def accuracy_by_run(spark: SparkSession, base: str) -> DataFrame:
    return pl.accuracy_by_run(tables.prediction_log(spark, base))


def accuracy_by_month(spark: SparkSession, base: str) -> DataFrame:
    return pl.accuracy_by_month(tables.prediction_log(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return pl.confusion_matrix(tables.prediction_log(spark, base))


def f1_by_class(spark: SparkSession, base: str) -> DataFrame:
    return pl.f1_by_class(tables.prediction_log(spark, base))


def weighted_f1(spark: SparkSession, base: str) -> DataFrame:
    return pl.weighted_f1(pl.f1_by_class(tables.prediction_log(spark, base)))


def bp_error_by_run(spark: SparkSession, base: str) -> DataFrame:
    return pl.bp_error_by_run(tables.prediction_log(spark, base))


def majority_class_baseline(spark: SparkSession, base: str) -> DataFrame:
    return pl.majority_class_baseline(tables.prediction_log(spark, base))


def predicted_class_mix_by_month(spark: SparkSession, base: str) -> DataFrame:
    return pl.predicted_class_mix_by_month(tables.prediction_log(spark, base))


def latest_prediction_per_request(spark: SparkSession, base: str) -> DataFrame:
    return pl.latest_prediction_per_request(tables.prediction_log(spark, base))


def orphan_predictions(spark: SparkSession, base: str) -> DataFrame:
    return pl.orphan_predictions(tables.prediction_log(spark, base), tables.score_requests(spark, base))


def run_comparison(spark: SparkSession, base: str) -> DataFrame:
    return pl.run_comparison(tables.model_runs(spark, base), tables.prediction_log(spark, base))


def group_error_audit(spark: SparkSession, base: str) -> DataFrame:
    """How each model run serves age groups and genders, against its overall accuracy."""
    parsed = parse_requests(tables.score_requests(spark, base))
    return pl.error_by_group(tables.prediction_log(spark, base), parsed)


# DuckDB restatements over views named as the tables.

_SNAP = """CASE WHEN abs(bmi_prediction - 0.0) < 0.1 THEN 0.0
                WHEN abs(bmi_prediction - 1.0) < 0.1 THEN 1.0
                WHEN abs(bmi_prediction - 2.0) < 0.1 THEN 2.0
                ELSE bmi_prediction END"""

ENTRIES_SQL = f"""
SELECT *, snapped AS bmi_snapped,
       CASE WHEN snapped IN (0.0, 1.0, 2.0) THEN snapped END AS predicted,
       (bmi_label IS NOT NULL AND bmi_label >= 0) AS evaluated,
       (bmi_label IS NOT NULL AND bmi_label >= 0 AND coalesce(snapped = bmi_label, false)) AS correct,
       strftime(scored_at AT TIME ZONE 'UTC', '%Y-%m') AS month
FROM (SELECT DISTINCT * FROM prediction_log) AS d, LATERAL (SELECT {_SNAP} AS snapped) AS s
"""

SNAP_PREDICTIONS_SQL = f"SELECT log_id, bmi_prediction, bmi_snapped FROM ({ENTRIES_SQL}) AS e"

FILTER_CORRECT_SQL = f"SELECT log_id, run_id, bmi_snapped, bmi_label FROM ({ENTRIES_SQL}) AS e WHERE correct"

ROW_COUNTS_SQL = f"""
SELECT count(*) AS entries, count(*) FILTER (WHERE evaluated) AS evaluated,
       count(*) FILTER (WHERE correct) AS correct
FROM ({ENTRIES_SQL}) AS e
"""

ACCURACY_SQL = f"""
SELECT count(*) FILTER (WHERE correct) / nullif(count(*) FILTER (WHERE evaluated), 0) AS accuracy
FROM ({ENTRIES_SQL}) AS e
"""

ACCURACY_BY_RUN_SQL = f"""
SELECT run_id, count(*) AS entries, count(*) FILTER (WHERE evaluated) AS evaluated,
       count(*) FILTER (WHERE correct) AS correct,
       count(*) FILTER (WHERE correct) / nullif(count(*) FILTER (WHERE evaluated), 0) AS accuracy
FROM ({ENTRIES_SQL}) AS e GROUP BY run_id
"""

ACCURACY_BY_MONTH_SQL = f"""
SELECT run_id, month, count(*) AS evaluated, count(*) FILTER (WHERE correct) AS correct,
       count(*) FILTER (WHERE correct) / count(*) AS accuracy
FROM ({ENTRIES_SQL}) AS e WHERE evaluated GROUP BY run_id, month
"""

CONFUSION_MATRIX_SQL = f"""
SELECT run_id, bmi_label, predicted, count(*) AS n_rows
FROM ({ENTRIES_SQL}) AS e WHERE evaluated GROUP BY run_id, bmi_label, predicted
"""

F1_BY_CLASS_SQL = f"""
WITH counts AS (
  SELECT run_id, k AS bmi_class,
         count(*) FILTER (WHERE bmi_label = k) AS support,
         count(*) FILTER (WHERE predicted = k) AS predicted_rows,
         count(*) FILTER (WHERE bmi_label = k AND predicted = k) AS true_positives
  FROM ({ENTRIES_SQL}) AS e, (VALUES (0.0), (1.0), (2.0)) AS c(k)
  WHERE evaluated GROUP BY run_id, k
), pr AS (
  SELECT *, true_positives / nullif(predicted_rows, 0) AS precision,
         true_positives / nullif(support, 0) AS recall FROM counts
)
SELECT *, CASE WHEN precision IS NULL OR recall IS NULL THEN NULL
               WHEN precision + recall = 0 THEN 0.0
               ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""

WEIGHTED_F1_SQL = f"""
SELECT run_id, sum(support) AS evaluated,
       sum(support * coalesce(f1, 0)) / nullif(sum(support), 0) AS weighted_f1,
       avg(coalesce(f1, 0)) AS macro_f1
FROM ({F1_BY_CLASS_SQL}) AS f GROUP BY run_id
"""

BP_ERROR_BY_RUN_SQL = """
SELECT run_id, count(*) AS n, avg(abs(bp_prediction - bp_label)) AS mae,
       sqrt(avg((bp_prediction - bp_label) * (bp_prediction - bp_label))) AS rmse,
       avg(bp_prediction - bp_label) AS bias
FROM (SELECT DISTINCT * FROM prediction_log) AS d
WHERE bp_prediction IS NOT NULL AND bp_label IS NOT NULL GROUP BY run_id
"""

MAJORITY_CLASS_BASELINE_SQL = f"""
WITH per_label AS (
  SELECT run_id, bmi_label, count(*) AS n FROM ({ENTRIES_SQL}) AS e WHERE evaluated GROUP BY run_id, bmi_label
), runs AS (
  SELECT run_id, count(*) AS evaluated, count(*) FILTER (WHERE correct) AS correct
  FROM ({ENTRIES_SQL}) AS e WHERE evaluated GROUP BY run_id
), top AS (
  SELECT run_id, bmi_label AS majority_class, n,
         row_number() OVER (PARTITION BY run_id ORDER BY n DESC, bmi_label ASC) AS r
  FROM per_label
)
SELECT runs.run_id, majority_class, n / evaluated AS baseline_accuracy, correct / evaluated AS accuracy,
       correct / evaluated > n / evaluated AS beats
FROM runs JOIN top ON runs.run_id = top.run_id AND r = 1
"""

PREDICTED_CLASS_MIX_SQL = f"""
SELECT run_id, month, predicted, count(*) AS entries,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, month) AS share
FROM ({ENTRIES_SQL}) AS e GROUP BY run_id, month, predicted
"""

LATEST_PREDICTION_SQL = """
SELECT request_id, log_id, run_id, scored_at, bp_prediction, bmi_prediction
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY scored_at DESC, log_id DESC) AS r
      FROM prediction_log) AS ranked
WHERE r = 1
"""

ORPHAN_PREDICTIONS_SQL = """
SELECT DISTINCT log_id, request_id, run_id, scored_at FROM prediction_log AS p
WHERE NOT EXISTS (SELECT 1 FROM score_requests AS r WHERE r.request_id = p.request_id)
"""

RUN_COMPARISON_SQL = f"""
WITH per_run AS (
  SELECT e.run_id, count(*) AS entries,
         count(*) FILTER (WHERE correct) / nullif(count(*) FILTER (WHERE evaluated), 0) AS bmi_accuracy,
         avg(abs(bp_prediction - bp_label)) FILTER (WHERE bp_prediction IS NOT NULL AND bp_label IS NOT NULL) AS bp_mae,
         count(*) FILTER (WHERE e.scored_at < m.trained_at) AS early_entries
  FROM ({ENTRIES_SQL}) AS e JOIN model_runs AS m ON e.run_id = m.run_id GROUP BY e.run_id
)
SELECT m.run_id, m.algorithm, m.trained_at, m.params.max_iter AS max_iter, m.params.max_depth AS max_depth,
       coalesce(p.entries, 0) AS entries, p.bmi_accuracy, p.bp_mae, coalesce(p.early_entries, 0) AS early_entries
FROM model_runs AS m LEFT JOIN per_run AS p ON m.run_id = p.run_id
"""

GROUP_ERROR_SQL = f"""
WITH e AS (
    SELECT e.*, CAST(floor(age / 10) * 10 AS BIGINT) AS age_from, gender
    FROM ({ENTRIES_SQL}) AS e LEFT JOIN ({PARSED_REQUESTS_SQL}) AS p USING (request_id)
),
g AS (
    SELECT run_id, age_from, gender, count(*) AS entries, count(*) FILTER (WHERE evaluated) AS evaluated,
           count(*) FILTER (WHERE correct) AS correct, avg(abs(bp_prediction - bp_label)) AS bp_mae
    FROM e GROUP BY ALL
)
SELECT g.run_id, age_from, gender, g.entries, g.evaluated, g.correct, g.correct / nullif(g.evaluated, 0) AS accuracy,
       g.correct / nullif(g.evaluated, 0) - r.accuracy AS accuracy_gap, bp_mae
FROM g JOIN ({ACCURACY_BY_RUN_SQL}) AS r ON g.run_id IS NOT DISTINCT FROM r.run_id
"""
