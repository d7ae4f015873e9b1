"""Jobs that study survey participants: over time, against the exams, and trait by trait."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.operators import matching, participants, regression, weighting
from cohortlens.operators.harmonize import clean_sleep
from cohortlens.plans.cohort import SLEEP_ROWS_SQL
from cohortlens.sources import tables


def match_exams_to_survey(spark: SparkSession, base: str) -> DataFrame:
    """The mean sleep traits of the survey participants most like each heart exam, instead of one mean for all."""
    return matching.match_exams(tables.heart_exam(spark, base), tables.sleep_survey(spark, base))


def participant_changes(spark: SparkSession, base: str) -> DataFrame:
    """What changed between consecutive answers of each survey participant."""
    return participants.changes(tables.sleep_survey(spark, base))


def sleep_pressure_regression(spark: SparkSession, base: str) -> DataFrame:
    """How systolic pressure moves with each trait among survey participants who are otherwise alike."""
    rows = clean_sleep(tables.sleep_survey(spark, base)).distinct()
    rows = rows.where(F.col("gender").isin(*schemas.GENDER_CODES.values())).dropna(subset=["bp", *schemas.FEATURES])
    return regression.least_squares(rows, "bp", schemas.FEATURES)


def survey_weights(spark: SparkSession, base: str) -> DataFrame:
    """Weights that give the survey the exams' shares of age groups and genders."""
    return weighting.survey_weights(tables.sleep_survey(spark, base), tables.heart_exam(spark, base))


# DuckDB restatements.

MATCHED_EXAMS_SQL = f"""
WITH donors AS (
    SELECT gender, age, bp, count(*) AS n, sum(exercise) AS exercise, sum(quality) AS quality,
           sum(duration) AS duration, sum(stress) AS stress
    FROM (SELECT DISTINCT * FROM ({SLEEP_ROWS_SQL}) AS s) AS d
    WHERE gender IN (0, 1) AND age IS NOT NULL AND bp IS NOT NULL AND exercise IS NOT NULL
      AND quality IS NOT NULL AND duration IS NOT NULL AND stress IS NOT NULL
    GROUP BY ALL
),
exams AS (SELECT DISTINCT id, CASE sex WHEN 1 THEN 0 WHEN 0 THEN 1 END AS gender, age, trtbps FROM heart_exam),
met AS (
    SELECT e.id, abs(e.age::BIGINT - d.age) + abs(e.trtbps::BIGINT - d.bp) AS distance, d.*
    FROM exams e JOIN donors d ON e.gender = d.gender WHERE e.age IS NOT NULL AND e.trtbps IS NOT NULL
),
nearest AS (SELECT id, min(distance) AS distance FROM met GROUP BY id)
SELECT e.id, n.distance, coalesce(sum(m.n), 0)::BIGINT AS donors, sum(m.exercise) / sum(m.n) AS exercise,
       sum(m.quality) / sum(m.n) AS quality, sum(m.duration) / sum(m.n) AS duration, sum(m.stress) / sum(m.n) AS stress
FROM exams e LEFT JOIN nearest n ON e.id = n.id LEFT JOIN met m ON m.id = n.id AND m.distance = n.distance
GROUP BY e.id, n.distance
"""

PARTICIPANT_CHANGES_SQL = f"""
WITH answers AS (
    SELECT DISTINCT s.person_id, s.id, ('0x' || substr(s.id, 1, 8))::BIGINT AS created, s.sleep_duration, s.quality_of_sleep,
           s.stress_level, s.physical_activity_level, s.heart_rate, c.bp, c.bmi
    FROM sleep_survey s JOIN (SELECT DISTINCT * FROM ({SLEEP_ROWS_SQL}) AS r) AS c ON s.id = c.id
    WHERE s.person_id IS NOT NULL AND regexp_full_match(substr(s.id, 1, 8), '[0-9a-fA-F]{{8}}')
)
SELECT person_id, id, lag(id) OVER w AS previous_id, (created - lag(created) OVER w) / 86400 AS days,
       sleep_duration - lag(sleep_duration) OVER w AS duration_change,
       quality_of_sleep - lag(quality_of_sleep) OVER w AS quality_change,
       stress_level - lag(stress_level) OVER w AS stress_change,
       physical_activity_level - lag(physical_activity_level) OVER w AS activity_change,
       heart_rate - lag(heart_rate) OVER w AS heart_rate_change, bp - lag(bp) OVER w AS bp_change,
       lag(bmi) OVER w AS bmi_from, bmi AS bmi_to
FROM answers WINDOW w AS (PARTITION BY person_id ORDER BY created, id)
QUALIFY previous_id IS NOT NULL
"""
