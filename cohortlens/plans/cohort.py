"""Jobs over the two raw collections: the harmonized cohort table and its statistics.

Each job takes the folder holding the input tables and returns a DataFrame;
the caller runs the action.  Jobs that must leave files behind write them
under the session's shared folder (see ``cohortlens.workspace``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortlens import schemas, workspace
from cohortlens.operators import cohort_stats, harmonize as hz
from cohortlens.sources import tables


def cohort_table(spark: SparkSession, base: str, keep_source: bool = False) -> DataFrame:
    """The harmonized cohort table over ``base``'s sleep_survey and heart_exam (lazy)."""
    return hz.harmonize(tables.sleep_survey(spark, base), tables.heart_exam(spark, base), keep_source=keep_source)


def harmonize_cohorts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Build the nine-column cohort table, write it as Parquet, and return the written rows.

    The write is the hand-off to training and scoring jobs; a failed write
    raises.  Returns the table read back from its files.
    """
    out = out_dir or workspace.run_folder(spark, "harmonized")
    return workspace.materialize(cohort_table(spark, base), out)


def clean_sleep_records(spark: SparkSession, base: str) -> DataFrame:
    """Sleep survey documents as cohort rows."""
    return hz.clean_sleep(tables.sleep_survey(spark, base))


def clean_heart_records(spark: SparkSession, base: str) -> DataFrame:
    """Heart exam documents as cohort rows, absent traits filled from the survey means."""
    sleep = tables.sleep_survey(spark, base)
    return hz.clean_heart(tables.heart_exam(spark, base), hz.donor_means(sleep))


def sleep_donor_means(spark: SparkSession, base: str) -> DataFrame:
    """The survey means that fill the heart rows, and the survey's row count."""
    return hz.donor_means(tables.sleep_survey(spark, base))


def harmonize_with_source(spark: SparkSession, base: str) -> DataFrame:
    """The cohort table plus a ``source`` column ('sleep' or 'heart')."""
    return cohort_table(spark, base, keep_source=True)


def harmonize_with_sex_recode(
    spark: SparkSession, base: str, sex_codes: Mapping[int, int] = schemas.HEART_SEX_TO_GENDER
) -> DataFrame:
    """The cohort table with heart sex codes mapped onto survey gender codes."""
    return hz.harmonize(tables.sleep_survey(spark, base), tables.heart_exam(spark, base), sex_codes=sex_codes)


def preview_harmonized(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """A repeatable first page of the cohort table."""
    return hz.preview(cohort_table(spark, base), n)


def correlation_report(spark: SparkSession, base: str) -> DataFrame:
    """How strongly each of seven traits moves with BMI class across the combined cohort."""
    return cohort_stats.correlation_report(cohort_table(spark, base))


def pressure_correlation_report(spark: SparkSession, base: str) -> DataFrame:
    """How strongly BMI class and each sleep trait move with systolic pressure, the second model target."""
    return cohort_stats.correlation_report(cohort_table(spark, base), target="bp", traits=schemas.PRESSURE_TRAITS)


def correlation_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of BMI class with each trait within each cohort."""
    return cohort_stats.correlation_by_group(cohort_table(spark, base, keep_source=True), "source")


def pairwise_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Correlation table among the eight numeric cohort columns."""
    return cohort_stats.pairwise_correlations(cohort_table(spark, base))


def bmi_class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per cohort and BMI class code, with each code's share of its cohort."""
    return cohort_stats.class_counts(cohort_table(spark, base, keep_source=True))


def feature_profile_by_bmi_class(spark: SparkSession, base: str) -> DataFrame:
    """Count, trait means and male share per cohort and BMI class."""
    return cohort_stats.feature_profile(cohort_table(spark, base, keep_source=True))


def feature_quantiles_by_bmi_class(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 10th, 50th, 90th percentiles of each trait per BMI class."""
    return cohort_stats.feature_quantiles(cohort_table(spark, base))


def training_exclusions(spark: SparkSession, base: str) -> DataFrame:
    """Rows each model target must leave out, by reason."""
    return cohort_stats.training_exclusions(cohort_table(spark, base))


# Oracle statements for DuckDB over views named as the tables.  They restate
# the cohort rules in SQL; tests compare the Spark jobs with them.

COHORT_ROWS_SQL = """
WITH means AS (
  SELECT avg(physical_activity_level) AS a, trunc(avg(quality_of_sleep)) AS q,
         avg(sleep_duration) AS d, trunc(avg(stress_level)) AS s
  FROM sleep_survey
),
sleep_rows AS (
  SELECT age,
         CAST(CASE WHEN bmi_category = 'Obese' THEN 0
                   WHEN bmi_category IN ('Normal', 'Normal Weight') THEN 1
                   WHEN bmi_category = 'Overweight' THEN 2 ELSE -1 END AS DOUBLE) AS bmi,
         CASE WHEN regexp_full_match(trim(split_part(blood_pressure, '/', 1), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(split_part(blood_pressure, '/', 1), ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS bp,
         CASE WHEN gender = 'Male' THEN 0 WHEN gender = 'Female' THEN 1 ELSE -1 END AS gender,
         CAST(physical_activity_level AS DOUBLE) AS exercise,
         quality_of_sleep AS quality, sleep_duration AS duration, stress_level AS stress,
         id, 'sleep' AS source
  FROM sleep_survey
),
heart_rows AS (
  SELECT age,
         CASE WHEN chol <= 242 THEN 0.0 WHEN chol <= 418 THEN 1.0 ELSE 2.0 END AS bmi,
         trtbps AS bp, sex AS gender,
         CASE WHEN exng = 0 THEN 30.0 ELSE exng + means.a END AS exercise,
         CAST(means.q AS INTEGER) AS quality, means.d AS duration, CAST(means.s AS INTEGER) AS stress,
         id, 'heart' AS source
  FROM heart_exam CROSS JOIN means
)
SELECT * FROM sleep_rows UNION ALL SELECT * FROM heart_rows
"""

_COHORT_COLUMNS = "age, bmi, bp, gender, exercise, quality, duration, stress, id"

HARMONIZED_ROWS_SQL = f"SELECT {_COHORT_COLUMNS} FROM ({COHORT_ROWS_SQL}) AS c"

HARMONIZED_WITH_SOURCE_SQL = f"SELECT {_COHORT_COLUMNS}, source FROM ({COHORT_ROWS_SQL}) AS c"

SLEEP_ROWS_SQL = f"SELECT {_COHORT_COLUMNS} FROM ({COHORT_ROWS_SQL}) AS c WHERE source = 'sleep'"

HEART_ROWS_SQL = f"SELECT {_COHORT_COLUMNS} FROM ({COHORT_ROWS_SQL}) AS c WHERE source = 'heart'"

SEX_RECODED_ROWS_SQL = f"""
SELECT age, bmi, bp,
       CASE WHEN source = 'sleep' THEN gender WHEN gender IS NULL THEN NULL
            WHEN gender = 1 THEN 0 WHEN gender = 0 THEN 1 ELSE -1 END AS gender,
       exercise, quality, duration, stress, id
FROM ({COHORT_ROWS_SQL}) AS c
"""

DONOR_MEANS_SQL = """
SELECT avg(physical_activity_level) AS activity_mean,
       CAST(trunc(avg(quality_of_sleep)) AS INTEGER) AS quality_mean,
       avg(sleep_duration) AS duration_mean,
       CAST(trunc(avg(stress_level)) AS INTEGER) AS stress_mean,
       count(*) AS n_rows
FROM sleep_survey
"""


def _corr_sql(y: str, x: str) -> str:
    return (
        f"regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)"
    )


CORRELATION_REPORT_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{t}' AS feature, {_corr_sql('bmi', t)} AS corr FROM ({HARMONIZED_ROWS_SQL}) AS h"
    for i, t in enumerate(schemas.TRAITS)
) + "\n) ORDER BY position"

PRESSURE_CORRELATION_REPORT_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{t}' AS feature, {_corr_sql('bp', t)} AS corr FROM ({HARMONIZED_ROWS_SQL}) AS h"
    for i, t in enumerate(schemas.PRESSURE_TRAITS)
) + "\n) ORDER BY position"

CORRELATION_BY_SOURCE_SQL = "\nUNION ALL\n".join(
    f"SELECT source, '{t}' AS feature, {_corr_sql('bmi', t)} AS corr, regr_count(bmi, {t}) AS pairs "
    f"FROM ({COHORT_ROWS_SQL}) AS h GROUP BY source"
    for t in schemas.TRAITS
)

PAIRWISE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, {_corr_sql(y, x)} AS corr, regr_count({y}, {x}) AS pairs "
    f"FROM ({HARMONIZED_ROWS_SQL}) AS h"
    for i, x in enumerate(schemas.NUMERIC_COLUMNS)
    for y in schemas.NUMERIC_COLUMNS[i + 1 :]
)

BMI_CLASS_COUNTS_SQL = f"""
SELECT source, bmi, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM ({COHORT_ROWS_SQL}) AS h GROUP BY source, bmi
"""

FEATURE_PROFILE_SQL = f"""
SELECT source, bmi, count(*) AS n_rows,
       avg(age) AS avg_age, avg(bp) AS avg_bp, avg(exercise) AS avg_exercise,
       avg(quality) AS avg_quality, avg(duration) AS avg_duration, avg(stress) AS avg_stress,
       count(*) FILTER (WHERE gender = 0) / nullif(count(*) FILTER (WHERE gender IN (0, 1)), 0) AS male_share
FROM ({COHORT_ROWS_SQL}) AS h GROUP BY source, bmi
"""

TRAINING_EXCLUSIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS target, count(*) AS total,
       count(*) FILTER (WHERE {t} IS NULL OR {t} < 0) AS bad_label,
       count(*) FILTER (WHERE NOT ({t} IS NULL OR {t} < 0) AND
           (age IS NULL OR gender IS NULL OR exercise IS NULL OR quality IS NULL OR duration IS NULL OR stress IS NULL)) AS null_feature,
       count(*) FILTER (WHERE NOT ({t} IS NULL OR {t} < 0) AND
           NOT (age IS NULL OR gender IS NULL OR exercise IS NULL OR quality IS NULL OR duration IS NULL OR stress IS NULL)) AS kept
FROM ({HARMONIZED_ROWS_SQL}) AS h"""
    for t in schemas.TARGETS
)

PREVIEW_SQL = f"""
SELECT * FROM ({HARMONIZED_ROWS_SQL}) AS h
ORDER BY id NULLS FIRST, age NULLS FIRST, bmi NULLS FIRST, bp NULLS FIRST, gender NULLS FIRST,
         exercise NULLS FIRST, quality NULLS FIRST, duration NULLS FIRST, stress NULLS FIRST
LIMIT 20
"""
