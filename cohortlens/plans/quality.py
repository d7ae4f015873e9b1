"""Jobs that check the raw collections before they feed the cohort table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens import schemas, workspace
from cohortlens.operators import quality as q
from cohortlens.sources import tables


def column_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """NULL and blank counts for every column of the two collections and the request feed."""
    parts = [q.null_profile(tables.read_table(spark, base, t), t) for t in ("sleep_survey", "heart_exam", "score_requests")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Document ids found more than once in either collection."""
    return q.repeated_ids(tables.sleep_survey(spark, base), "sleep_survey").unionByName(
        q.repeated_ids(tables.heart_exam(spark, base), "heart_exam")
    )


def cohort_overview(spark: SparkSession, base: str) -> DataFrame:
    """Size, repeated documents and creation time span of each collection."""
    return q.overview(tables.sleep_survey(spark, base), "sleep_survey").unionByName(
        q.overview(tables.heart_exam(spark, base), "heart_exam")
    )


def _quarantine(documents: DataFrame, checks: list, out: str) -> DataFrame:
    """Write the flagged documents, all columns and their problems, to ``out``; returns the report per id."""
    return q.problem_report(workspace.materialize(q.flag_problems(documents, checks), out), checks)


def heart_document_checks(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write doubtful heart documents whole to a quarantine table; returns each id's problems."""
    out = out_dir or workspace.run_folder(spark, "quarantine/heart_exam")
    return _quarantine(tables.heart_exam(spark, base), q.heart_checks(), out)


def sleep_document_checks(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write unusable sleep documents whole to a quarantine table; returns each id's problems."""
    out = out_dir or workspace.run_folder(spark, "quarantine/sleep_survey")
    return _quarantine(tables.sleep_survey(spark, base), q.sleep_checks(), out)


def repeat_participants(spark: SparkSession, base: str) -> DataFrame:
    """Survey participants who answered more than once, and how their category answers varied."""
    return q.repeat_participants(tables.sleep_survey(spark, base))


def distinct_persons_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Exact answers with a person id and an approximate count of distinct persons."""
    return q.distinct_persons(tables.sleep_survey(spark, base))


# DuckDB restatements.

def _null_profile_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, is_text in columns:
        blanks = (
            f"count(*) FILTER (WHERE trim(\"{name}\", ' ' || chr(9) || chr(13) || chr(10)) = '')"
            if is_text
            else "0"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE \"{name}\" IS NULL) AS nulls, {blanks} AS blanks FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


def column_null_profile_sql() -> str:
    out = []
    for t in ("sleep_survey", "heart_exam", "score_requests"):
        cols = [(f.name, isinstance(f.dataType, T.StringType)) for f in schemas.TABLE_SCHEMAS[t].fields]
        out.append(_null_profile_sql(t, cols))
    return "\nUNION ALL\n".join(out)


COLUMN_NULL_PROFILE_SQL = column_null_profile_sql()

DUPLICATE_DOCUMENTS_SQL = """
SELECT 'sleep_survey' AS collection, id, count(*) AS copies, count(DISTINCT s) = 1 AS identical
FROM (SELECT id, CAST(t AS VARCHAR) AS s FROM sleep_survey AS t) GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'heart_exam' AS collection, id, count(*) AS copies, count(DISTINCT s) = 1 AS identical
FROM (SELECT id, CAST(t AS VARCHAR) AS s FROM heart_exam AS t) GROUP BY id HAVING count(*) >= 2
"""

_CREATED = (
    "CASE WHEN regexp_full_match(substr(id, 1, 8), '[0-9a-fA-F]{8}') "
    "THEN to_timestamp(CAST(('0x' || substr(id, 1, 8)) AS BIGINT)) END"
)

COHORT_OVERVIEW_SQL = f"""
SELECT 'sleep_survey' AS collection, count(*) AS n_rows, count(DISTINCT id) AS distinct_ids,
       count(*) - count(DISTINCT id) AS repeated_rows, min({_CREATED}) AS first_created, max({_CREATED}) AS last_created
FROM sleep_survey
UNION ALL
SELECT 'heart_exam', count(*), count(DISTINCT id), count(*) - count(DISTINCT id), min({_CREATED}), max({_CREATED})
FROM heart_exam
"""

HEART_DOCUMENT_CHECKS_SQL = """
SELECT id, list_filter([
         CASE WHEN chol IS NULL THEN 'chol_missing' END,
         CASE WHEN chol = 0 THEN 'chol_zero' END,
         CASE WHEN exng IS NULL THEN 'exng_missing' END,
         CASE WHEN exng IS NOT NULL AND exng NOT IN (0, 1) THEN 'exng_not_flag' END,
         CASE WHEN sex IS NULL THEN 'sex_missing' END,
         CASE WHEN age IS NULL THEN 'age_missing' END,
         CASE WHEN trtbps IS NULL THEN 'trtbps_missing' END], lambda x: x IS NOT NULL) AS problems,
       copies
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM heart_exam QUALIFY row_number() OVER (PARTITION BY id) = 1)
WHERE len(problems) > 0
"""

SLEEP_DOCUMENT_CHECKS_SQL = """
SELECT id, list_filter([
         CASE WHEN bmi_category IS NULL OR bmi_category NOT IN ('Obese', 'Normal', 'Normal Weight', 'Overweight')
              THEN 'bmi_category_unknown' END,
         CASE WHEN NOT coalesce(regexp_full_match(trim(split_part(blood_pressure, '/', 1), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
                                AND TRY_CAST(trim(split_part(blood_pressure, '/', 1), ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) IS NOT NULL, false)
              THEN 'blood_pressure_unreadable' END,
         CASE WHEN gender IS NULL OR gender NOT IN ('Male', 'Female') THEN 'gender_unknown' END,
         CASE WHEN age IS NULL THEN 'age_missing' END,
         CASE WHEN physical_activity_level IS NULL THEN 'activity_missing' END,
         CASE WHEN quality_of_sleep IS NULL THEN 'quality_missing' END,
         CASE WHEN sleep_duration IS NULL THEN 'duration_missing' END,
         CASE WHEN stress_level IS NULL THEN 'stress_missing' END], lambda x: x IS NOT NULL) AS problems,
       copies
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM sleep_survey QUALIFY row_number() OVER (PARTITION BY id) = 1)
WHERE len(problems) > 0
"""

REPEAT_PARTICIPANTS_SQL = """
WITH docs AS (SELECT DISTINCT * FROM sleep_survey WHERE person_id IS NOT NULL)
SELECT person_id, count(*) AS answers,
       coalesce(list_sort(list_distinct(list(bmi_category) FILTER (WHERE bmi_category IS NOT NULL))), []) AS categories,
       min(age) AS min_age, max(age) AS max_age
FROM docs GROUP BY person_id HAVING count(*) >= 2
"""
