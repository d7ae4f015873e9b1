"""Bring the sleep survey and the heart exam onto one typed cohort table.

Sleep rows recode their category texts and split the pressure reading.  Heart
rows band cholesterol into a BMI code, turn the angina flag into an activity
level, and borrow the three sleep traits they lack from the survey's means.

The means are one global aggregate of the survey: a single row, cross-joined
to the heart rows as a broadcast, so the heart side never shuffles and the
survey is scanned only for the four columns the means need.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import (
    activity_proxy,
    band_cholesterol,
    encode_bmi_category,
    encode_gender,
    extract_systolic,
    recode_int,
)

SOURCE_COLUMN = "source"


def _cohort_select(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cast to the cohort types and put the columns in table order."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.COHORT.fields]
    return df.select(*cols, *extra)


def clean_sleep(sleep: DataFrame) -> DataFrame:
    """Sleep survey rows -> cohort rows, one per input row, repeats kept."""
    return _cohort_select(
        sleep.select(
            F.col("age"),
            encode_bmi_category(F.col("bmi_category")).alias("bmi"),
            extract_systolic(F.col("blood_pressure")).alias("bp"),
            encode_gender(F.col("gender")).alias("gender"),
            F.col("physical_activity_level").cast("double").alias("exercise"),
            F.col("quality_of_sleep").alias("quality"),
            F.col("sleep_duration").alias("duration"),
            F.col("stress_level").alias("stress"),
            F.col("id"),
        )
    )


def donor_means(sleep: DataFrame) -> DataFrame:
    """One row of survey means that fill the heart rows' absent traits.

    activity_mean and duration_mean are plain means; quality_mean and
    stress_mean are truncated toward zero.  NULLs are skipped, repeated rows
    count each time, and a column with no values gives NULL.
    """
    return sleep.agg(
        F.avg("physical_activity_level").alias("activity_mean"),
        F.avg("quality_of_sleep").cast("int").alias("quality_mean"),
        F.avg("sleep_duration").alias("duration_mean"),
        F.avg("stress_level").cast("int").alias("stress_mean"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def clean_heart(
    heart: DataFrame,
    means: DataFrame,
    sex_codes: Mapping[int, int] | None = None,
) -> DataFrame:
    """Heart exam rows -> cohort rows, filling absent traits from ``means`` (see ``donor_means``).

    ``sex_codes`` optionally maps heart sex values onto survey gender codes; by
    default sex is copied unchanged.
    """
    gender = F.col("sex") if sex_codes is None else recode_int(F.col("sex"), sex_codes)
    # ``means`` is a global aggregate: exactly one row, so broadcasting it is bounded.
    joined = heart.crossJoin(F.broadcast(means))
    return _cohort_select(
        joined.select(
            F.col("age"),
            band_cholesterol(F.col("chol")).alias("bmi"),
            F.col("trtbps").alias("bp"),
            gender.alias("gender"),
            activity_proxy(F.col("exng"), F.col("activity_mean")).alias("exercise"),
            F.col("quality_mean").alias("quality"),
            F.col("duration_mean").alias("duration"),
            F.col("stress_mean").alias("stress"),
            F.col("id"),
        )
    )


def harmonize(
    sleep: DataFrame,
    heart: DataFrame,
    keep_source: bool = False,
    sex_codes: Mapping[int, int] | None = None,
) -> DataFrame:
    """The combined cohort table: sleep rows followed by heart rows, repeats kept.

    With ``keep_source`` a ``source`` column says 'sleep' or 'heart'.
    """
    sleep_rows = clean_sleep(sleep).withColumn(SOURCE_COLUMN, F.lit(schemas.SOURCE_SLEEP))
    heart_rows = clean_heart(heart, donor_means(sleep), sex_codes).withColumn(
        SOURCE_COLUMN, F.lit(schemas.SOURCE_HEART)
    )
    combined = sleep_rows.unionByName(heart_rows)
    return combined if keep_source else combined.drop(SOURCE_COLUMN)


def training_rows(cohort: DataFrame, target: str, features: tuple[str, ...] = schemas.FEATURES) -> DataFrame:
    """Cohort rows a model of ``target`` can learn from: label non-NULL and >= 0, no NULL feature."""
    cond = F.col(target).isNotNull() & (F.col(target) >= 0)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cohort.filter(cond)


def preview(cohort: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows ordered by id (byte order), then the other columns, NULLs first.

    A top-k: each partition keeps its own first ``n`` rows, so no full sort.
    """
    order = [F.col("id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in schemas.COHORT_COLUMNS if c != "id"
    ]
    return cohort.orderBy(*order).limit(n)


def first_value(df: DataFrame, column: str, order: list[str]) -> DataFrame:
    """One row holding ``column`` of the first row by ``order`` (a repeatable 'first row')."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).select(column).limit(1)
