"""Weight a survey so that it matches another population by age group and gender.

Both tables are first counted by age group and gender, so the iteration works on
a few dozen numbers however many documents there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import encode_gender, recode_int

GROUP = ["age_from", "gender"]
YEARS = 10
CLOSE, ENOUGH = 1e-7, 5e-4  # relative difference of weighted shares that ends the iteration, and that passes in the end
MOST_ROUNDS = 10_000


def age_from(age: Column) -> Column:
    """Lower end of the age group, also below zero."""
    return (F.floor(age / YEARS) * YEARS).cast("int")


def grouped(documents: DataFrame, gender: Column) -> DataFrame:
    """``id``, age group and gender of distinct documents that have both."""
    rows = documents.select("id", age_from(F.col("age")).alias("age_from"), gender.alias("gender")).distinct()
    return rows.where(F.col("age_from").isNotNull() & F.col("gender").isin(*schemas.GENDER_CODES.values()))


def drop_unmatched(survey: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts by age group and gender without rows and columns that one of the tables lacks."""
    while True:
        rows = (survey.sum(axis=1) > 0) & (target.sum(axis=1) > 0)
        columns = (survey.sum(axis=0) > 0) & (target.sum(axis=0) > 0)
        keep = np.outer(rows, columns)
        if not (survey[~keep].any() or target[~keep].any()):
            return survey, target
        survey, target = np.where(keep, survey, 0), np.where(keep, target, 0)


def balance(survey: np.ndarray, target: np.ndarray) -> np.ndarray | None:
    """Weight per cell, a row factor times a column factor, that gives ``survey`` the margins of ``target``.

    Factors are corrected for one margin after the other until both fit.  None if
    no such weights exist, which empty cells of the survey can cause.
    """
    total = survey.sum()
    rows, columns = (target.sum(axis=axis) / target.sum() * total for axis in (1, 0))
    by_row, by_column = np.where(rows > 0, 1.0, 0.0), np.where(columns > 0, 1.0, 0.0)
    with np.errstate(all="ignore"):  # factors run away where no weights exist
        for _ in range(MOST_ROUNDS):
            by_row = np.where(rows > 0, rows / (survey @ by_column), 0)
            by_column = np.where(columns > 0, columns / (by_row @ survey), 0)
            apart = np.where(rows > 0, np.abs(by_row * (survey @ by_column) / rows - 1), 0).max()
            if not CLOSE < apart < np.inf:
                break
    return np.outer(by_row, by_column) if apart <= ENOUGH else None


def survey_weights(sleep: DataFrame, heart: DataFrame) -> DataFrame:
    """``weight`` of each survey document, by which the survey's age groups and genders have the exams' shares.

    Documents without an age or a known gender are left out, and so are those
    whose age group or gender the other table lacks.  Weights average 1, and are
    NULL if none can match both.
    """
    surveys = grouped(sleep, encode_gender(F.col("gender")))
    exams = grouped(heart, recode_int(F.col("sex"), schemas.HEART_SEX_TO_GENDER))
    # One row per age group and gender.
    both = surveys.select(*GROUP, F.lit(1).alias("own")).union(exams.select(*GROUP, F.lit(0)))
    counts = both.groupBy(*GROUP).agg(F.sum("own").alias("surveys"), F.count_if(F.col("own") == 0).alias("exams")).collect()
    ages, genders = sorted({r.age_from for r in counts}), sorted({r.gender for r in counts})
    tables = np.zeros((2, len(ages), len(genders)))
    for r in counts:
        tables[:, ages.index(r.age_from), genders.index(r.gender)] = r.surveys, r.exams
    survey, target = drop_unmatched(*tables)
    weights = balance(survey, target) if survey.any() else None
    cells = [
        (ages[i], genders[j], float(weights[i, j]) if weights is not None else None) for i, j in np.argwhere(survey > 0).tolist()
    ]
    known = sleep.sparkSession.createDataFrame(cells, "age_from int, gender int, weight double")
    return surveys.join(known, GROUP).select("id", *GROUP, "weight")
