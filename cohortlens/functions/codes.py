"""Recoding expressions used to bring both collections onto the cohort codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions.text import INTEGER_TEXT, strip_edges


def encode_text(text: Column, codes: Mapping[str, int], unknown: int = schemas.UNKNOWN_CODE) -> Column:
    """Exact, case-sensitive lookup of ``text`` in ``codes``; anything else, NULL included, is ``unknown``."""
    by_code: dict[int, list[str]] = {}
    for key, code in codes.items():
        by_code.setdefault(code, []).append(key)
    expr = None
    for code, keys in by_code.items():
        cond = text.isin(keys)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return F.lit(unknown) if expr is None else expr.otherwise(F.lit(unknown))


def encode_bmi_category(category: Column) -> Column:
    """Survey BMI category -> class code (0 Obese, 1 Normal / Normal Weight, 2 Overweight, else -1)."""
    return encode_text(category, schemas.BMI_CATEGORY_CODES).cast("double")


def encode_gender(gender: Column) -> Column:
    """Survey gender -> code (0 Male, 1 Female, else -1)."""
    return encode_text(gender, schemas.GENDER_CODES).cast("int")


def band_cholesterol(chol: Column, limits: Sequence[float] = schemas.CHOLESTEROL_BAND_LIMITS) -> Column:
    """Right-closed bands of ``chol``: <= limits[0] -> 0, <= limits[1] -> 1, anything else -> 2.

    NULL fails every comparison and so lands in the last band.
    """
    expr = None
    for band, limit in enumerate(limits):
        cond = chol <= F.lit(limit)
        expr = F.when(cond, F.lit(float(band))) if expr is None else expr.when(cond, F.lit(float(band)))
    return expr.otherwise(F.lit(float(len(limits))))


def extract_systolic(reading: Column) -> Column:
    """Systolic part of a 'systolic/diastolic' reading as an int.

    Takes the text before the first '/', or all of it without one, strips
    surrounding white space, and accepts only an optional sign and ASCII
    digits; anything else (units, decimals, 'n/a', empty) gives NULL.
    """
    head = strip_edges(F.substring_index(reading, "/", 1))
    return F.when(head.rlike(INTEGER_TEXT), head.try_cast("int"))


def activity_proxy(angina_flag: Column, mean_activity: Column) -> Column:
    """Activity level for a heart record: 30.0 when the flag is 0, else flag + mean activity.

    A NULL flag or a NULL mean gives NULL (except that flag 0 needs no mean).
    """
    return (
        F.when(angina_flag == 0, F.lit(schemas.NO_ANGINA_ACTIVITY))
        .otherwise(angina_flag.cast("int") + mean_activity)
        .cast("double")
    )


def recode_int(value: Column, codes: Mapping[int, int], unknown: int = schemas.UNKNOWN_CODE) -> Column:
    """Map integer codes through ``codes``; a value not in the map is ``unknown``; NULL stays NULL."""
    expr = None
    for key, code in codes.items():
        cond = value == F.lit(key)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    fallback = F.when(value.isNotNull(), F.lit(unknown))
    return (fallback if expr is None else expr.otherwise(fallback)).cast("int")


def snap_prediction(
    prediction: Column,
    classes: Sequence[float] = schemas.BMI_CLASSES,
    tolerance: float = schemas.SNAP_TOLERANCE,
) -> Column:
    """Replace a prediction strictly within ``tolerance`` of a class code by that code.

    Computed in double arithmetic, so 0.9 and 1.95 snap while 1.1 and 1.9 do
    not; values far from every class pass through; NULL stays NULL.
    """
    expr = None
    for k in classes:
        cond = F.abs(prediction - F.lit(float(k))) < F.lit(tolerance)
        expr = F.when(cond, F.lit(float(k))) if expr is None else expr.when(cond, F.lit(float(k)))
    return expr.otherwise(prediction)


def class_or_null(snapped: Column, classes: Sequence[float] = schemas.BMI_CLASSES) -> Column:
    """The snapped prediction when it is exactly a class code, else NULL (no class)."""
    return F.when(snapped.isin([float(k) for k in classes]), snapped)
