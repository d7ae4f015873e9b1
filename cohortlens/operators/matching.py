"""Give heart exams the sleep traits of the survey participants most like them.

Likeness is the difference in age plus the difference in systolic pressure, among
people of one gender.  Both collections are first reduced to cells of a grid over
gender, age and pressure, so their sizes no longer matter.  The nearest donors of
a cell are found without pairing it with all others: squares of growing size show
how far away the closest occupied neighbourhood is, and only that one is searched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import recode_int
from cohortlens.operators.harmonize import clean_sleep

MATCHED_TRAITS = ("exercise", "quality", "duration", "stress")
CELL = ["gender", "age", "bp"]
# Side lengths of the squares, from a single cell to more than the range of an int.
SIDES = tuple(4**i for i in range(18))


def donor_cells(sleep: DataFrame) -> DataFrame:
    """``donors`` and sums of the matched traits per gender, age and pressure.

    Donors are distinct survey documents with a known gender and no NULL trait.
    """
    rows = clean_sleep(sleep).distinct().dropna().where(F.col("gender").isin(*schemas.GENDER_CODES.values()))
    sums = [F.sum(F.col(trait).cast("double")).alias(trait) for trait in MATCHED_TRAITS]
    return rows.groupBy(*CELL).agg(F.count(F.lit(1)).alias("donors"), *sums)


def _in_squares(rows: DataFrame, sides: Column) -> DataFrame:
    """Each row once per side length, with the numbers of the square it lies in."""
    sized = rows.withColumn("side", sides)
    return sized.withColumns({axis: F.floor(F.col(cell) / F.col("side")) for axis, cell in (("row", "age"), ("column", "bp"))})


def _with_neighbours(squares: DataFrame) -> DataFrame:
    """Each row for its own square and for the eight around it."""
    for axis in ("row", "column"):
        squares = squares.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    return squares


def nearest_donors(cells: DataFrame, donors: DataFrame) -> DataFrame:
    """``distance``, ``donors`` and trait sums over all donor cells at the smallest distance, per cell.

    Cells whose gender has no donor are left out.
    """
    every_side = F.explode(F.array(*(F.lit(side) for side in SIDES)))
    square = ["gender", "side", "row", "column"]
    placed = _in_squares(donors, every_side)

    occupied = _with_neighbours(placed.select(*square).distinct()).distinct()
    asked = _in_squares(cells, every_side).join(occupied, square, "left_semi")
    closest = asked.groupBy(*CELL).agg(F.min("side").alias("closest"))
    # That donor is less than four sides away, so the next larger squares around the cell hold it and all nearer ones.
    searched = _with_neighbours(_in_squares(closest, 4 * F.col("closest")))

    apart = F.abs(F.col("age").cast("long") - F.col("donor_age")) + F.abs(F.col("bp").cast("long") - F.col("donor_bp"))
    met = searched.join(placed.withColumnsRenamed({"age": "donor_age", "bp": "donor_bp"}), square)
    totals = [F.sum(name).alias(name) for name in ("donors", *MATCHED_TRAITS)]
    by_distance = met.groupBy(*CELL, apart.alias("distance")).agg(*totals)
    nearest = F.min_by(F.struct("distance", "donors", *MATCHED_TRAITS), "distance").alias("nearest")
    return by_distance.groupBy(*CELL).agg(nearest).select(*CELL, "nearest.*")


def match_exams(heart: DataFrame, sleep: DataFrame) -> DataFrame:
    """Per distinct exam: the smallest distance to a donor, how many are that near, and their mean traits.

    An exam without age, pressure or sex, or whose gender has no donor, has 0
    donors and NULL elsewhere.
    """
    gender = recode_int(F.col("sex"), schemas.HEART_SEX_TO_GENDER)
    exams = heart.select("id", gender.alias("gender"), "age", F.col("trtbps").alias("bp")).distinct()
    nearest = nearest_donors(exams.select(*CELL).dropna().distinct(), donor_cells(sleep))
    means = [(F.col(trait) / F.col("donors")).alias(trait) for trait in MATCHED_TRAITS]
    return exams.join(nearest, CELL, "left").select(
        "id", "distance", F.coalesce("donors", F.lit(0)).cast("long").alias("donors"), *means
    )
