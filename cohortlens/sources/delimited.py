"""Headerless CSV hand-off files of the cohort table.

The cohort table travels between jobs as headerless comma-separated text bound
by position.  Writing keeps Spark's parallel writer (one file per partition);
a single file is only made when the caller asks for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import schemas

# What the parser puts for a field without text; no file holds it, so "" stays an empty text.
ABSENT = "\u0000"


def _integral_text(value: F.Column) -> F.Column:
    """Write an integral double such as a class code as '1', others as Spark prints doubles."""
    return F.when(value == F.floor(value), value.cast("long").cast("string")).otherwise(value.cast("string"))


def _single_line(text: F.Column) -> F.Column:
    """The text itself; a line break in it fails the job."""
    return F.when(text.rlike("[\\r\\n]"), F.raise_error(F.lit("an id holds a line break"))).otherwise(text)


def write_cohort_csv(cohort: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the cohort table as headerless CSV, nine fields per line, NULL as an empty field.

    Refuses an existing folder (the library never deletes a folder it was
    handed; write to a new folder instead); a failed write raises.
    Text comes back as it was: spaces, quotes and backslashes stay, and an empty
    text differs from NULL.  A line break inside an id raises, because readers
    split these files at line ends.
    Class codes are written as integers ('1' rather than '1.0'), as the
    listing page expects; every value reads back exactly.
    """
    out = cohort.select(
        *[
            {"bmi": _integral_text(F.col("bmi")), "id": _single_line(F.col("id"))}.get(c, F.col(c)).alias(c)
            for c in schemas.COHORT_COLUMNS
        ]
    )
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("errorifexists")
        .options(header=False, nullValue="", emptyValue='""', escape='"')
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def read_cohort_csv(spark: SparkSession, path: str, schema: T.StructType = schemas.COHORT) -> DataFrame:
    """Read headerless cohort CSV by position against ``schema``.

    Every line is a row (there is no header).  A cell that is empty or does
    not parse as its type becomes NULL in that cell only; a short line gets
    NULLs for its missing trailing fields; fields past the schema are ignored.
    """
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .options(nullValue=ABSENT, emptyValue="", escape='"')
        .csv(path)
    )


def list_cohort_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of exported cohort CSV files, fields trimmed, typed as the listing page shows them."""
    return (
        spark.read.schema(schemas.COHORT_LISTING)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("escape", '"')
        .csv(path)
    )
