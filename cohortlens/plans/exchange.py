"""Jobs that move the cohort table and the raw collections in and out of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas, workspace
from cohortlens.operators.harmonize import harmonize
from cohortlens.plans.cohort import cohort_table
from cohortlens.sources import collections, delimited, versions


def export_harmonized_csv(
    spark: SparkSession, base: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Write the cohort table as headerless CSV and return the files read back by position.

    ``out_dir`` must be new unless ``overwrite`` is set.  The files lie in the
    subfolder that ``versions.newest_path`` names; a failed export leaves the
    one before in place.
    """
    table = cohort_table(spark, base)
    out = out_dir or workspace.run_folder(spark, "exports/harmonized_csv")
    path = versions.write_version(spark, out, lambda new: delimited.write_cohort_csv(table, new), overwrite)
    return delimited.read_cohort_csv(spark, path)


def load_cohort_from_exports(
    spark: SparkSession,
    sleep_path: str,
    heart_path: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    damaged_dir: str | None = None,
) -> DataFrame:
    """Publish the cohort table from JSON-lines exports of both collections and return it as written.

    Damaged lines enter no row and no mean.  They are written unchanged, with the
    name of their ``collection``, to ``damaged_dir`` (a new folder), before the
    cohort table is.  ``out_dir`` must be new unless ``overwrite`` is set; a
    failed run leaves the table that was there.
    """
    out = out_dir or workspace.run_folder(spark, "exports/cohort")
    if not overwrite and workspace.exists(spark, out):
        raise FileExistsError(f"{out} exists; ask for overwrite to replace its table")
    sleep, bad_sleep = collections.split_damaged(spark, sleep_path, schemas.SLEEP_SURVEY, schemas.SLEEP_SOURCE_FIELDS)
    heart, bad_heart = collections.split_damaged(spark, heart_path, schemas.HEART_EXAM, schemas.HEART_SOURCE_FIELDS)
    damaged = bad_sleep.withColumn("collection", F.lit("sleep_survey")).union(bad_heart.withColumn("collection", F.lit("heart_exam")))
    damaged.write.parquet(damaged_dir or workspace.run_folder(spark, "quarantine/exports"))
    path = versions.write_version(spark, out, harmonize(sleep, heart).write.parquet, overwrite)
    return spark.read.schema(schemas.COHORT).parquet(path)


def read_harmonized_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless cohort CSV at ``path`` typed by position; bad cells become NULL."""
    return delimited.read_cohort_csv(spark, path)


def list_harmonized_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the cohort CSV files at ``path``, trimmed and typed for browsing."""
    return delimited.list_cohort_records(spark, path)


def ingest_sleep_collection(spark: SparkSession, path: str) -> DataFrame:
    """A JSON-lines sleep survey export at ``path`` as the typed survey table."""
    return collections.read_sleep_collection(spark, path)


def ingest_heart_collection(spark: SparkSession, path: str) -> DataFrame:
    """A JSON-lines heart exam export at ``path`` as the typed exam table."""
    return collections.read_heart_collection(spark, path)
