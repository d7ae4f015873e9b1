"""Readers for the domain tables stored as Parquet under one folder.

Every reader passes the declared schema, so Spark reads no footers to infer
types and a column that changed type fails loudly instead of silently.
Column pruning and filter pushdown reach the Parquet scan because nothing
here materializes the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens import schemas


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_source_path(base: str, name: str) -> str:
    """Path pattern a file-stream source can watch for table ``name``.

    Stream sources need a folder or a glob; the brace pattern matches the
    table whether it is a single Parquet file or a folder of part files.
    """
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema."""
    schema = schema or schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base, name))


def sleep_survey(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sleep_survey")


def heart_exam(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "heart_exam")


def score_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "score_requests")


def prediction_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "prediction_log")


def model_runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_runs")


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table with ``schema``."""
    return spark.createDataFrame([], schema)
