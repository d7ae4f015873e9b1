"""Tables that can be replaced without removing a file.

Each write fills a new subfolder, and a small table beside it, ``_versions``, gets
a row once that is complete.  Readers take the newest complete version, so a
write that fails halfway leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import workspace

VERSION_SCHEMA = "version long, path string"


def all_versions(spark: SparkSession, folder: str) -> DataFrame:
    """``version`` and ``path`` of every complete version; the highest is the newest."""
    if not workspace.exists(spark, f"{folder}/_versions"):
        return spark.createDataFrame([], VERSION_SCHEMA)
    return spark.read.schema(VERSION_SCHEMA).parquet(f"{folder}/_versions")


def newest_path(spark: SparkSession, folder: str) -> str:
    """Where the files of the newest complete version lie."""
    newest = all_versions(spark, folder).orderBy(F.desc("version"), "path").first()
    if newest is None:
        raise FileNotFoundError(f"no complete version in {folder}")
    return newest["path"]


def write_version(spark: SparkSession, folder: str, write: Callable[[str], object], overwrite: bool = False) -> str:
    """Let ``write`` fill the path of a new version in ``folder``; returns that path.

    An existing folder is refused unless ``overwrite`` is set.  Its files stay,
    but readers no longer take them.
    """
    if not overwrite and workspace.exists(spark, folder):
        raise FileExistsError(f"{folder} exists; ask for overwrite to replace its table")
    newest = all_versions(spark, folder).agg(F.max("version")).first()[0] or 0
    path = f"{folder}/version-{newest + 1:06d}-{uuid.uuid4().hex}"
    write(path)
    spark.createDataFrame([(newest + 1, path)], VERSION_SCHEMA).write.mode("append").parquet(f"{folder}/_versions")
    return path
