"""Shared storage for files that jobs write: exported tables, models, checkpoints.

On a cluster every executor must see these files, so they go under the folder
the session names in ``spark.checkpoint.dir`` (a shared file system or object
store path).  Each job run takes a fresh sub-folder, so runs never overwrite
each other and nothing a job did not create is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "cohortlens"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; without one, jobs that write raise."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``; a store that cannot tell raises."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def job_folder(spark: SparkSession, job: str) -> str:
    """A folder for one job that later runs of the same job share (models, registries)."""
    return f"{shared_root(spark)}/{PACKAGE_FOLDER}/{job}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    return f"{job_folder(spark, job)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    This cuts the lineage at a durable copy: later stages (model fits, several
    passes) re-read compact columnar files instead of recomputing the plan, and
    a lost executor only costs the tasks that read from it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
