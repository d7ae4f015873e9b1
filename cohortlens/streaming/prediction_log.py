"""Merge batches of served-prediction records into a log table keyed by log_id.

Batches land as Parquet files in any size and order, and an entry may come
again in a later batch.  A streaming query keeps one row per log_id: its
de-duplication state (keyed on log_id, kept in the checkpoint) drops an entry
seen before, so inserting the new ones is the upsert, since repeats are
identical.  The Parquet file sink records committed batches in its own log,
so a restart resumes after the last committed batch and re-applying a batch
adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens import schemas
from cohortlens.streaming.sinks import limited, prefer_rocksdb_state


def merge(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> str:
    """Apply every batch file in ``source`` not yet applied; returns the log table folder."""
    prefer_rocksdb_state(spark)
    reader = limited(spark.readStream.schema(schemas.PREDICTION_LOG), files_per_batch)
    entries = reader.parquet(source).dropDuplicates(["log_id"])
    path = f"{out_dir}/log"
    (
        entries.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return path


def log_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged log as of the last committed batch."""
    return spark.read.schema(schemas.PREDICTION_LOG).parquet(f"{out_dir}/log")
