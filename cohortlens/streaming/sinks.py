"""Exactly-once table writes from micro-batches, without ever deleting files.

``foreachBatch`` hands each micro-batch to a function together with its batch
id.  Each table a batch writes goes to a new folder
``batch_id=<id>/attempt=<uuid>``; when every table of the batch is written,
one row per table is appended to the job's commit ledger.  Readers keep, for
each batch, the rows of one committed attempt (the smallest attempt id in the
ledger), so a batch the engine replays after a failure is neither lost nor
counted twice, and partial output of a failed attempt is never read.

Progress (source offsets, committed batches, de-duplication state) lives in
the query's checkpoint folder, so a restarted query resumes after the last
batch it committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from cohortlens import workspace
from cohortlens.sources import tables

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
BYTES_PER_BATCH = 16 * 2**30  # of input files in one micro-batch, so a long backlog is worked off in parts
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField(BATCH_COLUMN, T.LongType()),
        T.StructField(ATTEMPT_COLUMN, T.StringType()),
    ]
)


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless a state store provider was chosen.

    De-duplication state grows with the number of distinct keys seen; RocksDB
    keeps it on local disk and in checkpoint files rather than on the JVM
    heap.  Only the built-in default is replaced.
    """
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def limited(reader: DataStreamReader, files_per_batch: int | None) -> DataStreamReader:
    """Bound each micro-batch by files if asked, else by bytes; what is left waits for the next batch."""
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def ledger_path(out_dir: str) -> str:
    return f"{out_dir}/_committed"


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> str:
    """Write one attempt of micro-batch ``batch_id`` to a new folder; returns the attempt id."""
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{table_path}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}")
    return attempt


def commit_batch(spark: SparkSession, out_dir: str, batch_id: int, attempts: Mapping[str, str]) -> None:
    """Record that ``batch_id`` is complete: one ledger row per table written."""
    rows = [(name, int(batch_id), attempt) for name, attempt in attempts.items()]
    spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("append").parquet(ledger_path(out_dir))


def read_batches(spark: SparkSession, out_dir: str, table_name: str, schema: T.StructType) -> DataFrame:
    """Rows of table ``table_name`` from one committed attempt of every committed batch."""
    stored = T.StructType(
        [*schema.fields, T.StructField(BATCH_COLUMN, T.LongType()), T.StructField(ATTEMPT_COLUMN, T.StringType())]
    )
    if not workspace.exists(spark, ledger_path(out_dir)):  # nothing committed yet
        return tables.empty(spark, schema)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path(out_dir))
    rows = spark.read.schema(stored).parquet(f"{out_dir}/{table_name}")
    chosen = (
        ledger.filter(F.col("table_name") == table_name)
        .groupBy(BATCH_COLUMN)
        .agg(F.min(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))
    )
    return rows.join(chosen, [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi").select(*schema.fieldNames())
