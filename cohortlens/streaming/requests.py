"""Continuous jobs over the prediction-request feed.

The feed is a folder of Parquet files that clients' batches land in; each job
is a Structured Streaming query with its own checkpoint folder.  A request id
delivered twice, even in different files far apart, is dropped by the
streaming de-duplication state keyed on request_id (kept without a
watermark, since no request may be dropped for lateness).  Counts are kept
as per-batch deltas that readers sum, so no aggregation state grows with the
number of days or hours.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import schemas
from cohortlens.functions import share
from cohortlens.operators import models as ml
from cohortlens.operators.requests import PARSED_COLUMNS, parse_fields, quarantine_rows, utc_day, utc_hour
from cohortlens.streaming.sinks import commit_batch, limited, prefer_rocksdb_state, read_batches, write_batch

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("exercise", T.DoubleType()),
        T.StructField("quality", T.IntegerType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("stress", T.DoubleType()),
        T.StructField("is_valid", T.BooleanType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("bad_fields", T.ArrayType(T.StringType())),
        T.StructField("raw", T.ArrayType(T.StringType())),
    ]
)

DAILY_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("requests", T.LongType()),
        T.StructField("invalid", T.LongType()),
    ]
)

HOURLY_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("requests", T.LongType()),
        T.StructField("invalid", T.LongType()),
    ]
)


def request_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The request feed as a stream, one row per request id across all batches."""
    prefer_rocksdb_state(spark)
    reader = limited(spark.readStream.schema(schemas.SCORE_REQUESTS), files_per_batch)
    return reader.parquet(source).dropDuplicates(["request_id"])


def _run(query) -> None:
    query.awaitTermination()


def validate_requests(
    spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None
) -> tuple[str, str]:
    """Type incoming requests; write valid ones to ``out_dir/valid`` and invalid ones to ``out_dir/quarantine``.

    Processes what is in ``source`` now and stops; run it again to pick up new
    files.  Returns the two table folders.
    """
    valid_path, quarantine_path = f"{out_dir}/valid", f"{out_dir}/quarantine"
    parsed = parse_fields(request_stream(spark, source, files_per_batch), keep_raw=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            attempts = {
                "valid": write_batch(batch.filter(F.col("is_valid")).select(*PARSED_COLUMNS), valid_path, batch_id),
                "quarantine": write_batch(quarantine_rows(batch), quarantine_path, batch_id),
            }
            commit_batch(batch.sparkSession, out_dir, batch_id, attempts)
        finally:
            batch.unpersist()

    _run(
        parsed.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return valid_path, quarantine_path


def valid_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "valid", PARSED_SCHEMA)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "quarantine", QUARANTINE_SCHEMA)


def score_requests(
    spark: SparkSession,
    source: str,
    out_dir: str,
    models: Mapping[str, PipelineModel],
    files_per_batch: int | None = None,
) -> str:
    """Append predictions for every new valid request to the Parquet table ``out_dir/predictions``.

    ``models`` are loaded once by the caller and applied to each micro-batch.
    The file sink's own log makes the appends exactly-once across restarts.
    """
    parsed = parse_fields(request_stream(spark, source, files_per_batch))
    valid = parsed.filter(F.col("is_valid"))
    predictions = ml.score(dict(models), valid).select("request_id", "bp_prediction", "bmi_prediction")
    path = f"{out_dir}/predictions"
    _run(
        predictions.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return path


def count_daily_by_client(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> None:
    """Add each micro-batch's per-(client, UTC day) request and invalid counts to ``out_dir/deltas``."""
    parsed = parse_fields(request_stream(spark, source, files_per_batch)).filter(F.col("received_at").isNotNull())

    def apply(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("client_id", utc_day(F.col("received_at")).alias("day")).agg(
            F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("is_valid")).alias("invalid")
        )
        commit_batch(batch.sparkSession, out_dir, batch_id, {"deltas": write_batch(delta, f"{out_dir}/deltas", batch_id)})

    _run(
        parsed.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def daily_by_client(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-(client, day) totals: the sum of all applied batch deltas."""
    deltas = read_batches(spark, out_dir, "deltas", DAILY_DELTA_SCHEMA)
    return deltas.groupBy("client_id", "day").agg(
        F.sum("requests").cast("long").alias("requests"), F.sum("invalid").cast("long").alias("invalid")
    )


def count_hourly(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> None:
    """Add each micro-batch's per-UTC-hour request and invalid counts (NULL hour included) to ``out_dir/deltas``."""
    parsed = parse_fields(request_stream(spark, source, files_per_batch))

    def apply(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy(utc_hour(F.col("received_at")).alias("hour")).agg(
            F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("is_valid")).alias("invalid")
        )
        commit_batch(batch.sparkSession, out_dir, batch_id, {"deltas": write_batch(delta, f"{out_dir}/deltas", batch_id)})

    _run(
        parsed.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def hourly_quality(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-hour totals and invalid share."""
    deltas = read_batches(spark, out_dir, "deltas", HOURLY_DELTA_SCHEMA)
    totals = deltas.groupBy("hour").agg(
        F.sum("requests").cast("long").alias("requests"), F.sum("invalid").cast("long").alias("invalid")
    )
    return totals.withColumn("invalid_share", share(F.col("invalid"), F.col("requests")))
