"""Continuous jobs run over a folder of input tables.

Each job watches its input table as a file stream, processes everything
present, records its progress, and returns the table it maintains.  Tables and
progress lie in ``out_dir``: a later call with the same folder resumes after
the last batch it finished and takes only new files.  Without one, a call
starts afresh in a new shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens import workspace
from cohortlens.plans.requests import PARSED_REQUESTS_SQL
from cohortlens.plans.training import saved_models
from cohortlens.sources.tables import stream_source_path
from cohortlens.streaming import error_alarm
from cohortlens.streaming import harmonize as inc
from cohortlens.streaming import prediction_log as merge_log
from cohortlens.streaming import requests as feed


def validate_request_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Type the request feed continuously; valid and quarantined requests go to their own tables."""
    out = out_dir or workspace.run_folder(spark, "streams/validated_requests")
    feed.validate_requests(spark, stream_source_path(base, "score_requests"), out)
    return feed.valid_table(spark, out)


def score_request_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Score the request feed continuously with the saved logistic models."""
    models = saved_models(spark, base, "logistic")
    out = out_dir or workspace.run_folder(spark, "streams/request_predictions")
    path = feed.score_requests(spark, stream_source_path(base, "score_requests"), out, models)
    return spark.read.parquet(path)


def client_daily_requests(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Requests and invalid requests per client and UTC day, updated as the feed arrives."""
    out = out_dir or workspace.run_folder(spark, "streams/client_daily_requests")
    feed.count_daily_by_client(spark, stream_source_path(base, "score_requests"), out)
    return feed.daily_by_client(spark, out)


def request_quality_by_hour(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Hourly request counts and invalid shares, updated as the feed arrives."""
    out = out_dir or workspace.run_folder(spark, "streams/request_quality_by_hour")
    feed.count_hourly(spark, stream_source_path(base, "score_requests"), out)
    return feed.hourly_quality(spark, out)


def harmonize_incremental(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The cohort table kept current from streams of survey and exam documents."""
    out = out_dir or workspace.run_folder(spark, "streams/harmonized")
    inc.update(spark, stream_source_path(base, "sleep_survey"), stream_source_path(base, "heart_exam"), out)
    return inc.publish(spark, out)


def merge_prediction_log(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Served-prediction records upserted by log_id into a log table."""
    out = out_dir or workspace.run_folder(spark, "streams/prediction_log")
    merge_log.merge(spark, stream_source_path(base, "prediction_log"), out)
    return merge_log.log_table(spark, out)


def prediction_error_alarm(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Which model runs' pressure errors have risen for good, kept current as the prediction log arrives."""
    out = out_dir or workspace.run_folder(spark, "streams/error_alarm")
    return error_alarm.update(spark, stream_source_path(base, "prediction_log"), out)


# DuckDB restatements of the final tables (they equal the batch answers).

VALID_REQUESTS_SQL = f"SELECT * FROM ({PARSED_REQUESTS_SQL}) AS p WHERE is_valid"

CLIENT_DAILY_REQUESTS_SQL = f"""
SELECT client_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE NOT is_valid) AS invalid
FROM ({PARSED_REQUESTS_SQL}) AS p WHERE received_at IS NOT NULL GROUP BY 1, 2
"""

REQUEST_QUALITY_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS requests,
       count(*) FILTER (WHERE NOT is_valid) AS invalid,
       count(*) FILTER (WHERE NOT is_valid) / count(*) AS invalid_share
FROM ({PARSED_REQUESTS_SQL}) AS p GROUP BY 1
"""

MERGED_LOG_SQL = "SELECT DISTINCT * FROM prediction_log"
