"""Continuous jobs: final tables equal the batch answers, across restarts and repeated deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import cohort, streams
from cohortlens.plans.requests import PARSED_REQUESTS_SQL
from cohortlens.sources import tables
from cohortlens.streaming import harmonize as inc
from cohortlens.streaming import prediction_log as merge_log
from cohortlens.streaming import requests as feed
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (streams.validate_request_stream, streams.VALID_REQUESTS_SQL),
    (streams.client_daily_requests, streams.CLIENT_DAILY_REQUESTS_SQL),
    (streams.request_quality_by_hour, streams.REQUEST_QUALITY_BY_HOUR_SQL),
    (streams.merge_prediction_log, streams.MERGED_LOG_SQL),
    (streams.harmonize_incremental, cohort.HARMONIZED_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_whole_feed_matches_batch_answer(spark, small, job, sql):
    assert_same_rows(job(spark, small).collect(), duck_rows(sql, small))


def _land_in_two_parts(df, key):
    """Split rows into two arrivals by ``key``; the second repeats some rows of the first."""
    cut = df.agg(F.percentile(key, 0.5)).first()[0]
    first = df.filter(F.col(key) <= cut)
    second = df.filter(F.col(key) > cut).unionByName(first.orderBy(key).limit(25))
    return first, second


def test_request_streams_resume_without_loss_or_repeats(spark, small, scratch):
    requests = tables.score_requests(spark, small)
    first, second = _land_in_two_parts(requests, "request_id")
    landing = f"{scratch}/landing"
    first.repartition(3).write.parquet(landing)
    out_valid, out_daily = f"{scratch}/valid", f"{scratch}/daily"
    feed.validate_requests(spark, landing, out_valid, files_per_batch=1)
    feed.count_daily_by_client(spark, landing, out_daily, files_per_batch=1)
    second.repartition(3).write.mode("append").parquet(landing)
    # Restart: the same checkpoints pick up only the new files.
    feed.validate_requests(spark, landing, out_valid, files_per_batch=1)
    feed.count_daily_by_client(spark, landing, out_daily, files_per_batch=1)
    assert_same_rows(feed.valid_table(spark, out_valid).collect(), duck_rows(streams.VALID_REQUESTS_SQL, small))
    invalid = duck_rows(f"SELECT count(*) FROM ({PARSED_REQUESTS_SQL}) AS p WHERE NOT is_valid", small)[0][0]
    assert feed.quarantine_table(spark, out_valid).count() == invalid
    assert_same_rows(feed.daily_by_client(spark, out_daily).collect(), duck_rows(streams.CLIENT_DAILY_REQUESTS_SQL, small))


def test_log_merge_is_idempotent(spark, small, scratch):
    log = tables.prediction_log(spark, small)
    first, second = _land_in_two_parts(log, "log_id")
    landing, out = f"{scratch}/landing", f"{scratch}/merged"
    first.write.parquet(landing)
    merge_log.merge(spark, landing, out, files_per_batch=1)
    second.write.mode("append").parquet(landing)
    first.write.mode("append").parquet(landing)  # the same batch delivered again
    merge_log.merge(spark, landing, out, files_per_batch=1)
    assert_same_rows(merge_log.log_table(spark, out).collect(), duck_rows(streams.MERGED_LOG_SQL, small))


def test_incremental_cohort_tracks_means(spark, small, scratch):
    sleep, heart = tables.sleep_survey(spark, small), tables.heart_exam(spark, small)
    early = F.substring("id", 8, 1) <= "7"
    s1, s2 = sleep.filter(early), sleep.filter(~early)
    h1, h2 = heart.filter(early), heart.filter(~early)
    sl, hl, out = f"{scratch}/sleep", f"{scratch}/heart", f"{scratch}/cohort"
    s1.write.parquet(sl)
    h1.write.parquet(hl)
    inc.update(spark, sl, hl, out)
    partial = inc.cohort_table(spark, out)
    assert partial.count() == s1.count() + h1.count()
    s2.write.mode("append").parquet(sl)
    h2.write.mode("append").parquet(hl)
    inc.update(spark, sl, hl, out)
    assert_same_rows(inc.cohort_table(spark, out).collect(), cohort.cohort_table(spark, small).collect())
    assert_same_rows(inc.publish(spark, out).collect(), cohort.cohort_table(spark, small).collect())


def test_scoring_stream_equals_table_scoring(spark, small):
    from cohortlens.plans import scoring

    streamed = streams.score_request_stream(spark, small)
    batch = scoring.predict_requests_logistic(spark, small)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_replayed_and_unfinished_batches_are_read_once(spark, scratch):
    from cohortlens.streaming.sinks import commit_batch, read_batches, write_batch

    schema = "k long, v string"
    df = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    out = f"{scratch}/sink"
    first = write_batch(df, f"{out}/t", 0)
    commit_batch(spark, out, 0, {"t": first})
    replay = write_batch(df, f"{out}/t", 0)  # the engine replays batch 0 after a failure
    commit_batch(spark, out, 0, {"t": replay})
    write_batch(df, f"{out}/t", 1)  # an attempt that failed before it committed
    got = sorted(tuple(r) for r in read_batches(spark, out, "t", df.schema).collect())
    assert got == [(1, "a"), (2, "b")]


def test_scoring_stream_resumes_without_loss_or_repeats(spark, small, scratch):
    from cohortlens.operators import models as ml
    from cohortlens.operators.requests import parse_requests
    from cohortlens.plans.training import saved_models

    models = saved_models(spark, small, "logistic")
    requests = tables.score_requests(spark, small)
    first, second = _land_in_two_parts(requests, "request_id")
    landing, out = f"{scratch}/landing", f"{scratch}/scores"
    first.write.parquet(landing)
    feed.score_requests(spark, landing, out, models, files_per_batch=1)
    second.write.mode("append").parquet(landing)
    path = feed.score_requests(spark, landing, out, models, files_per_batch=1)
    streamed = spark.read.parquet(path)
    expected = ml.score(models, parse_requests(requests).filter("is_valid")).select(
        "request_id", "bp_prediction", "bmi_prediction"
    )
    assert streamed.count() == expected.count() == streamed.select("request_id").distinct().count()
    assert streamed.exceptAll(expected).count() == 0
