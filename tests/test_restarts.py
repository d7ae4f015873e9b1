"""Continuous plans resume in their output folder; lost tables and registries raise."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cohortlens import workspace
from cohortlens.operators.models import ROWS_PER_PARTITION, partition_count, spread
from cohortlens.operators.requests import in_id_ranges
from cohortlens.plans import cohort, streams, training
from cohortlens.sources import delimited, tables
from cohortlens.streaming import harmonize as inc
from cohortlens.streaming import requests as feed


def split_table(spark, small, scratch, name, key):
    """Write half of a table where a job looks for it; returns the folder and the other half's writer."""
    rows = tables.read_table(spark, small, name)
    even = F.pmod(F.xxhash64(key), F.lit(2)) == 0
    path = tables.table_path(scratch, name)
    rows.filter(even).write.parquet(path)
    return lambda: rows.filter(~even).write.mode("append").parquet(path)


@pytest.mark.parametrize(
    "plan, name, key",
    [
        (streams.validate_request_stream, "score_requests", "request_id"),
        (streams.client_daily_requests, "score_requests", "request_id"),
        (streams.request_quality_by_hour, "score_requests", "request_id"),
        (streams.merge_prediction_log, "prediction_log", "log_id"),
    ],
)
def test_plan_resumes_with_new_files(spark, small, scratch, plan, name, key):
    add_rest = split_table(spark, small, scratch, name, key)
    out = f"{scratch}/out"
    first = plan(spark, scratch, out).count()
    add_rest()
    second = sorted(map(str, plan(spark, scratch, out).collect()))
    assert second == sorted(map(str, plan(spark, small).collect()))
    assert 0 < first <= len(second)


def test_published_versions_are_ordered(spark, small, scratch):
    out = f"{scratch}/out"
    for _ in range(2):
        rows = streams.harmonize_incremental(spark, small, out).count()
    versions = inc.published_versions(spark, out).orderBy("version").collect()
    assert [v.version for v in versions] == [1, 2]
    assert spark.read.parquet(versions[-1].path).count() == rows == cohort.cohort_table(spark, small).count()


def test_missing_committed_table_raises(spark, small, scratch):
    out = f"{scratch}/out"
    assert feed.valid_table(spark, out).count() == 0  # nothing committed yet
    streams.validate_request_stream(spark, small, out)
    shutil.move(f"{out}/valid", f"{out}/moved")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        feed.valid_table(spark, out).count()


def test_unreadable_registry_raises(spark, small, monkeypatch, scratch):
    monkeypatch.setattr(workspace, "job_folder", lambda *_: scratch)
    os.makedirs(f"{scratch}/runs")
    with open(f"{scratch}/runs/record.parquet", "w") as file:
        file.write("damaged on purpose for this test")
    with pytest.raises(Exception, match="record.parquet"):
        training.saved_models(spark, small, "logistic")


def test_training_partitions_follow_from_the_rows(spark):
    rows = spark.range(2 * ROWS_PER_PARTITION + 1).selectExpr("cast(id as string) AS id", "id % 7 AS age")
    dealt = [spread(rows.repartition(n)).withColumn("at", F.spark_partition_id()) for n in (1, 13)]
    assert [d.rdd.getNumPartitions() for d in dealt] == [3, 3]
    assert dealt[0].collect() == dealt[1].collect()
    assert [partition_count(n) for n in (0, 10_000, 200_000, 10**7, 10**9)] == [1, 1, 20, 32, 1000]


def test_id_ranges_are_balanced_despite_an_outlier(spark):
    ids = spark.range(20_000).union(spark.range(10**15, 10**15 + 1)).toDF("request_id")
    sizes = in_id_ranges(ids, 20).groupBy("range").agg(F.count("*").alias("n"), F.min("request_id").alias("lo"))
    found = sorted(sizes.collect())
    assert max(r.n for r in found) <= 3000
    assert [r.lo for r in found] == sorted(r.lo for r in found)


def test_export_keeps_ids_exactly(spark, small, scratch):
    # Made-up ids with everything that delimited files tend to lose.
    ids = [" lead", "trail ", "", None, 'quo"te', "back\\slash", "com,ma", '\\"', "a"]
    one = cohort.cohort_table(spark, small).limit(1).drop("id")
    rows = one.crossJoin(spark.createDataFrame([(i,) for i in ids], "id string"))
    delimited.write_cohort_csv(rows, f"{scratch}/csv")
    back = delimited.read_cohort_csv(spark, f"{scratch}/csv")
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.select(back.columns).collect()))
    with pytest.raises(Exception, match="already exists"):
        delimited.write_cohort_csv(rows, f"{scratch}/csv")
    broken = one.withColumn("id", F.lit("a\nb"))
    with pytest.raises(Exception, match="line break"):
        delimited.write_cohort_csv(broken, f"{scratch}/broken")


def test_collections_take_both_key_shapes(spark, scratch):
    from cohortlens.sources import collections

    with open(f"{scratch}/heart.json", "w") as file:
        file.write('{"_id": {"$oid": "64b000000000000000000001"}, "age": 5}\n{"_id": "plain", "age": 6}\n{"age": 7}\n')
    rows = collections.read_heart_collection(spark, f"{scratch}/heart.json").orderBy("age").collect()
    assert [r.id for r in rows] == ["64b000000000000000000001", "plain", None]
