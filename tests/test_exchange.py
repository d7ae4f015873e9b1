"""CSV hand-off files and JSON-lines collection exports."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.plans import cohort, exchange
from cohortlens.sources import delimited, tables, versions
from tests.oracle import assert_same_rows, duck_rows


def test_export_round_trip_keeps_every_row(spark, small):
    back = exchange.export_harmonized_csv(spark, small)
    assert_same_rows(back.collect(), duck_rows(cohort.HARMONIZED_ROWS_SQL, small), tol=0.0)


def test_export_refuses_existing_folder(spark, small, scratch):
    table = cohort.cohort_table(spark, small)
    path = os.path.join(scratch, "out")
    delimited.write_cohort_csv(table, path)
    with pytest.raises(Exception):
        delimited.write_cohort_csv(table, path)
    assert delimited.read_cohort_csv(spark, path).count() == table.count()


def test_export_failure_raises(spark, small, scratch):
    blocker = os.path.join(scratch, "file")
    with open(blocker, "w") as fh:
        fh.write("not a folder")
    with pytest.raises(Exception):
        delimited.write_cohort_csv(cohort.cohort_table(spark, small), os.path.join(blocker, "out"))


def test_csv_cells_null_on_damage(spark, scratch):
    # Made-up hand-off lines: a decimal in an int column, a short line, extra fields.
    lines = ["30,1,120.0,0,60.0,8,7.5,4,s1", "32,1", "41,2,125,1,42.0,6,5.75,6,s5,extra,more", "x,,,,,,,,s9"]
    path = os.path.join(scratch, "lines")
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(path)
    got = sorted(exchange.read_harmonized_csv(spark, path).collect(), key=lambda r: (r.age is None, r.age or 0))
    assert tuple(got[0]) == (30, 1.0, None, 0, 60.0, 8, 7.5, 4, "s1")
    assert tuple(got[1]) == (32, 1.0, None, None, None, None, None, None, None)
    assert tuple(got[2]) == (41, 2.0, 125, 1, 42.0, 6, 5.75, 6, "s5")
    assert tuple(got[3]) == (None, None, None, None, None, None, None, None, "s9")


def test_listing_trims_and_types(spark, scratch):
    # Made-up listing lines with spaces around fields.
    lines = ["  30 , 1 ,120, 0 ,60.0,8, 7.5 ,4 , s1 ", "44,2,130,1,45.0,6,6.5,7,s2"]
    path = os.path.join(scratch, "listing")
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(path)
    got = sorted(tuple(r) for r in exchange.list_harmonized_records(spark, path).collect())
    assert got == [(30, 1, 120, 0.0, 60.0, 8, 7.5, 4, "s1"), (44, 2, 130, 1.0, 45.0, 6, 6.5, 7, "s2")]


def test_collection_export_maps_source_names(spark, scratch):
    # A made-up two-document export with original field names; one lacks most fields.
    docs = [
        '{"_id": {"$oid": "6774a13d5e00000001000000"}, "Age": 44, "BMI Category": " Normal", "Blood Pressure": "141/87",'
        ' "Person ID": 4636, "Sleep Duration": 5.3, "Stress Level": 8}',
        '{"_id": {"$oid": "6774e13b5e00000001000001"}}',
    ]
    path = os.path.join(scratch, "export")
    spark.createDataFrame([(d,) for d in docs], "value string").coalesce(1).write.text(path)
    got = exchange.ingest_sleep_collection(spark, path).orderBy("id").collect()
    assert got[0].id == "6774a13d5e00000001000000" and got[0].bmi_category == " Normal"
    assert got[0].person_id == 4636 and got[0].sleep_duration == 5.3 and got[0].gender is None
    assert got[1].age is None and got[1].blood_pressure is None
    assert exchange.ingest_sleep_collection(spark, path).schema.fieldNames()[:3] == ["id", "age", "bmi_category"]


def test_listing_keeps_ids_with_quotes(spark, small, scratch):
    rows = cohort.cohort_table(spark, small).limit(1).withColumn("id", F.lit('a"b'))
    delimited.write_cohort_csv(rows, f"{scratch}/csv")
    assert exchange.list_harmonized_records(spark, f"{scratch}/csv").first().id == 'a"b'


def test_export_replaces_its_table_only_when_asked(spark, small, medium, scratch):
    out, want = f"{scratch}/csv", duck_rows(cohort.HARMONIZED_ROWS_SQL, small)
    exchange.export_harmonized_csv(spark, medium, out)
    with pytest.raises(FileExistsError):
        exchange.export_harmonized_csv(spark, small, out)
    for _ in range(2):
        assert_same_rows(exchange.export_harmonized_csv(spark, small, out, overwrite=True).collect(), want, tol=0.0)
    assert_same_rows(delimited.read_cohort_csv(spark, versions.newest_path(spark, out)).collect(), want, tol=0.0)


# Made-up damage: cut short, a list, plain text, no key, an empty line.
DAMAGED = ['{"_id": "x", "age": 4', '[{"_id": "y"}]', "not json", '{"age": 50}', '{"_id": null}', ""]


def exports(spark, base: str, folder: str, plain_share: int) -> tuple[str, str]:
    """Both collections as JSON lines, some keys plain text, with damaged lines among them."""
    paths = []
    for name, table in (("sleep", tables.sleep_survey(spark, base)), ("heart", tables.heart_exam(spark, base))):
        fields = schemas.SLEEP_SOURCE_FIELDS if name == "sleep" else schemas.HEART_SOURCE_FIELDS
        rest = [F.col(column).alias(source) for source, column in fields.items() if column != "id"]
        wrapped = F.to_json(F.struct(F.struct(F.col("id").alias("$oid")).alias("_id"), *rest))
        plain = F.to_json(F.struct(F.col("id").alias("_id"), *rest))
        lines = table.select(F.when(F.pmod(F.xxhash64("id"), F.lit(100)) < plain_share, plain).otherwise(wrapped))
        paths.append(f"{folder}/{name}-{plain_share}")
        lines.union(spark.createDataFrame([(line,) for line in DAMAGED], "line string")).write.text(paths[-1])
    return tuple(paths)


@pytest.mark.parametrize("plain_share", [0, 30, 100])
def test_cohort_from_exports(spark, small, scratch, plain_share):
    inputs, out, want = exports(spark, small, scratch, plain_share), f"{scratch}/out", duck_rows(cohort.HARMONIZED_ROWS_SQL, small)
    loaded = exchange.load_cohort_from_exports(spark, *inputs, out, damaged_dir=f"{scratch}/damaged")
    assert_same_rows(loaded.collect(), want, tol=1e-12)
    damaged = spark.read.parquet(f"{scratch}/damaged").collect()
    assert sorted(tuple(r) for r in damaged) == sorted((line, name) for line in DAMAGED for name in ("sleep_survey", "heart_exam"))
    with pytest.raises(FileExistsError):
        exchange.load_cohort_from_exports(spark, *inputs, out)
    again = exchange.load_cohort_from_exports(spark, *inputs, out, overwrite=True)
    assert_same_rows(again.collect(), want, tol=1e-12)


def test_failed_overwrite_leaves_the_table(spark, small, scratch):
    table, out = cohort.cohort_table(spark, small), f"{scratch}/out"
    first = versions.write_version(spark, out, table.write.parquet)
    late = F.when(F.col("id") == table.agg(F.max("id")).first()[0], F.raise_error(F.lit("made to fail"))).otherwise(F.col("id"))
    with pytest.raises(Exception, match="made to fail"):
        versions.write_version(spark, out, table.withColumn("id", late).write.parquet, overwrite=True)
    assert versions.newest_path(spark, out) == first
    assert spark.read.parquet(first).count() == table.count()
