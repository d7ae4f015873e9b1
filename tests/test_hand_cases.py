"""Hand-computed cases: every cleaning rule on a handful of made-up records."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import extract_systolic, pearson
from cohortlens.operators import harmonize as hz

# Made-up survey and exam records chosen to hit each rule's boundary.
SLEEP = [
    ("s1", 30, "Normal", "120/80", "Male", 60, 8, 7.5, 4),
    ("s2", 44, "Overweight", "130/85", "Female", 45, 6, 6.5, 7),
    ("s3", 52, "Obese", "140/90", "Male", 30, 5, 6.0, 8),
    ("s4", 35, "Normal Weight", "115/75", "Female", 75, 9, 8.0, 3),
    ("s5", 41, None, "125", "male", 42, 6, 5.75, 6),
]
HEART = [
    ("h1", 63, 242, 145, 1, 0),
    ("h2", 37, 243, 130, 0, 1),
    ("h3", 56, 418, 120, 1, 0),
    ("h4", 67, 419, 160, 0, 1),
    ("h5", 50, None, 110, 1, None),
]
# Means: activity 50.4, quality 6.8 -> 6, duration 6.75, stress 5.6 -> 5 (truncated, not rounded).
EXPECTED = [
    (30, 1.0, 120, 0, 60.0, 8, 7.5, 4, "s1"),
    (44, 2.0, 130, 1, 45.0, 6, 6.5, 7, "s2"),
    (52, 0.0, 140, 0, 30.0, 5, 6.0, 8, "s3"),
    (35, 1.0, 115, 1, 75.0, 9, 8.0, 3, "s4"),
    (41, -1.0, 125, -1, 42.0, 6, 5.75, 6, "s5"),
    (63, 0.0, 145, 1, 30.0, 6, 6.75, 5, "h1"),
    (37, 1.0, 130, 0, 51.4, 6, 6.75, 5, "h2"),
    (56, 1.0, 120, 1, 30.0, 6, 6.75, 5, "h3"),
    (67, 2.0, 160, 0, 51.4, 6, 6.75, 5, "h4"),
    (50, 2.0, 110, 1, None, 6, 6.75, 5, "h5"),
]


def _tables(spark):
    sleep = spark.createDataFrame(
        SLEEP,
        "id string, age int, bmi_category string, blood_pressure string, gender string, "
        "physical_activity_level int, quality_of_sleep int, sleep_duration double, stress_level int",
    )
    heart = spark.createDataFrame(HEART, "id string, age int, chol int, trtbps int, sex int, exng int")
    return sleep, heart


def test_harmonized_rows(spark):
    sleep, heart = _tables(spark)
    got = sorted(tuple(r) for r in hz.harmonize(sleep, heart).collect())
    for g, e in zip(got, sorted(EXPECTED)):
        assert g[:4] == e[:4] and g[5:] == e[5:]
        assert (g[4] is None and e[4] is None) or abs(g[4] - e[4]) < 1e-9
    assert len(got) == len(EXPECTED)
    assert hz.harmonize(sleep, heart).columns == list(schemas.COHORT_COLUMNS)


def test_training_rows_leave_out_unknown_label_and_null_feature(spark):
    sleep, heart = _tables(spark)
    kept = {r.id for r in hz.training_rows(hz.harmonize(sleep, heart), "bmi").collect()}
    assert kept == {"s1", "s2", "s3", "s4", "h1", "h2", "h3", "h4"}


def test_systolic_extraction_edges(spark):
    texts = ["126/83", "120", " 130 /85", "", "n/a", "/80", None, "120/80 mmHg", "12.5/8", "１２０/80"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(extract_systolic(F.col("t"))).collect()]
    assert got == [126, 120, 130, None, None, None, None, 120, None, None]


def test_correlation_skips_incomplete_pairs_and_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (3.0, 3.0, 5.0), (4.0, None, 5.0)], "x double, y double, c double")
    r = df.agg(pearson(F.col("y"), F.col("x")).alias("xy"), pearson(F.col("c"), F.col("x")).alias("xc")).first()
    assert abs(r.xy - 1.0) < 1e-12 and r.xc is None


def test_first_value_is_repeatable(spark):
    sleep, heart = _tables(spark)
    cohort = hz.harmonize(sleep, heart)
    assert hz.first_value(cohort, "age", ["id"]).first()[0] == 63
