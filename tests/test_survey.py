"""Matched exams, changes between answers and the pressure regression equal plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.operators import matching, participants, regression
from cohortlens.operators.harmonize import clean_sleep
from cohortlens.plans import survey
from cohortlens.sources import tables
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (survey.match_exams_to_survey, survey.MATCHED_EXAMS_SQL),
    (survey.participant_changes, survey.PARTICIPANT_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_equals_sql(spark, job, sql):
    for base in (data_dir("0.001"), data_dir("0.01")):
        assert_same_rows(job(spark, base).collect(), duck_rows(sql, base))


def test_far_donors_and_ties(spark):
    """Made-up cells from next to each other to the ends of the value range."""
    pick = np.random.default_rng(9)
    spread = [1, 5, 60, 4000, 2_000_000_000]

    def cells(n: int) -> set:
        return {(int(pick.integers(2)), *(int(pick.integers(-s, s)) for s in pick.choice(spread, 2))) for _ in range(n)}

    donors = sorted(cells(150))
    asked = sorted(cells(300) | {(2, 40, 120)} | set(donors[:9]))
    rows = [(g, a, b, i % 3 + 1, float(i), 0.0, 0.0, 0.0) for i, (g, a, b) in enumerate(donors)]
    found = matching.nearest_donors(
        spark.createDataFrame(asked, "gender int, age int, bp int"),
        spark.createDataFrame(rows, "gender int, age int, bp int, donors long, exercise double, quality double, duration double, stress double"),
    )
    want = {}
    for gender, age, bp in asked:
        apart = [(abs(age - r[1]) + abs(bp - r[2]), r[3], r[4]) for r in rows if r[0] == gender]
        if apart:
            near = [x for x in apart if x[0] == min(apart)[0]]
            want[gender, age, bp] = (near[0][0], sum(x[1] for x in near), sum(x[2] for x in near))
    assert {(r.gender, r.age, r.bp): (r.distance, r.donors, r.exercise) for r in found.collect()} == want


@pytest.mark.parametrize("ranges", [1, 7])
def test_previous_row_of_a_person_with_a_third_of_the_answers(spark, ranges):
    pick = np.random.default_rng(3)
    rows = [(42 if i % 3 == 0 else int(pick.integers(500)), int(pick.integers(900)), i) for i in range(6000)]
    got = participants.with_previous(spark.createDataFrame(rows, "person long, at long, id long"), "person", ["at", "id"], ranges)
    before = {}
    for last, row in zip([None, *sorted(rows)], sorted(rows)):
        before[row[2]] = last[2] if last and last[0] == row[0] else None
    assert {r.id: r.previous and r.previous.id for r in got.collect()} == before


def coefficients(table) -> np.ndarray:
    return np.array([[r.coefficient, r.std_error, r.t_value, r.r_squared] for r in table.collect()])


def test_regression_equals_numpy(spark, medium):
    rows = clean_sleep(tables.sleep_survey(spark, medium)).distinct().where("gender >= 0").dropna(subset=["bp", *schemas.FEATURES])
    data = np.array([[float(x) for x in r] for r in rows.select("bp", *schemas.FEATURES).collect()])
    y, x = data[:, 0], np.column_stack([np.ones(len(data)), data[:, 1:]])
    solved = np.linalg.lstsq(x, y, rcond=None)[0]
    left = ((y - x @ solved) ** 2).sum()
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * left / (len(y) - 7))
    explained = np.full(7, 1 - left / ((y - y.mean()) ** 2).sum())
    got = coefficients(survey.sleep_pressure_regression(spark, medium))
    assert np.allclose(got, np.column_stack([solved, errors, solved / errors, explained]), rtol=1e-7)
    moved = coefficients(regression.least_squares(rows.withColumn("bp", F.col("bp") + 10), "bp", schemas.FEATURES))
    assert np.allclose(moved[1:], got[1:], rtol=1e-7) and np.isclose(moved[0, 0], got[0, 0] + 10)


@pytest.mark.parametrize("case", ["dependent", "constant target", "constant trait", "few", "none"])
def test_regression_without_an_answer(spark, case):
    pick = np.random.default_rng(1)
    rows = [[float(v) for v in pick.integers(1, 90, 3)] for _ in range({"few": 3, "none": 0}.get(case, 50))]
    table = spark.createDataFrame(rows, "a double, b double, y double")
    changed = {"dependent": ("b", 3 * F.col("a") + 0.1), "constant target": ("y", F.lit(120.3)), "constant trait": ("a", F.lit(0.7))}
    if case in changed:
        table = table.withColumn(*changed[case])
    got = regression.least_squares(table, "y", ["a", "b"]).collect()
    assert [tuple(r) for r in got] == [(term, len(rows), None, None, None, None) for term in ("constant", "a", "b")]
