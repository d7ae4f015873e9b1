"""Survey weights match the exams by age group and gender."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import weighting
from cohortlens.plans import survey


def shares(rows: list[tuple], at: int) -> dict:
    total, found = sum(r[-1] for r in rows), Counter()
    for r in rows:
        found[r[at]] += r[-1] / total
    return found


def test_weighted_shares_equal_the_exams(spark, medium):
    rows = [tuple(r) for r in survey.survey_weights(spark, medium).collect()]
    assert len({r[0] for r in rows}) == len(rows) and all(r[3] > 0 for r in rows)
    assert np.isclose(np.mean([r[3] for r in rows]), 1)
    heart = spark.read.parquet(f"{medium}/heart_exam.parquet").dropDuplicates(["id"])
    exams = [
        (r.age // 10 * 10, 1 - r.sex, 1)
        for r in heart.where("age is not null and sex in (0, 1)").collect()
        if r.age // 10 * 10 in {row[1] for row in rows}
    ]
    for at in (1, 2):
        want = shares(exams, at - 1)
        assert {k: pytest.approx(v, rel=1e-3) for k, v in want.items()} == shares(rows, at)


def test_groups_that_one_side_lacks_go_step_by_step():
    # The last age group has only women in the survey and only men among the exams.
    own, target = np.array([[5, 5], [0, 3], [2, 0]]), np.array([[4, 0], [0, 0], [9, 0]])
    survey_left, target_left = weighting.drop_unmatched(own, target)
    assert survey_left.tolist() == [[5, 0], [0, 0], [2, 0]] and target_left.tolist() == [[4, 0], [0, 0], [9, 0]]
    weights = weighting.balance(survey_left, target_left)
    assert np.allclose((weights * survey_left).sum(axis=1), [7 * 4 / 13, 0, 7 * 9 / 13])


def test_margins_that_no_weights_reach():
    # All old people of the survey are men, but more exams are of old people than of men.
    assert weighting.balance(np.array([[5.0, 5.0], [5.0, 0.0]]), np.array([[0.0, 1.0], [0.5, 3.0]])) is None


def test_empty_tables(spark, small):
    sleep, heart = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("sleep_survey", "heart_exam"))
    assert weighting.survey_weights(sleep.limit(0), heart).count() == 0
    assert weighting.survey_weights(sleep, heart.withColumn("sex", F.lit(7))).count() == 0
