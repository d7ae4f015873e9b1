"""Quantiles, drift and boosted-tree scoring against separate calculations."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlens import schemas
from cohortlens.plans import cohort, requests, scoring, training


@pytest.fixture(scope="module")
def training_rows(spark, small):
    rows = cohort.cohort_table(spark, small).toPandas()
    return rows[rows.bmi.notna() & (rows.bmi >= 0) & rows[list(schemas.FEATURES)].notna().all(axis=1)]


def test_drift_equals_pandas(spark, small, training_rows):
    valid = requests.parse_score_requests(spark, small).where("is_valid").toPandas()
    got = {r.feature: r for r in training.request_feature_drift(spark, small).collect()}
    assert set(got) == set(schemas.FEATURES)
    for name, row in got.items():
        mean, spread = training_rows[name].astype(float).mean(), training_rows[name].astype(float).std(ddof=0)
        asked = valid[name].astype(float).mean()
        want = [mean, asked, spread, (asked - mean) / spread]
        assert np.allclose([row.cohort_mean, row.request_mean, row.cohort_sd, row.shift], want)


def test_boosted_trees_score_each_request_and_row(spark, small, training_rows):
    valid = requests.parse_score_requests(spark, small).where("is_valid")
    got = scoring.predict_requests_gbt(spark, small)
    assert got.count() == got.select("request_id").distinct().count() == valid.count()
    same = got.join(valid, "request_id").groupBy(*schemas.FEATURES).agg({"bmi_prediction": "min", "bp_prediction": "min"})
    again = got.join(valid, "request_id").groupBy(*schemas.FEATURES).agg({"bmi_prediction": "max", "bp_prediction": "max"})
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, again.collect()))  # equal fields, equal predictions

    scored = training.score_training_rows(spark, small).toPandas()
    assert len(scored) == len(training_rows)
    nearest = scored.bmi_prediction.round().clip(0, 2)
    snaps = (scored.bmi_prediction - nearest).abs() < schemas.SNAP_TOLERANCE
    assert np.allclose(scored.bmi_snapped, np.where(snaps, nearest, scored.bmi_prediction))


def test_quantiles_have_their_rank(spark, small):
    table = cohort.cohort_table(spark, small).toPandas()
    rows = cohort.feature_quantiles_by_bmi_class(spark, small).collect()
    assert len(rows) == 6 * table.bmi.nunique(dropna=False)
    for r in rows:
        group = table[table.bmi.isna()] if r.bmi is None else table[table.bmi == r.bmi]
        values = group[r.feature].dropna().astype(float)
        assert r.n == len(values)
        for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            if r.n:
                assert (values < value).sum() - 1 <= share * r.n <= (values <= value).sum() + 1
