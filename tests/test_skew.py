"""Hot keys: a run serving a third of the log, huge groups of copies, one client posting a third of the feed."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortlens.plans import monitoring as m
from cohortlens.plans import requests as r
from tests.oracle import assert_same_rows, duck_rows

TS = pa.timestamp("us", tz="UTC")


def _write(folder, name, table):
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    # Made-up tables shaped to stress hot keys; values carry no meaning.
    folder = str(tmp_path_factory.mktemp("skewed"))
    rng = np.random.default_rng(11)
    n = 200_000
    log_id = np.arange(1, n + 1, dtype=np.int64)
    run_id = np.where(log_id % 3 == 0, 7001, 7002 + log_id % 40).astype(np.int64)
    request_id = (log_id % 50_000).astype(np.int64)
    scored = (1_735_689_600 + rng.integers(0, 3e7, n)) * 1_000_000
    bmi_pred = np.round(rng.integers(0, 3, n) + rng.normal(0, 0.2, n), 3)
    bmi_label = np.where(rng.random(n) < 0.4, np.nan, rng.integers(-1, 3, n)).astype(float)
    bp_pred = rng.normal(130, 15, n)
    bp_label = np.where(rng.random(n) < 0.4, -1, rng.integers(90, 180, n))
    copies = 100_000  # one entry logged again and again
    cols = {
        "log_id": np.concatenate([log_id, np.full(copies, 5, dtype=np.int64)]),
        "request_id": np.concatenate([request_id, np.full(copies, request_id[4])]),
        "run_id": np.concatenate([run_id, np.full(copies, run_id[4])]),
        "scored_at": np.concatenate([scored, np.full(copies, scored[4])]),
        "bp_prediction": np.concatenate([bp_pred, np.full(copies, bp_pred[4])]),
        "bmi_prediction": np.concatenate([bmi_pred, np.full(copies, bmi_pred[4])]),
        "bp_label": np.concatenate([bp_label, np.full(copies, bp_label[4])]),
        "bmi_label": np.concatenate([bmi_label, np.full(copies, bmi_label[4])]),
    }
    _write(
        folder,
        "prediction_log",
        pa.table(
            {
                "log_id": pa.array(cols["log_id"]),
                "request_id": pa.array(cols["request_id"]),
                "run_id": pa.array(cols["run_id"]),
                "scored_at": pa.array(cols["scored_at"], type=pa.int64()).cast(TS),
                "bp_prediction": pa.array(cols["bp_prediction"]),
                "bmi_prediction": pa.array(cols["bmi_prediction"]),
                "bp_label": pa.array(cols["bp_label"], mask=cols["bp_label"] < 0, type=pa.int32()),
                "bmi_label": pa.array(cols["bmi_label"], mask=np.isnan(cols["bmi_label"])),
            }
        ),
    )
    k = 60_000
    rid = np.arange(10, 10 + k, dtype=np.int64) * 1000
    client = np.where(rid % 3 == 0, "kiosk-1", np.char.add("web-", (rid % 997).astype(str)))
    received = (1_735_689_600 + rid // 1000 * 30 - np.where(rng.random(k) < 0.03, rng.integers(4000, 90000, k), 0)) * 1_000_000
    fields = {f: np.where(rng.random(k) < 0.05, "Anonymous", rng.integers(1, 90, k).astype(str)) for f in ("age", "gender", "exercise", "quality", "duration", "stress")}
    hot = 60_000  # one request delivered again and again
    req = {
        "request_id": np.concatenate([rid, np.full(hot, rid[0])]),
        "client_id": np.concatenate([client, np.full(hot, client[0])]),
        "received_at": np.concatenate([received, np.full(hot, received[0])]),
        **{f: np.concatenate([v, np.full(hot, v[0])]) for f, v in fields.items()},
    }
    _write(
        folder,
        "score_requests",
        pa.table(
            {
                "request_id": pa.array(req["request_id"]),
                "client_id": pa.array(req["client_id"]),
                "received_at": pa.array(req["received_at"], type=pa.int64()).cast(TS),
                **{f: pa.array(req[f]) for f in fields},
            }
        ),
    )
    params = pa.StructArray.from_arrays(
        [pa.array([100, 30], pa.int32()), pa.array([None, 5], pa.int32()), pa.array([None, 32], pa.int32()),
         pa.array([None, 0.1]), pa.array([None, 1.0]), pa.array([0.0, None]), pa.array([None, -131597770], pa.int64())],
        ["max_iter", "max_depth", "max_bins", "step_size", "subsampling_rate", "reg_param", "seed"],
    )
    _write(
        folder,
        "model_runs",
        pa.table(
            {
                "run_id": pa.array([7001, 7002], pa.int64()),
                "algorithm": pa.array(["logistic", "gbt"]),
                "trained_at": pa.array([1_740_000_000_000_000, 1_745_000_000_000_000], type=pa.int64()).cast(TS),
                "label_columns": pa.array([["bmi", "bp"]] * 2),
                "feature_columns": pa.array([["age", "gender", "exercise", "quality", "duration", "stress"]] * 2),
                "params": params,
                "notes": pa.array([None, None], pa.string()),
            }
        ),
    )
    return folder


CASES = [
    (m.accuracy_by_run, m.ACCURACY_BY_RUN_SQL),
    (m.confusion_matrix, m.CONFUSION_MATRIX_SQL),
    (m.f1_by_class, m.F1_BY_CLASS_SQL),
    (m.bp_error_by_run, m.BP_ERROR_BY_RUN_SQL),
    (m.latest_prediction_per_request, m.LATEST_PREDICTION_SQL),
    (m.orphan_predictions, m.ORPHAN_PREDICTIONS_SQL),
    (m.run_comparison, m.RUN_COMPARISON_SQL),
    (r.parse_score_requests, r.PARSED_REQUESTS_SQL),
    (r.requests_by_client, r.REQUESTS_BY_CLIENT_SQL),
    (r.late_request_report, r.LATE_REQUEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_keys_give_exact_answers(spark, skewed, job, sql):
    assert_same_rows(job(spark, skewed).collect(), duck_rows(sql, skewed))


@pytest.fixture(scope="module")
def skewed_collections(tmp_path_factory):
    # Made-up collections: one survey document copied 50000 times, one participant with a third of all answers.
    folder = str(tmp_path_factory.mktemp("skewed_docs"))
    rng = np.random.default_rng(5)
    n = 120_000
    ids = np.array([f"{(1735689600 + i * 17):08x}5e{i:014x}" for i in range(n)])
    person = np.where(np.arange(n) % 3 == 0, 42, rng.integers(1, 20_000, n)).astype(np.int64)
    cats = np.array(["Normal", "Obese", "Overweight", "Normal Weight", " normal", None], dtype=object)[rng.integers(0, 6, n)]
    bp = np.array(["120/80", "130 / 85", "n/a", "", "141/90 mmHg", None], dtype=object)[rng.integers(0, 6, n)]
    gender = np.array(["Male", "Female", "M", None], dtype=object)[rng.integers(0, 4, n)]
    copies = 50_000

    def col(values, hot_index=0):
        return np.concatenate([values, np.repeat(values[hot_index : hot_index + 1], copies)])

    ages = rng.integers(18, 80, n).astype(float)
    ages[rng.random(n) < 0.05] = np.nan
    sleep = pa.table(
        {
            "id": pa.array(col(ids)),
            "age": pa.array(col(ages), mask=np.isnan(col(ages)), type=pa.int32()),
            "bmi_category": pa.array(col(cats), type=pa.string()),
            "blood_pressure": pa.array(col(bp), type=pa.string()),
            "daily_steps": pa.array(col(rng.integers(1000, 12000, n)), type=pa.int32()),
            "gender": pa.array(col(gender), type=pa.string()),
            "heart_rate": pa.array(col(rng.integers(55, 95, n)), type=pa.int32()),
            "occupation": pa.array(col(np.array(["Nurse"] * n, dtype=object)), type=pa.string()),
            "person_id": pa.array(col(person)),
            "physical_activity_level": pa.array(col(rng.integers(20, 90, n)), type=pa.int32()),
            "quality_of_sleep": pa.array(col(rng.integers(1, 10, n)), type=pa.int32()),
            "sleep_disorder": pa.array(col(np.array(["None"] * n, dtype=object)), type=pa.string()),
            "sleep_duration": pa.array(col(np.round(rng.uniform(4, 9, n), 1))),
            "stress_level": pa.array(col(rng.integers(1, 10, n)), type=pa.int32()),
        }
    )
    _write(folder, "sleep_survey", sleep)
    h = 30_000
    chol = rng.integers(0, 500, h).astype(float)
    chol[rng.random(h) < 0.05] = np.nan
    heart = pa.table(
        {
            "id": pa.array([f"{(1735689600 + i * 23):08x}5e{i:014x}" for i in range(h)]),
            "age": pa.array(rng.integers(29, 78, h), type=pa.int32()),
            "caa": pa.array(rng.integers(0, 5, h), type=pa.int32()),
            "chol": pa.array(chol, mask=np.isnan(chol), type=pa.int32()),
            "cp": pa.array(rng.integers(0, 4, h), type=pa.int32()),
            "exng": pa.array(rng.integers(0, 3, h), type=pa.int32()),
            "fbs": pa.array(rng.integers(0, 2, h), type=pa.int32()),
            "oldpeak": pa.array(rng.uniform(0, 6, h)),
            "output": pa.array(rng.integers(0, 2, h), type=pa.int32()),
            "restecg": pa.array(rng.integers(0, 3, h), type=pa.int32()),
            "sex": pa.array(rng.integers(0, 2, h), type=pa.int32()),
            "slp": pa.array(rng.integers(0, 3, h), type=pa.int32()),
            "thalachh": pa.array(rng.integers(70, 200, h), type=pa.int32()),
            "thall": pa.array(rng.integers(0, 4, h), type=pa.int32()),
            "trtbps": pa.array(rng.integers(94, 200, h), type=pa.int32()),
        }
    )
    _write(folder, "heart_exam", heart)
    return folder


def _collection_cases():
    from cohortlens.plans import cohort as c
    from cohortlens.plans import quality as q

    return [
        (q.duplicate_documents, q.DUPLICATE_DOCUMENTS_SQL),
        (q.cohort_overview, q.COHORT_OVERVIEW_SQL),
        (q.sleep_document_checks, q.SLEEP_DOCUMENT_CHECKS_SQL),
        (q.repeat_participants, q.REPEAT_PARTICIPANTS_SQL),
        (c.correlation_by_source, c.CORRELATION_BY_SOURCE_SQL),
        (c.bmi_class_counts, c.BMI_CLASS_COUNTS_SQL),
        (c.harmonize_with_source, c.HARMONIZED_WITH_SOURCE_SQL),
    ]


@pytest.mark.parametrize("index", range(7))
def test_hot_documents_give_exact_answers(spark, skewed_collections, index):
    job, sql = _collection_cases()[index]
    assert_same_rows(job(spark, skewed_collections).collect(), duck_rows(sql, skewed_collections))
