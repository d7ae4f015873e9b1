"""The error alarm equals a plain loop over days, whatever batches the log comes in."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from cohortlens import schemas
from cohortlens.plans import streams
from cohortlens.sources import tables
from cohortlens.streaming import error_alarm
from tests.conftest import data_dir


def plain_alarms(rows: list) -> dict:
    days: dict = defaultdict(lambda: defaultdict(list))
    for r in {r.log_id: r for r in rows}.values():
        if r.bp_prediction is not None and np.isfinite(r.bp_prediction) and r.bp_label is not None:
            days[r.run_id][r.scored_at.date()].append(abs(r.bp_prediction - r.bp_label))
    found = {}
    for run, by_day in days.items():
        first, excess, peak, alarm, baseline = [], 0.0, 0.0, None, None
        for day in sorted(by_day):
            if baseline is None:
                first += by_day[day]
                if len(first) >= 500:
                    baseline = sum(first) / len(first)
            elif baseline:
                excess = max(0.0, excess + sum(error / baseline - 1.1 for error in by_day[day]))
                peak = max(peak, excess)
                if excess > 50 and alarm is None:
                    alarm = day
        entries = sum(map(len, by_day.values()))
        found[run] = (entries, baseline, peak if baseline else None, alarm)
    return found


def assert_equal(got: list, want: dict) -> None:
    assert {r.run_id for r in got} == set(want) and len(got) == len(want)
    for r in got:
        entries, baseline, peak, alarm = want[r.run_id]
        assert (r.entries, r.alarm_day) == (entries, alarm)
        assert r.baseline == pytest.approx(baseline) and r.peak == pytest.approx(peak, abs=1e-6)


def test_given_log(spark):
    for base in (data_dir("0.001"), data_dir("0.01")):
        assert_equal(streams.prediction_error_alarm(spark, base).collect(), plain_alarms(tables.prediction_log(spark, base).collect()))


def test_rise_is_found_in_any_batches_and_after_a_restart(spark, scratch):
    """A made-up log: run 1 gets worse for good, run 2 for a week, run 3 is exact, run 4 is new."""
    pick, start, rows = np.random.default_rng(5), dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc), []
    for run, daily in ((1, 60), (2, 60), (3, 60), (4, 5)):
        for day in range(60):
            scale = {1: 10 + 8 * (day > 30), 2: 10 + 4 * (30 < day < 37), 3: 0}.get(run, 10)
            for _ in range(daily):
                at = start + dt.timedelta(days=day, seconds=int(pick.integers(86_400)))
                rows.append((len(rows), 1, run, at, 120 + float(pick.normal(0, scale) if scale else 0), 1.0, 120, None))
    rows += [(len(rows), 1, 1, start, float("nan"), 1.0, 120, None), (len(rows) + 1, 1, 1, start, None, 1.0, 120, None), *rows[:500]]
    log = spark.createDataFrame(rows, schemas.PREDICTION_LOG)
    want = plain_alarms(log.collect())
    assert want[1][3] and not want[3][1] and want[4][1] is None
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    parts = log.repartition(6).randomSplit([0.5, 0.5], seed=2)
    parts[0].write.parquet(landing)
    error_alarm.update(spark, landing, out, files_per_batch=2)
    parts[1].write.mode("append").parquet(landing)
    assert_equal(error_alarm.update(spark, landing, out, files_per_batch=4).collect(), want)
    assert_equal(error_alarm.update(spark, landing, out).collect(), want)
