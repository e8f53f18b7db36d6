"""Trailing ranges against summing each sample's range anew, on made-up series."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from flowmetry.operators import series as S

START = dt.datetime(2026, 1, 1, 22, tzinfo=dt.timezone.utc)
SCHEMA = "metric string, labels map<string,string>, ts timestamp, value double"


def made_up_series():
    """A counter that restarts at times and a gauge, over three days, with gaps, and one counter sample that is no number."""
    pick, rows, total = random.Random(3), [], 0.0
    for minute in range(0, 4000, 7):
        if pick.random() < 0.9:
            total = 0.0 if pick.random() < 0.02 else total + pick.choice((0, 0, 1, 2.5))
            at = START + dt.timedelta(minutes=minute)
            rows += [("runs_total", {"a": "1"}, at, float("nan") if minute == 2100 else total), ("load", {"a": "1"}, at, pick.random() * 1e4)]
    return rows + [("runs_total", {"a": "1"}, START + dt.timedelta(minutes=2100), float("nan"))]


def summed_anew(rows, seconds):
    result = {}
    for metric in ("runs_total", "load"):
        samples = sorted({r[2]: r[3] for r in rows if r[0] == metric}.items())
        gains = [0.0] + [b if b < a or math.isnan(a) and not math.isnan(b) else b - a for (_, a), (_, b) in zip(samples, samples[1:])]
        for i, (t, _) in enumerate(samples):
            inside = [k for k in range(i + 1) if samples[k][0] > t - dt.timedelta(seconds=seconds)]
            result[metric, t.replace(tzinfo=None)] = (sum(gains[k] for k in inside[1:]) if metric == "runs_total" else None, sum(samples[k][1] for k in inside) / len(inside))
    return result


def same(a, b):
    return a is b is None or math.isnan(a) and math.isnan(b) or math.isclose(a, b, abs_tol=1e-6)


@pytest.mark.parametrize("seconds", [60, 420, 3600, 86_400, 100_000])
def test_equals_summing_anew(spark, seconds):
    rows = made_up_series()
    found = S.trailing(S.clean(spark.createDataFrame(rows, SCHEMA)), seconds).collect()
    expected = summed_anew(rows, seconds)
    assert len(found) == len(expected)
    for r in found:
        increase, mean = expected[r.series_key.split("{")[0], r.ts]
        assert same(r.increase, increase) and same(r.avg, mean) and same(r.rate, None if increase is None else increase / seconds)


def test_several_ranges_share_one_scan(spark):
    cleaned = S.clean(spark.createDataFrame(made_up_series(), SCHEMA))
    together = S.trailing(cleaned, F.lit([420, 3600]))
    for seconds in (420, 3600):
        alone = {(r.series_key, r.ts): (r.increase, r.avg) for r in S.trailing(cleaned, seconds).collect()}
        found = {(r.series_key, r.ts): (r.increase, r.avg) for r in together.where(F.col("range_seconds") == seconds).collect()}
        assert found.keys() == alone.keys() and all(same(x, y) for key in alone for x, y in zip(found[key], alone[key]))


def test_longer_histories_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(S, "TASK_SAMPLES", 50)
    samples = spark.createDataFrame(made_up_series(), SCHEMA)
    tasks = S.tasks_for(samples)
    assert tasks > 15 and S.clean(samples).rdd.getNumPartitions() == tasks
    assert S.trailing(S.clean(samples), 420, tasks=3 * tasks).rdd.getNumPartitions() == 3 * tasks
