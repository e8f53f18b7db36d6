"""The day-parallel throttle equals a plain greedy pass, on hand-built edge cases and random rows."""

import datetime as dt
import random

from flowmetry.operators.alerting import throttle

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def greedy(rows, gap):
    out = []
    for policy in sorted({p for p, _, _ in rows}):
        best = {}
        for p, ts, key in rows:
            if p == policy and (ts not in best or key < best[ts]):
                best[ts] = key
        last = None
        for ts in sorted(best):
            if last is None or (ts - last).total_seconds() >= gap:
                out.append((policy, ts, best[ts]))
                last = ts
    return sorted(out)


def run(spark, rows, gap=3600):
    df = spark.createDataFrame(rows, "policy string, ts timestamp, series_key string")
    got = [(r.policy, r.sent_at.replace(tzinfo=dt.timezone.utc) if r.sent_at.tzinfo is None else r.sent_at,
            r.series_key) for r in throttle(df, gap).collect()]
    return sorted((p, t.astimezone(dt.timezone.utc), k) for p, t, k in got)


def test_edge_cases(spark):
    s = dt.timedelta(seconds=1)
    rows = [
        ("a", T0, "k2"), ("a", T0, "k1"),                      # tie at one second: smallest key
        ("a", T0 + 3599 * s, "k1"),                            # inside the period
        ("a", T0 + 3600 * s, "k3"),                            # exactly one period later: sent
        ("a", T0 + dt.timedelta(hours=23, minutes=59), "k1"),  # late in the day
        ("a", T0 + dt.timedelta(days=1, seconds=30), "k1"),    # next day, within the period of the last send
        ("a", T0 + dt.timedelta(days=1, minutes=59, seconds=1), "k1"),
        ("a", T0 + dt.timedelta(days=5, hours=3), "k9"),       # after a long silence
        ("b", T0 + dt.timedelta(hours=5), "z"),
    ]
    assert run(spark, rows) == greedy(rows, 3600)


def test_random_rows(spark):
    rng = random.Random(7)
    rows = [(rng.choice("pq"), T0 + dt.timedelta(seconds=rng.randrange(0, 4 * 86400)), f"s{rng.randrange(5)}")
            for _ in range(3000)]
    assert run(spark, rows, 3600) == greedy(rows, 3600)
    assert run(spark, rows, 600) == greedy(rows, 600)
