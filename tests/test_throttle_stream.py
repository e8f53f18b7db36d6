"""Notifications sent by a stream, against throttling the whole history at once."""

import datetime as dt
import random

from flowmetry.operators import alerting as A
from flowmetry.operators import series as S
from flowmetry.streaming import metric_streams, throttle_stream

SCHEMA = "metric string, labels map<string,string>, ts timestamp, value double"
START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def made_up_samples():
    """Ten hours of a few series that breach for minutes or hours, with gaps and repeated samples; made up for this test."""
    pick, rows = random.Random(4), []
    for series, metric in enumerate(["task_duration_seconds"] * 3 + ["task_queued_seconds", "dag_schedule_delay_seconds"]):
        high = False
        for minute in range(600):
            high = not high if pick.random() < 0.03 else high
            if pick.random() < 0.98:
                labels = {"task_id": "extract" if series else "load", "n": str(series)}
                rows.append((metric, labels, START + dt.timedelta(minutes=minute), 2000.0 if high else 1.0))
    return rows + rows[100:120]


def test_late_samples_and_a_restart_change_nothing(spark, tmp_path):
    rows = made_up_samples()
    pick = random.Random(5)
    arriving = sorted(rows, key=lambda r: r[2] + dt.timedelta(minutes=pick.randrange(59)))
    arriving.append(("flush", {"a": "b"}, START + dt.timedelta(days=2), 0.0))
    samples = spark.createDataFrame(rows, SCHEMA)
    gaps = S.clean(samples).select("series_key", "ts").collect()
    times = {}
    for r in gaps:
        times.setdefault(r.series_key, []).append(r.ts)
    steps = [(key, int(min(b - a for a, b in zip(sorted(t), sorted(t)[1:])).total_seconds() * 1e6)) for key, t in times.items()]
    known = spark.createDataFrame(steps, "series_key string, step_us bigint")

    counts = []
    half = len(arriving) // 2
    for part in (arriving[:half], arriving[half:]):
        for i in range(0, len(part), 800):
            spark.createDataFrame(part[i : i + 800], SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/source/{len(counts)}-{i:05d}")
        stream = metric_streams.read_samples(spark, f"{tmp_path}/source", samples.schema)
        throttle_stream.send_available(throttle_stream.notification_stream(stream, known, A.NOTIFYING_RULES), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        counts.append(spark.read.schema(throttle_stream.NOTIFICATION_SCHEMA).parquet(f"{tmp_path}/out").count())

    sent = sorted(map(tuple, spark.read.schema(throttle_stream.NOTIFICATION_SCHEMA).parquet(f"{tmp_path}/out").collect()))
    assert sent == sorted(map(tuple, A.throttle(A.firing_samples(samples, A.NOTIFYING_RULES)).collect()))
    assert 0 < counts[0] < counts[1]  # some were sent before the second half arrived
    assert {policy for policy, *_ in sent} == {rule.name for rule in A.NOTIFYING_RULES}


def test_a_sample_at_the_watermark_waits_in_all_series(spark, tmp_path):
    """Two made-up series fire at the very time that the first batch's watermark reaches; the smaller key is named."""
    at = [START, START + dt.timedelta(minutes=5)]
    rows = [("task_queued_seconds", {"n": "b"}, t, 2000.0) for t in at] + [("task_queued_seconds", {"n": "a"}, t, 2000.0) for t in at]
    first = [*rows, ("flush", {"n": "c"}, at[1] + dt.timedelta(hours=1), 0.0)]
    second = [("flush", {"n": "c"}, START + dt.timedelta(days=2), 0.0)]
    for i, part in enumerate((first, second)):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/source/{i}")
    known = spark.createDataFrame([(f'task_queued_seconds{{n="{n}"}}', 300_000_000) for n in "ab"], "series_key string, step_us bigint")
    stream = metric_streams.read_samples(spark, f"{tmp_path}/source", spark.createDataFrame(first, SCHEMA).schema)
    throttle_stream.send_available(throttle_stream.notification_stream(stream, known, A.NOTIFYING_RULES), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    sent = spark.read.schema(throttle_stream.NOTIFICATION_SCHEMA).parquet(f"{tmp_path}/out").collect()
    assert [(r.policy, r.series_key) for r in sent] == [("ExcessiveTaskQueueTime", 'task_queued_seconds{n="a"}')]
