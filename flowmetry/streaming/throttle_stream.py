"""Notifications as firing samples arrive, at most one per policy and period.

Two stateful steps follow each other in one stream. The first keeps the breach of each series: it holds samples until the
watermark has reached them, then works through them in time order, so that rows up to the watermark's delay late change
nothing. So all firing samples between two watermarks are passed on in the same batch. The second step keeps one clock per
policy, the time of the last notification sent, and needs to hold nothing else. State and output are committed together
with each batch: a restarted stream neither repeats nor loses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from flowmetry.operators import alerting as A
from flowmetry.operators import series as S

FIRING_SCHEMA = "policy string, ts timestamp, series_key string"
NOTIFICATION_SCHEMA = "policy string, sent_at timestamp, series_key string"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _micros(ts: pd.Series) -> list[int]:
    return pd.to_datetime(ts, utc=True).dt.tz_convert(None).to_numpy().astype("datetime64[us]").astype("int64").tolist()


class FiringSamples(StatefulProcessor):
    """Per rule and series: the samples at which a breach has lasted long enough. Of equal times the larger value counts."""

    def __init__(self, rules: list[A.Rule]) -> None:
        self.rules = {rule.name: rule for rule in rules}

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("state", "last_us bigint, run_start_us bigint, step_us bigint, held_us array<bigint>, held array<double>")

    def _load(self) -> tuple[tuple, dict[int, float]]:
        *memory, held_us, held = self.state.get() if self.state.exists() else (None, None, None, [], [])
        return tuple(memory), dict(zip(held_us, held, strict=True))

    def _store(self, memory: tuple, held: dict[int, float]) -> None:
        self.state.update((*memory, list(held), list(held.values())))

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        (last, run_start, step), held = self._load()
        first = min(held, default=None)
        for pdf in rows:
            known = pdf["step_us"].dropna()
            step = int(known.iloc[0]) if len(known) else step
            for t, value in zip(_micros(pdf["ts"]), pdf["value"].tolist(), strict=True):
                held[t] = max(value, held[t]) if t in held else value
        self._store((last, run_start, step), held)
        if held and min(held) != first:
            self.handle.registerTimer(-(-min(held) // 1000))
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        reached = timerValues.getCurrentWatermarkInMs() * 1000
        memory, held = self._load()
        due = [(t, held.pop(t)) for t in sorted(t for t in held if t <= reached)]
        firing, memory = self.advance(self.rules[key[0]], memory, due)
        self._store(memory, held)
        if held:
            self.handle.registerTimer(-(-min(held) // 1000))
        if firing:
            yield pd.DataFrame({"policy": key[0], "ts": pd.to_datetime(firing, unit="us", utc=True), "series_key": key[1]})

    @staticmethod
    def advance(rule: A.Rule, memory: tuple, due: list[tuple[int, float]]) -> tuple[list[int], tuple]:
        """The firing times among samples in time order, and the new state."""
        (last, run_start, step), firing = memory, []
        for t, value in due:
            if not (value > rule.threshold if rule.comparison == ">" else value < rule.threshold):
                run_start = None
            elif run_start is None or step is None or t - last > step:
                run_start = t
            if run_start is not None and t - run_start >= rule.hold_seconds * 1_000_000:
                firing.append(t)
            last = t
        return firing, (last, run_start, step)

    def close(self) -> None:
        pass


class PolicyClock(StatefulProcessor):
    """Per policy: the firing samples that are sent. Of equal times the smallest series key is named.

    A batch has all firing samples between two watermarks, so they are sent at once.
    """

    def __init__(self, period_seconds: int) -> None:
        self.period_us = period_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("state", "sent_us bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        sent, named, out = self.state.get()[0] if self.state.exists() else None, {}, []
        for pdf in rows:
            for t, series in zip(_micros(pdf["ts"]), pdf["series_key"].tolist(), strict=True):
                if sent is None or t - sent >= self.period_us:
                    named[t] = min(series, named.get(t, series))
        for t in sorted(named):
            if sent is None or t - sent >= self.period_us:
                out.append((key[0], pd.Timestamp(t, unit="us", tz="UTC"), named[t]))
                sent = t
        if out:
            self.state.update((sent,))
            yield pd.DataFrame(out, columns=["policy", "sent_at", "series_key"])

    def close(self) -> None:
        pass


def notification_stream(samples: DataFrame, steps: DataFrame, rules: list[A.Rule], period_seconds: int = 3600) -> DataFrame:
    """The notifications (``policy``, ``sent_at``, ``series_key``) for a stream of samples with a watermark on ``ts``.

    ``steps`` has each series' scrape step from its stored history (series_key, step_us): a longer gap ends a breach.
    """
    matching = F.array(*(F.when((F.col("metric") == r.metric) & S.match_labels(r.equal, r.regex), F.lit(r.name)) for r in rules))
    tagged = samples.where(~F.isnan("value")).select(F.explode(F.array_compact(matching)).alias("rule"), S.series_key().alias("series_key"), "ts", "value")
    firing = tagged.join(steps, "series_key", "left").groupBy("rule", "series_key").transformWithStateInPandas(
        FiringSamples(rules), FIRING_SCHEMA, "Append", "EventTime", eventTimeColumnName="ts")
    return firing.groupBy("policy").transformWithStateInPandas(PolicyClock(period_seconds), NOTIFICATION_SCHEMA, "Append", "EventTime", eventTimeColumnName="sent_at")


def send_available(notifications: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Work through what has arrived and stop, adding the notifications to the Parquet files in ``output_dir``.

    Such steps keep their state in RocksDB; the session's own setting is put back for other streams.
    """
    conf = notifications.sparkSession.conf
    before = conf.get(PROVIDER)
    conf.set(PROVIDER, ROCKSDB)
    try:
        query = (notifications.writeStream.outputMode("append").format("parquet").option("path", output_dir)
                 .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        conf.set(PROVIDER, before)
