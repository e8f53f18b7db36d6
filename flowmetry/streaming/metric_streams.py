"""Structured Streaming versions of series alignment, trailing windows and alert transitions.

Sources are folders of landed Parquet files with the ``metric_samples``
schema.  The watermark is taken right after the read, so every arriving row
(whatever it is later filtered to) advances event time.  Aggregations run in
append mode: a window is emitted once the watermark passes its end, and the
file sink records each micro-batch in its log, so a restarted query neither
repeats nor skips output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flowmetry.operators import alerting as A
from flowmetry.operators import series as S

WATERMARK = "1 hour"


def read_samples(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", "true").parquet(source_dir)
            .withWatermark("ts", WATERMARK))


#: Samples of a series over so many seconds are kept as one row of state, and their windows come out together.
CHUNK_SECONDS = 1800


def _window_means(range_seconds: int, step_seconds: int, chunk_seconds: int):
    """For lists of samples, one per series and chunk: mean and number of samples of each window that starts in the chunk."""
    width, step, bins = range_seconds * 1_000_000, step_seconds * 1_000_000, chunk_seconds // step_seconds

    @F.arrow_udf(returnType="array<struct<start_us: bigint, value: double, samples: bigint>>")
    def means(samples: pa.Array, chunk_us: pa.Array) -> pa.Array:
        flat, chunks = samples.flatten(), chunk_us.to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(samples)), samples.value_lengths().to_numpy(zero_copy_only=False))
        at = pc.struct_field(flat, "t").to_numpy(zero_copy_only=False) - chunks[row]
        values = pc.struct_field(flat, "value")
        known, value = values.is_valid().to_numpy(zero_copy_only=False), values.fill_null(0.0).to_numpy(zero_copy_only=False)
        order = np.lexsort((value, known, at, row))  # the last of equal times has the largest value, NaN included
        row, at, known, value = row[order], at[order], known[order], value[order]
        last = np.append((row[1:] != row[:-1]) | (at[1:] != at[:-1]), True)[: len(row)]
        row, at, known, value = row[last], at[last], known[last], value[last]
        size = len(samples) * bins
        total, n_known, n = np.zeros(size), np.zeros(size, np.int64), np.zeros(size, np.int64)
        for back in range(-(-range_seconds // step_seconds)):
            start = at // step - back
            inside = (start >= 0) & (start < bins) & (at < start * step + width)
            place = row[inside] * bins + start[inside]
            total += np.bincount(place, value[inside], size)
            n_known += np.bincount(place, known[inside], size).astype(np.int64)
            n += np.bincount(place, minlength=size)
        used = np.flatnonzero(n)
        mean = pa.array(total[used] / np.maximum(n_known[used], 1), mask=n_known[used] == 0)
        windows = pa.StructArray.from_arrays([pa.array(chunks[used // bins] + used % bins * step), mean, pa.array(n[used])], ["start_us", "value", "samples"])
        ends = np.searchsorted(used, np.arange(len(samples) + 1) * bins)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), windows)

    return means


def window_means(stream: DataFrame, range_seconds: int, step_seconds: int, **keep: Column) -> DataFrame:
    """Per series and window of ``range_seconds``, one every ``step_seconds``: start, mean and number of samples.

    Of a series' samples at one time the largest counts; NaN gauge samples are dropped. A row of state holds a chunk of a
    series with all samples that its windows need, so that the state has far fewer rows than the stream. ``chunk`` carries
    the event time for later steps, ``keep`` names columns that are the same throughout a series.
    """
    chunk = max(CHUNK_SECONDS // step_seconds, 1) * step_seconds
    usable = stream.where(S.is_counter() | ~F.isnan("value")).withColumn("series_key", S.series_key())
    chunks = (usable.groupBy("series_key", F.window("ts", f"{chunk - step_seconds + range_seconds} seconds", f"{chunk} seconds").alias("chunk"))
              .agg(F.collect_list(F.struct(F.unix_micros("ts").alias("t"), "value")).alias("samples"), *(F.first(c).alias(name) for name, c in keep.items())))
    means = _window_means(range_seconds, step_seconds, chunk)
    return chunks.select("series_key", "chunk", *keep, F.inline(means("samples", F.unix_micros("chunk.start"))))


def run_to_sink(df: DataFrame, output_dir: str, checkpoint_dir: str, mode: str = "append") -> None:
    """Process what is present and stop (availableNow), writing Parquet with exactly-once file commits."""
    q = (df.writeStream.outputMode(mode).format("parquet").option("path", output_dir)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def align_reduce_stream(stream: DataFrame, metric: str, period_seconds: int, by: list[str]) -> DataFrame:
    """Mean per series and tumbling window, then the sum across series per window and group."""
    means = window_means(stream.where(F.col("metric") == metric), period_seconds, period_seconds, group_value=S.group_value(by))
    reduced = means.groupBy("chunk", "start_us", "group_value").agg(F.sum("value").alias("value"), F.count("*").alias("series"))
    return reduced.select(F.timestamp_micros("start_us").alias("bucket_start"), "group_value", "value", "series")


def trailing_stream(stream: DataFrame, range_seconds: int = 300, step_seconds: int = 60) -> DataFrame:
    """Per series and sliding window (range, step): window end, mean and sample count."""
    windows = window_means(stream, range_seconds, step_seconds)
    return windows.select("series_key", F.timestamp_micros(F.col("start_us") + range_seconds * 1_000_000).alias("window_end"), F.col("value").alias("avg"), "samples")


TRANSITION_SCHEMA = "series_key string, severity string, ts timestamp, transition string"
STATE_SCHEMA = ("last_us long, last_breach boolean, run_start_us long, fired boolean, step_us long, "
                "held_us array<long>, held_values array<double>")


def _transitions(rules: dict[str, A.Rule]):
    """Apply a series' samples to its alert state in time order.

    A sample is held in the state until the watermark has passed it: until then an earlier one may still arrive.
    """
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rule, series_key = rules[key[0]], key[1]
        last, last_breach, run_start, fired, gap_most, held_us, held_values = (
            state.get if state.exists else (None, False, None, False, None, [], []))
        held = dict(zip(held_us, held_values, strict=True))
        for pdf in batches:
            ts = pd.to_datetime(pdf["ts"], utc=True).dt.tz_convert(None).to_numpy().astype("datetime64[us]").astype("int64")
            for t, v in zip(ts.tolist(), pdf["value"].tolist(), strict=True):
                held[t] = max(v, held.get(t, v))
            if len(pdf) and pd.notna(pdf["step_us"].iloc[0]):
                gap_most = int(pdf["step_us"].iloc[0])
        passed = state.getCurrentWatermarkMs() * 1000
        hold = rule.hold_seconds * 1_000_000
        out = []
        for t in sorted(t for t in held if t <= passed):
            v = held.pop(t)
            breach = (v > rule.threshold) if rule.comparison == ">" else (v < rule.threshold)
            continues = bool(breach and last_breach and last is not None and gap_most is not None and t - last <= gap_most)
            if fired and not continues:
                out.append((t, "resolved"))
                fired = False
            run_start = (run_start if continues else t) if breach else None
            if breach and not fired and t - run_start >= hold:
                out.append((t, "firing"))
                fired = True
            last, last_breach = t, bool(breach)
        state.update((last, last_breach, run_start, fired, gap_most, list(held), list(held.values())))
        if held:
            state.setTimeoutTimestamp(max(min(held) // 1000 + 1, passed // 1000 + 1))
        if out:
            frame = pd.DataFrame(out, columns=["t", "transition"])
            yield pd.DataFrame({"series_key": series_key, "severity": rule.severity,
                                "ts": pd.to_datetime(frame["t"], unit="us", utc=True), "transition": frame["transition"]})
    return step


def alert_transition_stream(stream: DataFrame, steps: DataFrame, rules: list[A.Rule]) -> DataFrame:
    """Firing and resolved transitions per (rule, series), kept as state and applied in time order.

    ``steps`` has each series' scrape step from its stored history (series_key, step_us): a longer gap ends an episode.
    """
    usable = stream.where(~F.isnan("value"))
    matching = F.array(*[F.when((F.col("metric") == r.metric) & S.match_labels(r.equal, r.regex), F.lit(r.name))
                         for r in rules])
    tagged = (usable.select(F.explode(F.filter(matching, lambda x: x.isNotNull())).alias("rule"),
                            S.series_key().alias("series_key"), "ts", "value").join(steps, "series_key", "left"))
    by_name = {r.name: r for r in rules}
    return tagged.groupBy("rule", "series_key").applyInPandasWithState(
        _transitions(by_name), TRANSITION_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def read_transitions(spark: SparkSession, output_dir: str) -> DataFrame:
    """The transitions a stream has written."""
    return spark.read.parquet(output_dir).select("series_key", "severity", "ts", "transition")
