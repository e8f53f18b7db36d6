"""Labelled metric series: selection, de-duplication, alignment, reduction, counters and ranges.

A series is one ``(metric, labels)`` pair, named by its *series key*
``metric{name="value",...}`` with labels sorted by name.  Cleaning keeps one
sample per series and timestamp (the larger value) and drops NaN gauge
samples.  The cleaned frame is hash-partitioned by ``(series_key, chunk)``
where ``chunk`` is the UTC day of the sample: later per-series work groups by
keys that include both, so it reuses that partitioning instead of
shuffling again, and no series is ever gathered whole into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetry.operators.ordered import DAY_SECONDS, time_chunk, with_previous

CHUNK = "chunk"


def series_key(metric: Column | str = "metric", labels: Column | str = "labels") -> Column:
    """``metric{k1="v1",k2="v2"}`` with labels sorted by name."""
    m = F.col(metric) if isinstance(metric, str) else metric
    lab = F.col(labels) if isinstance(labels, str) else labels
    pairs = F.transform(F.array_sort(F.map_entries(lab)),
                        lambda e: F.concat(e["key"], F.lit('="'), e["value"], F.lit('"')))
    return F.concat(m, F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def is_counter(metric: Column | str = "metric") -> Column:
    """Counters are the metrics whose name ends in ``_total``."""
    m = F.col(metric) if isinstance(metric, str) else metric
    return m.endswith("_total")


def label(name: str, labels: str = "labels") -> Column:
    """Value of one label (null when absent)."""
    return F.col(labels)[name]


def bucket_start(ts: Column, period_seconds: int) -> Column:
    width = period_seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)).cast("long") * F.lit(width))


def match_labels(equal: dict[str, str] | None = None, regex: dict[str, str] | None = None) -> Column:
    """Label equality and whole-string regular-expression matchers; an absent label reads as ''."""
    cond = F.lit(True)
    for k, v in (equal or {}).items():
        cond = cond & (F.coalesce(label(k), F.lit("")) == F.lit(v))
    for k, pat in (regex or {}).items():
        cond = cond & F.coalesce(label(k), F.lit("")).rlike(f"^(?:{pat})$")
    return cond


def pick(samples: DataFrame, metrics: list[str] | str | None = None,
         equal: dict[str, str] | None = None, regex: dict[str, str] | None = None) -> DataFrame:
    """Filter raw samples by metric name(s) and label matchers (the metric filter reaches the scan)."""
    out = samples
    if metrics is not None:
        names = [metrics] if isinstance(metrics, str) else list(metrics)
        out = out.where(F.col("metric").isin(names))
    if equal or regex:
        out = out.where(match_labels(equal, regex))
    return out


#: About as many samples go to one task, so that a longer history makes more tasks and no larger ones.
TASK_SAMPLES = 500_000


def tasks_for(samples: DataFrame) -> int:
    return math.ceil(samples.count() / TASK_SAMPLES)


def spread(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` to ``tasks`` tasks, or to as many as the session has for a shuffle if these are more."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys) if tasks > usual else rows.repartition(*keys)


def clean(samples: DataFrame, chunk_seconds: int = DAY_SECONDS) -> DataFrame:
    """One sample per (series, ts): larger value wins; NaN gauge samples dropped.

    Output columns: series_key, metric, labels, ts, value, chunk; partitioned
    by (series_key, chunk).
    """
    usable = samples.where(is_counter() | ~F.isnan("value"))
    keyed = spread(usable.select("metric", "labels", "ts", "value",
                                 series_key().alias("series_key"),
                                 time_chunk(F.col("ts"), chunk_seconds).alias(CHUNK)),
                   tasks_for(samples), "series_key", CHUNK)
    return (keyed.groupBy("series_key", CHUNK, "ts")
            .agg(F.first("metric").alias("metric"), F.first("labels").alias("labels"),
                 F.max("value").alias("value"))
            .select("series_key", "metric", "labels", "ts", "value", CHUNK))


def _bucket_keys(period_seconds: int) -> list[str]:
    """Grouping keys that keep the (series_key, chunk) partitioning when a bucket fits in a day."""
    return ["series_key", CHUNK] if DAY_SECONDS % period_seconds == 0 else ["series_key"]


def select_series(cleaned: DataFrame, copy: tuple[str, str] | None = None) -> DataFrame:
    """Kept samples with the optional copied label (``copy = (source label, new name)``)."""
    cols = ["series_key", "ts", "value"]
    if copy:
        return cleaned.select(*cols, label(copy[0]).alias(copy[1]))
    return cleaned.select(*cols)


def align(cleaned: DataFrame, period_seconds: int, aligner: str = "mean") -> DataFrame:
    """One point per series and ``[start, start + period)`` bucket: mean, sum or exact p95.

    Output: series_key, metric, labels, bucket_start, value, samples.  A
    bucket holds at most period / scrape-step samples, so the exact p95 of one
    bucket is small and bounded.
    """
    aggs = {"mean": F.avg("value"), "sum": F.sum("value"),
            "p95": F.percentile("value", 0.95)}
    if aligner not in aggs:
        raise ValueError(f"unknown aligner {aligner!r}")
    keys = _bucket_keys(period_seconds)
    out = (cleaned.groupBy(*keys, bucket_start(F.col("ts"), period_seconds).alias("bucket_start"))
           .agg(F.first("metric").alias("metric"), F.first("labels").alias("labels"),
                aggs[aligner].alias("value"), F.count("*").alias("samples")))
    return out.drop(CHUNK) if CHUNK in keys else out


def group_value(by: list[str]) -> Column:
    """Group label value(s): '' overall, the label for one, labels joined by '|' for several."""
    if not by:
        return F.lit("")
    if len(by) == 1:
        return label(by[0])
    return F.concat_ws("|", *[F.coalesce(label(b), F.lit("")) for b in by])


def reduce(aligned: DataFrame, reducer: str = "sum", by: list[str] | None = None) -> DataFrame:
    """Combine aligned series per bucket and group: sum, mean or min; ``series`` counts inputs."""
    aggs = {"sum": F.sum("value"), "mean": F.avg("value"), "min": F.min("value")}
    if reducer not in aggs:
        raise ValueError(f"unknown reducer {reducer!r}")
    return (aligned.groupBy("bucket_start", group_value(by or []).alias("group_value"))
            .agg(aggs[reducer].alias("value"), F.count("*").alias("series")))


def with_contributions(cleaned: DataFrame) -> DataFrame:
    """Add prev_ts, prev_value and the reset-safe counter contribution of each sample.

    The first sample of a series contributes nothing (null); a drop is a reset,
    so the sample contributes its own value.
    """
    prev = with_previous(cleaned, ["series_key"], "ts", ["ts", "value"], CHUNK)
    contrib = (F.when(F.col("prev_value").isNull(), F.lit(None).cast("double"))
               .when(F.col("value") < F.col("prev_value"), F.col("value"))
               .otherwise(F.col("value") - F.col("prev_value")))
    return prev.withColumn("contribution", contrib)


def counter_increase(cleaned: DataFrame, period_seconds: int) -> DataFrame:
    """Increase and per-second rate per counter series and bucket (no extrapolation)."""
    counters = with_contributions(cleaned.where(is_counter()))
    keys = _bucket_keys(period_seconds)
    out = (counters.where(F.col("contribution").isNotNull())
           .groupBy(*keys, bucket_start(F.col("ts"), period_seconds).alias("bucket_start"))
           .agg(F.sum("contribution").alias("increase")))
    return out.select("series_key", "bucket_start", "increase",
                      (F.col("increase") / F.lit(float(period_seconds))).alias("rate"))


def _finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) < float("inf"))


def trailing(cleaned: DataFrame, range_seconds: int | Column, keep: tuple[str, ...] = (), tasks: int = 1) -> DataFrame:
    """Per sample, over the series' samples in ``(t - r, t]``: increase, rate (counters) and mean.

    ``range_seconds`` may be a column with an array of ranges; the result then has a row for each, named in
    ``range_seconds``. Every sample enters a running sum at its time and leaves it a range later, so the work doesn't
    depend on the range. What a counter gained since its previous sample leaves with that previous one. The sums start
    anew each day: samples still within the range at midnight enter the next day's sums then, so no day waits for
    another and rounding doesn't build up. A NaN or infinite value makes the results NaN while it is in the range.
    ``tasks`` is the least number of tasks for the sums, for long histories.
    """
    day = F.lit(DAY_SECONDS * 1_000_000)
    several = isinstance(range_seconds, Column)
    ranges = range_seconds if several else F.array(F.lit(range_seconds))
    base = with_contributions(cleaned).select("series_key", "metric", *keep, F.unix_micros("ts").alias("t"), F.unix_micros("prev_ts").alias("prev_t"),
                                              "value", "contribution", F.explode(ranges.cast("array<bigint>")).alias("range_seconds"))
    width = F.col("range_seconds") * 1_000_000
    gained = F.coalesce("contribution", F.lit(0.0))
    base = base.withColumns({"leaves": F.col("t") + width, "gain_leaves": F.coalesce(F.col("prev_t") + width, F.col("t")), "gained": gained})

    def event(at: Column, sign: int, value: Column | bool, gain: Column | bool, own: bool = False) -> Column:
        """A change of the running sums by this sample's value, its gain or both."""
        def counts(of: str, when: Column | bool) -> list[Column]:
            when, usable = F.lit(when) if isinstance(when, bool) else when, _finite(F.col(of))
            return [F.when(when & usable, sign * F.col(of)).otherwise(0.0).alias(f"d_{of}"), F.when(when & ~usable, sign).otherwise(0).alias(f"odd_{of}")]
        return F.struct(F.floor(at / day).alias("day"), at.alias("at"), F.when(F.lit(value), sign).otherwise(0).alias("n"), *counts("value", value), *counts("gained", gain), F.lit(own).alias("own"))

    first, last = F.floor(F.col("t") / day), F.floor(F.col("leaves") / day)
    midnights = F.when(last > first, F.transform(F.sequence(first + 1, last), lambda d: event(d * day, 1, True, F.col("gain_leaves") >= d * day))).otherwise(F.array())
    lasts = (F.col("gain_leaves") > F.col("t")) & (F.col("gained") != 0)
    events = F.concat(F.array(event(F.col("t"), 1, True, F.col("gain_leaves") > F.col("t"), own=True), event(F.col("leaves"), -1, True, False)), midnights,
                      F.when(lasts, F.array(event(F.col("gain_leaves"), -1, False, True))).otherwise(F.array()))
    changes = base.select("series_key", "range_seconds", *(F.col(c) for c in ("metric", *keep)), F.inline(events))
    changes = spread(changes, tasks, "series_key", "range_seconds", "day")
    upto = Window.partitionBy("series_key", "range_seconds", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {c: F.sum(c).over(upto) for c in ("n", "d_value", "odd_value", "d_gained", "odd_gained")}
    now = changes.select("series_key", "range_seconds", "metric", *keep, "at", "own", *(total.alias(c) for c, total in sums.items())).where("own")
    increase = F.when(is_counter(), F.when(F.col("odd_gained") > 0, float("nan")).otherwise(F.col("d_gained")))
    mean = F.when(F.col("odd_value") > 0, float("nan")).otherwise(F.col("d_value") / F.col("n"))
    return now.select("series_key", *keep, F.timestamp_micros("at").alias("ts"), increase.alias("increase"), (increase / F.col("range_seconds")).alias("rate"), mean.alias("avg"),
                      *(["range_seconds"] if several else []))


def top_series(cleaned: DataFrame, k: int) -> DataFrame:
    """Every sample of the ``k`` series with the highest maximum (ties by series key), with rank."""
    peaks = cleaned.groupBy("series_key").agg(F.max("value").alias("peak"))
    order = [F.col("peak").desc(), F.col("series_key").asc()]
    top = (peaks.orderBy(*order).limit(k)
           .select("series_key", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")))
    # ``top`` holds at most k rows, so broadcasting it is bounded by the parameter.
    return cleaned.join(F.broadcast(top), "series_key").select("series_key", "ts", "value", "rank")


def utilisation(cleaned: DataFrame, period_seconds: int = 3600) -> DataFrame:
    """Mean utilisation per bucket, environment, component and metric."""
    return (cleaned.groupBy(bucket_start(F.col("ts"), period_seconds).alias("bucket_start"),
                            label("environment").alias("environment"),
                            label("component").alias("component"), "metric")
            .agg(F.avg("value").alias("mean_value")))


def series_ratio(numerator: DataFrame, denominator: DataFrame, scale: float = 100.0) -> DataFrame:
    """Ratio of two reduced series on matching bucket and group, e.g. successes over finished attempts."""
    n = numerator.select("bucket_start", "group_value", F.col("value").alias("num"))
    d = denominator.select("bucket_start", "group_value", F.col("value").alias("den"))
    joined = n.join(d, ["bucket_start", "group_value"], "full_outer")
    return joined.select("bucket_start", "group_value", "num", "den",
                         (F.try_divide(F.col("num"), F.col("den")) * F.lit(scale)).alias("ratio"))
