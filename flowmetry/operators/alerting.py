"""Alert evaluation over cleaned metric series: sustained breaches, episodes, policies,
routing, notification throttling and incident grouping.

A *breach* is a sample beyond a strict threshold.  A *run* is a sequence of
breaching samples of one series with no gap longer than the series' scrape
step; a sample is ``firing`` once ``ts - run_start >= hold``, ``pending``
before that and ``ok`` when not breaching.  Runs are found with chunked
ordered scans (:mod:`flowmetry.operators.ordered`), so a long-lived or hot
series is processed day by day in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetry.operators import series as S
from flowmetry.operators.ordered import DAY_SECONDS, time_chunk, with_previous, with_running_max
from flowmetry.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Rule:
    """A threshold rule on one metric, optionally restricted by label matchers."""
    name: str
    metric: str
    comparison: str          # '>' or '<', strict
    threshold: float
    hold_seconds: int
    severity: str
    equal: dict[str, str] = field(default_factory=dict)
    regex: dict[str, str] = field(default_factory=dict)
    trigger_count: int = 1   # series that must fire for a policy condition to be met

    def __hash__(self) -> int:
        return hash(self.name)


# The threshold rules on task duration, queue time and schedule delay (seconds, hold 5 minutes).
TASK_DURATION_WARNING = Rule("TaskDurationTooLong", "task_duration_seconds", ">", 600.0, 300, "warning")
TASK_DURATION_CRITICAL = Rule("CriticalTaskDurationTooLong", "task_duration_seconds", ">", 900.0, 300, "critical",
                              regex={"task_id": "extract|transform|load_warehouse"})
QUEUE_TIME_WARNING = Rule("ExcessiveTaskQueueTime", "task_queued_seconds", ">", 300.0, 300, "warning")
SCHEDULE_DELAY_WARNING = Rule("DAGScheduleDelay", "dag_schedule_delay_seconds", ">", 900.0, 300, "warning")

NOTIFYING_RULES = [TASK_DURATION_WARNING, TASK_DURATION_CRITICAL, QUEUE_TIME_WARNING, SCHEDULE_DELAY_WARNING]


def breach_condition(comparison: str, threshold: float):
    if comparison == ">":
        return F.col("value") > F.lit(threshold)
    if comparison == "<":
        return F.col("value") < F.lit(threshold)
    raise ValueError(f"comparison must be '>' or '<', not {comparison!r}")


def series_steps(with_prev: DataFrame) -> DataFrame:
    """Scrape step of each series (its smallest gap between consecutive samples), per (series, chunk).

    The minimum is taken per chunk where the rows already sit, combined per
    series on the small per-chunk table, and handed back per chunk, so the
    sample rows never move for it.
    """
    gap = F.unix_micros("ts") - F.unix_micros("prev_ts")
    per_chunk = with_prev.groupBy("series_key", S.CHUNK).agg(F.min(gap).alias("chunk_step"))
    per_series = per_chunk.groupBy("series_key").agg(F.min("chunk_step").alias("step_us"))
    return per_chunk.join(per_series, "series_key").select("series_key", S.CHUNK, "step_us")


def sustained_breaches(cleaned: DataFrame, comparison: str, threshold: float, hold_seconds: int,
                       step_seconds: int | None = None) -> DataFrame:
    """Per sample: state ok / pending / firing and the start of its breach run.

    ``step_seconds`` fixes the allowed gap; by default each series uses its
    own scrape step.  Output: series_key, metric, labels, ts, value, state,
    run_start (null when ok), chunk, prev_ts.
    """
    fixed = F.lit(None).cast("long") if step_seconds is None else F.lit(step_seconds * 1_000_000)
    return breach_runs(cleaned, breach_condition(comparison, threshold), F.lit(hold_seconds * 1_000_000), fixed)


def breach_runs(cleaned: DataFrame, breach: Column, hold_us: Column, fixed_step_us: Column,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """Sustained-breach states with the breach test, hold and step given as (per-row) columns.

    Rows whose fixed step is null use their series' own scrape step.
    """
    prev = with_previous(cleaned.withColumns({"breach": breach, "hold_us": hold_us, "fixed_step_us": fixed_step_us}),
                         ["series_key"], "ts", ["ts", "breach"], S.CHUNK)
    # The previous-sample table feeds the step table, the run scan and its per-chunk summaries;
    # it is written once to the checkpoint folder (partitioning kept) instead of being recomputed.
    ensure_checkpoint_dir(cleaned.sparkSession)
    prev = prev.checkpoint(eager=True)
    prev = prev.join(series_steps(prev), ["series_key", S.CHUNK], "left")
    step = F.coalesce(F.col("fixed_step_us"), F.col("step_us"))
    gap = F.unix_micros("ts") - F.unix_micros("prev_ts")
    starts = F.col("breach") & (F.col("prev_ts").isNull() | ~F.col("prev_breach") | (gap > step))
    marked = prev.withColumn("start_ts", F.when(starts, F.col("ts")))
    runs = with_running_max(marked, ["series_key"], "ts", "start_ts", S.CHUNK, "last_start")
    run_start = F.when(F.col("breach"), F.col("last_start"))
    held = F.unix_micros("ts") - F.unix_micros(run_start) >= F.col("hold_us")
    state = F.when(~F.col("breach"), "ok").when(held, "firing").otherwise("pending")
    return runs.select("series_key", "metric", "labels", "ts", "value", state.alias("state"),
                       run_start.alias("run_start"), S.CHUNK, "prev_ts", *extra)


def clean_for(samples: DataFrame, rules: list) -> DataFrame:
    """Clean the samples of every metric the rules read, once, and cut the lineage there.

    The result is written to the checkpoint folder, so each rule filters the
    cleaned rows instead of re-shuffling the raw samples, and an executor
    loss recomputes nothing before this point.
    """
    ensure_checkpoint_dir(samples.sparkSession)
    metrics = sorted({r.metric for r in rules})
    return S.clean(S.pick(samples, metrics)).checkpoint(eager=True)


def select_rule(cleaned: DataFrame, rule) -> DataFrame:
    """The cleaned series one rule watches."""
    out = cleaned.where(F.col("metric") == rule.metric)
    if rule.equal or rule.regex:
        out = out.where(S.match_labels(rule.equal, rule.regex))
    return out


def rule_breaches(samples: DataFrame, rule: Rule, cleaned: DataFrame | None = None) -> DataFrame:
    """Sustained-breach states of every series a rule selects (from ``cleaned`` when given)."""
    source = select_rule(cleaned, rule) if cleaned is not None else S.clean(
        S.pick(samples, rule.metric, rule.equal, rule.regex))
    return sustained_breaches(source, rule.comparison, rule.threshold, rule.hold_seconds)


def firing_episodes(breaches: DataFrame, severity: str) -> DataFrame:
    """One row per run that reaches firing: since = first firing ts, until = last firing ts."""
    return (breaches.where(F.col("state") == "firing")
            .groupBy("series_key", "run_start")
            .agg(F.min("ts").alias("since"), F.max("ts").alias("until"),
                 F.first(S.label("environment")).alias("environment"))
            .select("series_key", F.lit("firing").alias("state"), "since",
                    F.lit(severity).alias("severity"), "until", "environment"))


RULE_SEP = "\u0001"


def tagged_breaches(samples: DataFrame, rules: list[Rule]) -> DataFrame:
    """Breach states of several rules in one scan keyed by (rule, series); adds a ``rule`` column.

    Each rule's rows are tagged with its name, threshold, comparison and hold,
    so a rule set costs one set of shuffles instead of one per rule.
    """
    cleaned = clean_for(samples, rules)
    tagged = None
    for rule in rules:
        part = select_rule(cleaned, rule).select(
            F.concat(F.lit(rule.name + RULE_SEP), F.col("series_key")).alias("series_key"),
            "metric", "labels", "ts", "value", S.CHUNK, F.lit(rule.name).alias("rule"),
            F.lit(rule.comparison).alias("cmp"), F.lit(rule.threshold).alias("thr"),
            F.lit(rule.hold_seconds * 1_000_000).cast("long").alias("hold"))
        tagged = part if tagged is None else tagged.unionByName(part)
    breach = F.when(F.col("cmp") == ">", F.col("value") > F.col("thr")).otherwise(F.col("value") < F.col("thr"))
    runs = breach_runs(tagged, breach, F.col("hold"), F.lit(None).cast("long"), extra=("rule",))
    return runs.withColumn("series_key", F.substring_index("series_key", RULE_SEP, -1))


def rule_episodes(samples: DataFrame, rules: list[Rule]) -> DataFrame:
    """Firing episodes of several rules, with the rule name, its severity and the first sample of the breach."""
    severity = F.create_map(*[x for r in rules for x in (F.lit(r.name), F.lit(r.severity))])
    runs = tagged_breaches(samples, rules)
    return (runs.where(F.col("state") == "firing")
            .groupBy("rule", "series_key", "run_start")
            .agg(F.min("ts").alias("since"), F.max("ts").alias("until"),
                 F.first(S.label("environment")).alias("environment"))
            .select("series_key", F.lit("firing").alias("state"), "since",
                    severity[F.col("rule")].alias("severity"), "until", "environment", "rule", "run_start"))


def transitions(breaches: DataFrame) -> DataFrame:
    """'firing' where a run becomes firing; 'resolved' at the first sample after a firing run ends."""
    fired = (breaches.where(F.col("state") == "firing")
             .groupBy("series_key", "run_start")
             .agg(F.min("ts").alias("fire_ts"), F.max("ts").alias("last_ts")))
    firing_rows = fired.select("series_key", F.col("fire_ts").alias("ts"), F.lit("firing").alias("transition"))
    # A sample resolves a run when its previous sample is that run's last one and it is not in the run.
    nxt = breaches.select("series_key", "ts", "prev_ts", F.col("run_start").alias("own_run"))
    resolved = (nxt.join(fired, (nxt.series_key == fired.series_key) & (nxt.prev_ts == fired.last_ts))
                .where(F.col("own_run").isNull() | (F.col("own_run") != F.col("run_start")))
                .select(nxt.series_key, nxt.ts, F.lit("resolved").alias("transition")))
    return firing_rows.unionByName(resolved)


# Severity and notification channels per environment.
ROUTING = [
    ("dev", "WARNING", ["email", "chat_dev"]),
    ("qa", "WARNING", ["email", "chat_qa"]),
    ("prod", "CRITICAL", ["email", "chat_prod", "pager"]),
]


def route(episodes: DataFrame, routing: list[tuple[str, str, list[str]]] = ROUTING) -> DataFrame:
    """One row per alert and channel of its environment; unknown environments get none."""
    spark = episodes.sparkSession
    table = spark.createDataFrame(
        [(env, sev, ch) for env, sev, chans in routing for ch in chans],
        "environment string, severity string, channel string")
    # The routing table has one row per environment and channel: a fixed, tiny side.
    # Alerts of several rules that start at the same sample of a series are one alert to route.
    return (episodes.select("series_key", "since", "environment").distinct()
            .join(F.broadcast(table), "environment")
            .select("series_key", "since", "environment", "severity", "channel"))


def firing_samples(samples: DataFrame, rules: list[Rule]) -> DataFrame:
    """Firing samples of several rules: policy (rule name), ts, series_key; written once to the checkpoint folder."""
    runs = tagged_breaches(samples, rules)
    return (runs.where(F.col("state") == "firing")
            .select(F.col("rule").alias("policy"), "ts", "series_key").checkpoint(eager=True))


THROTTLE_SCHEMA = T.StructType([
    T.StructField("policy", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("series_key", T.StringType()),
])


DAY_US = DAY_SECONDS * 1_000_000
CANDIDATE_SCHEMA = "policy string, day long, entry_us long, exit_us long"
CHOSEN_SCHEMA = "policy string, day long, entry_us long"


def _jumps(t: np.ndarray, gap_us: int) -> np.ndarray:
    """Index of the first timestamp at least ``gap_us`` after each one (len(t) when none)."""
    return np.searchsorted(t, t + gap_us, side="left")


def _day_candidates(pdf: pd.DataFrame, gap_us: int) -> pd.DataFrame:
    """For every possible first notification of a (policy, day), the last one the day then sends.

    A day's first notification is either a firing second within ``gap`` of the
    day's start or the first one after that, so only those entries are kept.
    """
    t = np.sort(pdf["t_us"].unique())
    n = len(t)
    day = int(pdf["day"].iloc[0])
    nxt = _jumps(t, gap_us)
    last = np.arange(n)
    for i in range(n - 1, -1, -1):
        if nxt[i] < n:
            last[i] = last[nxt[i]]
    k = min(int(np.searchsorted(t, day * DAY_US + gap_us, side="left")) + 1, n)
    return pd.DataFrame({"policy": pdf["policy"].iloc[0], "day": day, "entry_us": t[:k], "exit_us": t[last[:k]]})


def _choose_entries(pdf: pd.DataFrame, gap_us: int) -> pd.DataFrame:
    """Per policy, follow the days in order: each day starts at the first entry ``gap`` after the last send."""
    pdf = pdf.sort_values(["day", "entry_us"])
    chosen, last_exit = [], None
    for day, grp in pdf.groupby("day", sort=True):
        entries, exits = grp["entry_us"].to_numpy(), grp["exit_us"].to_numpy()
        i = 0 if last_exit is None else int(np.searchsorted(entries, last_exit + gap_us, side="left"))
        if i < len(entries):
            chosen.append((day, int(entries[i])))
            last_exit = int(exits[i])
    return pd.DataFrame({"policy": pdf["policy"].iloc[0], "day": [d for d, _ in chosen],
                         "entry_us": [e for _, e in chosen]})


def _walk_day(pdf: pd.DataFrame, gap_us: int) -> pd.DataFrame:
    """The notifications of one (policy, day), from its chosen entry."""
    pdf = pdf.sort_values("t_us")
    t = pdf["t_us"].to_numpy()
    nxt = _jumps(t, gap_us)
    j = int(np.searchsorted(t, int(pdf["entry_us"].iloc[0]), side="left"))
    picked = []
    while j < len(t):
        picked.append(j)
        j = int(nxt[j])
    sel = pdf.iloc[picked]
    return pd.DataFrame({"policy": sel["policy"].to_numpy(),
                         "sent_at": pd.to_datetime(sel["t_us"].to_numpy(), unit="us", utc=True),
                         "series_key": sel["series_key"].to_numpy()})


def throttle(firing: DataFrame, period_seconds: int = 3600) -> DataFrame:
    """At most one notification per policy per period, counted from the last one sent.

    Exact and parallel by day: firing samples are reduced to one row per
    (policy, second) with the smallest series key; each (policy, day) finds
    where every possible first notification of the day leads; a pass per
    policy over that small table (days x entries within the first period)
    picks each day's entry; each (policy, day) then lists its notifications.
    The period must not exceed a day.
    """
    if not 0 < period_seconds <= DAY_SECONDS:
        raise ValueError("period_seconds must be between 1 and one day")
    gap_us = period_seconds * 1_000_000
    ensure_checkpoint_dir(firing.sparkSession)
    distinct_ts = (firing.groupBy("policy", "ts").agg(F.min("series_key").alias("series_key"))
                   .select("policy", F.unix_micros("ts").alias("t_us"), "series_key")
                   .withColumn("day", F.floor(F.col("t_us") / F.lit(DAY_US)).cast("long"))
                   .checkpoint(eager=True))
    candidates = distinct_ts.groupBy("policy", "day").applyInPandas(
        lambda pdf: _day_candidates(pdf, gap_us), CANDIDATE_SCHEMA)
    chosen = candidates.groupBy("policy").applyInPandas(lambda pdf: _choose_entries(pdf, gap_us), CHOSEN_SCHEMA)
    return (distinct_ts.join(chosen, ["policy", "day"])
            .groupBy("policy", "day").applyInPandas(lambda pdf: _walk_day(pdf, gap_us), THROTTLE_SCHEMA))


def incidents(firing: DataFrame, close_after_seconds: int = 86_400) -> DataFrame:
    """Group firing samples per policy into incidents split by silences of at least the close time."""
    distinct_ts = (firing.select("policy", "ts").distinct()
                   .withColumn(S.CHUNK, time_chunk(F.col("ts"), DAY_SECONDS)))
    prev = with_previous(distinct_ts, ["policy"], "ts", ["ts"], S.CHUNK)
    gap = F.unix_micros("ts") - F.unix_micros("prev_ts")
    opens = prev.withColumn("open_ts", F.when(F.col("prev_ts").isNull() | (gap >= close_after_seconds * 1_000_000),
                                              F.col("ts")))
    sessions = with_running_max(opens, ["policy"], "ts", "open_ts", S.CHUNK, "opened_at").select(
        "policy", "ts", "opened_at")
    grouped = (firing.join(sessions, ["policy", "ts"])
               .groupBy("policy", "opened_at")
               .agg(F.max("ts").alias("last_firing_at"), F.count("*").alias("firing_samples"),
                    F.countDistinct("series_key").alias("series")))
    return grouped.select("policy", "opened_at", "last_firing_at",
                          (F.col("last_firing_at") + F.expr(f"INTERVAL {close_after_seconds} SECONDS")).alias("closed_at"),
                          "firing_samples", "series")


def policy_state(samples: DataFrame, conditions: list[Rule], period_seconds: int) -> DataFrame:
    """Per bucket and condition: firing series, whether the condition is met, whether the policy fires.

    Buckets are those in which the condition's series have samples.
    """
    needed = F.create_map(*[x for r in conditions for x in (F.lit(r.name), F.lit(r.trigger_count))])
    runs = tagged_breaches(samples, conditions)
    per = (runs.groupBy(S.bucket_start(F.col("ts"), period_seconds).alias("bucket_start"), F.col("rule").alias("condition"))
           .agg(F.countDistinct(F.when(F.col("state") == "firing", F.col("series_key"))).alias("firing_series"))
           .withColumn("met", F.col("firing_series") >= needed[F.col("condition")]))
    # One row per (bucket, condition): the window is over the small aggregated table.
    return per.withColumn("policy_firing", F.max(F.col("met").cast("int")).over(
        Window.partitionBy("bucket_start")) == 1)
