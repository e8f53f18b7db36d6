"""A rule set of threshold, rate, increase and average-over-time rules with hold durations.

A rule selects series, optionally turns their samples into a trailing statistic or one value per period, optionally
combines series (over all, or by labels), and fires once its comparison has held long enough. Rules are plain data.
Every sample is tagged with the rules that watch it, so all rules share the same scans and shuffles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetry.operators import alerting as A
from flowmetry.operators import series as S
from flowmetry.operators.ordered import time_chunk

#: Statistics of the trailing ``range_seconds`` at each sample, by the column that :func:`series.trailing` gives them.
TRAILING = {"rate": "rate", "increase": "increase", "avg_over_time": "avg"}
#: Statistics of whole periods of ``range_seconds``, one value for each series.
PERIODIC = ("period_mean", "period_p95", "period_change", "period_rate")


@dataclass(frozen=True)
class ExprRule:
    name: str
    metric: str
    comparison: str
    threshold: float
    hold_seconds: int
    severity: str
    transform: str = "value"          # value, or one of TRAILING or PERIODIC
    range_seconds: int = 300
    reduce: str | None = None         # None | sum | mean | min
    by: tuple[str, ...] = ()
    equal: dict[str, str] = field(default_factory=dict)
    regex: dict[str, str] = field(default_factory=dict)
    step_seconds: int = 60            # evaluation step of reduced rules
    trigger_count: int = 1            # series that must fire at the same time

    def __hash__(self) -> int:
        return hash(self.name)


# The alert rule set, over this deployment's metric names (seconds, 0-1 utilisation, counters *_total).
# A healthy scheduler beats about once in five seconds, so it counts as stopped below one beat a minute.
RULE_SET = [
    ExprRule("EnvironmentNotHealthy", "environment_healthy", "<", 1.0, 60, "critical"),
    ExprRule("SchedulerNotRunning", "scheduler_heartbeat_total", "<", 1.0 / 60, 300, "critical",
             transform="rate", range_seconds=300),
    ExprRule("WebServerDown", "webserver_health", "<", 1.0, 180, "critical"),
    ExprRule("DatabaseConnectionIssues", "database_health", "<", 1.0, 120, "critical"),
    ExprRule("WorkerPodsEvicted", "worker_pod_evictions_total", ">", 0.0, 0, "warning",
             transform="increase", range_seconds=600),
    ExprRule("DAGParsingTooSlow", "dag_processing_seconds", ">", 30.0, 300, "warning",
             transform="avg_over_time", range_seconds=300),
    ExprRule("CriticalTaskDurationTooLong", "task_duration_seconds", ">", 900.0, 300, "critical",
             regex={"task_id": "extract|transform|load_warehouse"}),
    ExprRule("TaskDurationTooLong", "task_duration_seconds", ">", 600.0, 300, "warning"),
    ExprRule("ExcessiveTaskQueueTime", "task_queued_seconds", ">", 300.0, 300, "warning"),
    ExprRule("CriticalDAGFailure", "dag_failed_total", ">", 0.0, 0, "critical", transform="increase",
             range_seconds=300, regex={"dag_id": "ledger_fanout_load|ledger_export_.*"}),
    ExprRule("HighDAGFailureRate", "dag_failed_total", ">", 3.0, 300, "warning", transform="increase",
             range_seconds=3600, reduce="sum"),
    ExprRule("RepeatedDAGFailures", "dag_failed_total", ">", 2.0, 600, "warning", transform="increase",
             range_seconds=86_400, reduce="sum", by=("dag_id",)),
    ExprRule("DAGScheduleDelay", "dag_schedule_delay_seconds", ">", 900.0, 300, "warning"),
    ExprRule("HighCPUUtilization", "cpu_utilization", ">", 0.8, 600, "warning", reduce="mean", by=("component",)),
    ExprRule("HighMemoryUtilization", "memory_utilization", ">", 0.85, 600, "warning", reduce="mean",
             by=("component",)),
    ExprRule("HighDiskUtilization", "disk_utilization", ">", 0.9, 600, "warning", reduce="mean",
             by=("component",)),
    ExprRule("ProdEnvironmentIssue", "environment_healthy", "<", 1.0, 60, "critical", equal={"environment": "prod"}),
    ExprRule("QAEnvironmentIssue", "environment_healthy", "<", 1.0, 300, "warning", equal={"environment": "qa"}),
    ExprRule("DevEnvironmentIssue", "environment_healthy", "<", 1.0, 600, "info", equal={"environment": "dev"}),
]


def _condition(name: str, metric: str, comparison: str, threshold: float, hold: int, severity: str, period: int, statistic: str,
               combine: str, **more) -> ExprRule:
    return ExprRule(name, metric, comparison, threshold, hold, severity, transform=f"period_{statistic}", range_seconds=period,
                    reduce=combine, step_seconds=period, **more)


_TASK = {"by": ("task_id", "dag_id")}
# The conditions of the notification policies: series are brought to one value per period, then combined.
CONDITIONS = [
    _condition("Environment Not Healthy", "environment_healthy", "<", 1.0, 60, "critical", 60, "mean", "min"),
    _condition("Scheduler Not Running", "scheduler_heartbeat_total", "<", 1.0 / 60, 300, "critical", 60, "rate", "sum"),
    _condition("Worker Pod Evictions", "worker_pod_evictions_total", ">", 0.0, 0, "warning", 300, "rate", "sum"),
    _condition("Web Server Unavailable", "webserver_health", "<", 1.0, 180, "critical", 60, "mean", "min"),
    _condition("Database Connection Issues", "database_health", "<", 1.0, 120, "critical", 60, "mean", "min"),
    _condition("High CPU Utilization", "cpu_utilization", ">", 0.8, 600, "warning", 300, "p95", "mean", by=("component",), trigger_count=3),
    _condition("High Memory Utilization", "memory_utilization", ">", 0.85, 600, "warning", 300, "p95", "mean", by=("component",), trigger_count=3),
    _condition("Critical DAG Failure", "dag_failed_total", ">", 0.0, 0, "critical", 60, "change", "sum", by=("dag_id",),
               regex={"dag_id": "ledger_fanout_load|ledger_export_.*"}),
    _condition("High DAG Failure Rate", "dag_failed_total", ">", 3.0, 300, "warning", 3600, "change", "sum"),
    _condition("Repeated DAG Failures", "dag_failed_total", ">", 2.0, 600, "warning", 86_400, "change", "sum", by=("dag_id",)),
    _condition("DAG Schedule Delay", "dag_schedule_delay_seconds", ">", 900.0, 300, "warning", 300, "p95", "mean", by=("dag_id",)),
    _condition("Critical Task Duration", "task_duration_seconds", ">", 900.0, 300, "critical", 300, "p95", "mean", **_TASK,
               regex={"task_id": "extract|transform|load_warehouse"}),
    _condition("Standard Task Duration", "task_duration_seconds", ">", 600.0, 300, "warning", 300, "p95", "mean", **_TASK),
    _condition("Increasing Duration Trend", "task_duration_seconds", ">", 300.0, 3600, "warning", 3600, "change", "mean", **_TASK, trigger_count=3),
    _condition("Excessive Queue Time", "task_queued_seconds", ">", 300.0, 300, "warning", 300, "p95", "mean", **_TASK),
]


def _setting(rules: list[ExprRule], of: Callable[[ExprRule], object]) -> Column:
    """A setting of the rule named in column ``rule``."""
    return F.create_map(*(F.lit(x) for r in rules for x in (r.name, of(r))))[F.col("rule")]


def _tagged(rows: DataFrame, rules: list[ExprRule], value: Callable[[ExprRule], Column]) -> DataFrame:
    """One row for each sample and rule that watches its series, with the group that the rule combines it into."""
    watching = [F.when((F.col("metric") == r.metric) & S.match_labels(r.equal, r.regex),
                       F.struct(F.lit(r.name).alias("rule"), S.group_value(list(r.by)).alias("grp"), value(r).cast("double").alias("value")))
                for r in rules]
    others = [c for c in rows.columns if c != "value"]
    return rows.select(*others, F.explode(F.array_compact(F.array(*watching))).alias("tag")).select(*others, "tag.*")


def _periodic(cleaned: DataFrame, rules: list[ExprRule]) -> DataFrame:
    """One value for each rule, series and period, at the period's start."""
    before = S.with_contributions(cleaned.where(F.col("metric").isin({r.metric for r in rules})))
    before = before.withColumn("change", F.when(S.is_counter(), F.col("contribution")).otherwise(F.col("value") - F.col("prev_value")))
    tagged = _tagged(before, rules, lambda r: F.col("value" if r.transform in ("period_mean", "period_p95") else "change"))
    kind, width = _setting(rules, lambda r: r.transform), _setting(rules, lambda r: r.range_seconds).cast("long")
    start = F.timestamp_seconds(F.floor(F.unix_micros("ts") / (width * F.lit(1_000_000))) * width)
    periods = tagged.groupBy("rule", "series_key", "grp", start.alias("ts")).agg(
        F.avg("value").alias("mean"), F.percentile(F.when(kind == "period_p95", F.col("value")), 0.95).alias("p95"), F.sum("value").alias("change"))
    value = (F.when(kind == "period_mean", F.col("mean")).when(kind == "period_p95", F.col("p95"))
             .when(kind == "period_change", F.col("change")).otherwise(F.col("change") / width))
    return periods.select("rule", "series_key", "grp", "ts", value.alias("value"))


def rule_values(cleaned: DataFrame, rules: list[ExprRule]) -> DataFrame:
    """What each rule compares: ``rule``, ``series_key``, ``ts`` and ``value``."""
    columns = ["rule", "series_key", "grp", "ts", "value"]
    plain = [r for r in rules if r.transform == "value"]
    periodic = [r for r in rules if r.transform in PERIODIC]
    parts = [_tagged(cleaned, plain, lambda r: F.col("value")).select(*columns)] if plain else []
    ranged = [r for r in rules if r.transform in TRAILING]
    if ranged:
        metrics = sorted({r.metric for r in ranged})
        ranges = F.coalesce(*(F.when(F.col("metric") == m, F.lit(sorted({r.range_seconds for r in ranged if r.metric == m}))) for m in metrics))
        watched = cleaned.where(F.col("metric").isin(metrics))
        trailing = S.trailing(watched, ranges, keep=("labels",), tasks=6 * S.tasks_for(watched))
        trailing = trailing.withColumn("metric", F.substring_index("series_key", "{", 1))
        parts.append(_tagged(trailing, ranged, lambda r: F.when(F.col("range_seconds") == r.range_seconds, F.col(TRAILING[r.transform]))).select(*columns))
    if periodic:
        parts.append(_periodic(cleaned, periodic))
    values = reduce(DataFrame.unionByName, parts).where("value is not null")

    combine, step = _setting(rules, lambda r: r.reduce or ""), _setting(rules, lambda r: r.step_seconds).cast("long")
    at = F.timestamp_seconds(F.floor(F.unix_micros("ts") / (step * F.lit(1_000_000))) * step)
    combined = (values.where(combine != "").groupBy("rule", "series_key", "grp", at.alias("ts")).agg(F.avg("value").alias("value"))
                .groupBy("rule", "grp", "ts").agg(F.sum("value").alias("sum"), F.avg("value").alias("mean"), F.min("value").alias("min")))
    value = F.when(combine == "sum", F.col("sum")).when(combine == "mean", F.col("mean")).otherwise(F.col("min"))
    name = F.concat("rule", F.lit("{"), F.coalesce("grp", F.lit("")), F.lit("}"))
    return values.where(combine == "").drop("grp").unionByName(combined.select("rule", name.alias("series_key"), "ts", value.alias("value")))


SEP = "\u0001"


def evaluate(samples: DataFrame, rules: list[ExprRule]) -> DataFrame:
    """Firing episodes of every rule: rule, severity, series_key, since, until."""
    cleaned = A.clean_for(samples, rules)
    values = rule_values(cleaned, rules)
    keyed = values.select("rule", F.concat("rule", F.lit(SEP), "series_key").alias("series_key"), F.lit("").alias("metric"),
                          F.lit(None).alias("labels"), "ts", "value", time_chunk(F.col("ts")).alias(S.CHUNK))
    keyed = S.spread(keyed, 3 * S.tasks_for(cleaned), "series_key", S.CHUNK)
    threshold = _setting(rules, lambda r: r.threshold)
    breach = F.when(_setting(rules, lambda r: r.comparison) == ">", F.col("value") > threshold).otherwise(F.col("value") < threshold)
    hold = _setting(rules, lambda r: r.hold_seconds).cast("long") * 1_000_000
    fixed_step = F.when(_setting(rules, lambda r: r.reduce or "") != "", _setting(rules, lambda r: r.step_seconds).cast("long") * 1_000_000)
    firing = A.breach_runs(keyed, breach, hold, fixed_step, extra=("rule",)).where("state = 'firing'")
    several = [r.name for r in rules if r.trigger_count > 1]
    if several:
        together = firing.where(F.col("rule").isin(several)).groupBy("rule", "ts").count().where(F.col("count") >= _setting(rules, lambda r: r.trigger_count))
        firing = firing.where(~F.col("rule").isin(several)).unionByName(firing.join(together, ["rule", "ts"], "left_semi").select(*firing.columns))
    episodes = firing.groupBy("rule", "series_key", "run_start").agg(F.min("ts").alias("since"), F.max("ts").alias("until"))
    return episodes.select("rule", _setting(rules, lambda r: r.severity).alias("severity"),
                           F.substring_index("series_key", SEP, -1).alias("series_key"), "since", "until")
