"""The tables behind the monitoring dashboards, and the evaluation of the whole alert rule set.

Every panel is a named DataFrame plan over the run tables or the metric
samples, shaped as (panel, bucket_start, group_value, value) so that all
panels stack into one long table.  Top lists carry their rank in
``bucket_start``-free rows (bucket_start null, the item in group_value).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmetry.operators import rules as RU
from flowmetry.operators import run_stats as RS
from flowmetry.operators import series as S
from flowmetry.operators.quantiles import exact_percentile
from flowmetry.plans.run_history import BASELINE_WINDOW, CURRENT_WINDOW
from flowmetry.session import ensure_checkpoint_dir
from flowmetry.sources.tables import read_table

PANEL_COLUMNS = ["panel", "bucket_start", "group_value", "value"]
HOUR, DAY, FIVE_MIN = 3600, 86_400, 300


@dataclass(frozen=True)
class Panel:
    name: str
    build: Callable[[dict], DataFrame]   # gets {"aligned", "increases", "task_runs", "dag_runs"}


def _shape(df: DataFrame, name: str, bucket, group, value) -> DataFrame:
    return df.select(F.lit(name).alias("panel"), F.lit(None).cast("timestamp").alias("bucket_start")
                     if bucket is None else bucket.cast("timestamp").alias("bucket_start"),
                     group.cast("string").alias("group_value"), value.cast("double").alias("value"))


#: What the panels read of the samples, by period and aligner; panels with the same period share one table.
ALIGNED = {
    (HOUR, "mean"): ["environment_healthy", "webserver_health", "database_health", "cpu_utilization", "memory_utilization",
                     "disk_utilization", "dag_schedule_delay_seconds"],
    (FIVE_MIN, "mean"): ["dag_processing_seconds", "cpu_utilization", "memory_utilization"],
    (FIVE_MIN, "p95"): ["database_query_latency_seconds"],
}
INCREASES = {
    HOUR: ["worker_pod_evictions_total", "task_failed_total", "task_success_total", "dag_failed_total"],
    FIVE_MIN: ["webserver_requests_total", "scheduler_heartbeat_total"],
}
PANEL_METRICS = sorted({m for metrics in (*ALIGNED.values(), *INCREASES.values()) for m in metrics})


def _labelled_increase(cleaned: DataFrame, period: int) -> DataFrame:
    """Increase and rate of each counter, with its metric and labels."""
    counters = S.pick(cleaned, INCREASES[period])
    series = counters.select("series_key", "metric", "labels").dropDuplicates(["series_key"])
    return S.counter_increase(counters, period).join(series, "series_key")


def _gauge(metric: str, period: int, reducer: str, by: list[str], aligner: str = "mean"):
    def build(t):
        red = S.reduce(S.pick(t["aligned"][period, aligner], metric), reducer, by)
        return _shape(red, metric, F.col("bucket_start"), F.col("group_value"), F.col("value"))
    return build


def _counter(metric: str, period: int, by: list[str]):
    def build(t):
        labelled = S.pick(t["increases"][period], metric)
        red = labelled.groupBy("bucket_start", S.group_value(by).alias("g")).agg(F.sum("rate").alias("v"))
        return _shape(red, metric, F.col("bucket_start"), F.col("g"), F.col("v"))
    return build


def _rate(grouping: str):
    def build(t):
        r = RS.success_rate(t["task_runs"], DAY, grouping)
        return _shape(r, "", F.col("bucket_start"), F.col("group_value"), F.col("success_rate"))
    return build


def _dag_states(t):
    c = t["dag_runs"].groupBy(RS.bucket_start(F.col("execution_date"), DAY).alias("b"), "state").count()
    return _shape(c, "", F.col("b"), F.col("state"), F.col("count"))


def _dag_success(t):
    runs = t["dag_runs"].where(F.col("state").isin("success", "failed"))
    r = runs.groupBy(RS.bucket_start(F.col("execution_date"), DAY).alias("b")).agg(
        (F.count_if(F.col("state") == "success") / F.count("*") * 100.0).alias("v"))
    return _shape(r, "", F.col("b"), F.lit(""), F.col("v"))


def _dag_duration_p95(t):
    runs = t["dag_runs"].where(F.col("end_date").isNotNull() & F.col("start_date").isNotNull())
    d = runs.select(F.to_date("execution_date").alias("day"), "dag_id",
                    RS.seconds_between(F.col("start_date"), F.col("end_date")).alias("secs"))
    p = exact_percentile(d, ["day", "dag_id"], "secs", 0.95)
    return _shape(p, "", F.col("day"), F.col("dag_id"), F.col("p"))


def _task_p95(t):
    p = RS.daily_duration_p95(t["task_runs"])
    return _shape(p, "", F.col("day"), F.col("dag_id"), F.col("p95"))


def _queue_p95(t):
    p = RS.daily_queue_p95(t["task_runs"])
    return _shape(p, "", F.col("day"), F.col("pool"), F.col("p95"))


def _queue_size(t):
    q = t["task_runs"].groupBy(RS.bucket_start(F.col("queued_at"), HOUR).alias("b"), "pool").count()
    return _shape(q, "", F.col("b"), F.col("pool"), F.col("count"))


def _state_by_type(t):
    c = t["task_runs"].dropDuplicates().groupBy(F.concat_ws("|", "operator", "state").alias("g")).count()
    return _shape(c, "", None, F.col("g"), F.col("count"))


def _retries(t):
    r = RS.retry_counts(t["task_runs"])
    return _shape(r, "", F.col("day"), F.col("dag_id"), F.col("retries"))


def _stability(t):
    s = (t["task_runs"].where(F.col("duration").isNotNull()).dropDuplicates()
         .groupBy(F.to_date("end_date").alias("day"), "dag_id").agg(F.stddev_samp("duration").alias("sd")))
    return _shape(s, "", F.col("day"), F.col("dag_id"), F.col("sd"))


def _slowest(t):
    top = RS.slowest_tasks(t["task_runs"], 10)
    return _shape(top, "", None, F.concat_ws("|", "rank", "dag_id", "task_id", "run_id"), F.col("duration"))


def _most_failing(t):
    top = RS.most_failing_dags(t["dag_runs"], 10)
    return _shape(top, "", None, F.concat_ws("|", "rank", "dag_id"), F.col("failure_pct"))


def _worker_count(t):
    c = (S.pick(t["aligned"][HOUR, "mean"], "cpu_utilization", {"component": "worker"})
         .groupBy(F.col("bucket_start").alias("b"))
         .agg(F.countDistinct(S.label("instance")).alias("n")))
    return _shape(c, "", F.col("b"), F.lit(""), F.col("n"))


def _by_metric(metrics: list[str], period: int, equal: dict | None = None):
    """The mean of several gauges side by side, each a group."""
    def build(t):
        aligned = S.pick(t["aligned"][period, "mean"], metrics, equal)
        means = aligned.groupBy("bucket_start", "metric").agg(F.avg("value").alias("v"))
        return _shape(means, "", F.col("bucket_start"), F.col("metric"), F.col("v"))
    return build


def _top(rows: DataFrame, value: str, names: list[str], k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest value, named by their rank and ``names``."""
    order = [F.col(value).desc(), *names]
    top = rows.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return _shape(top, "", None, F.concat_ws("|", "rank", *names), F.col(value))


def _run_seconds(t) -> DataFrame:
    return t["dag_runs"].withColumn("duration", RS.seconds_between(F.col("start_date"), F.col("end_date"))).where("duration is not null")


def _longest_dags(t):
    return _top(_run_seconds(t), "duration", ["dag_id", "run_id"])


def _failed_dags(t):
    return _top(t["dag_runs"].where("state = 'failed'").groupBy("dag_id").count(), "count", ["dag_id"])


def _failed_tasks(t):
    return _top(t["task_runs"].where("state = 'failed'").groupBy("dag_id", "task_id").count(), "count", ["dag_id", "task_id"])


def _recent_failures(t):
    failed = t["task_runs"].where("state = 'failed' and end_date is not null")
    latest = failed.orderBy(F.col("end_date").desc(), *RS.INSTANCE_KEYS, "try_number").limit(20)
    return _shape(latest, "", F.col("end_date"), F.concat_ws("|", "dag_id", "task_id", "run_id"), F.col("try_number"))


def _dag_change(t):
    runs = _run_seconds(t).withColumn("task_id", F.lit(""))
    change = RS.duration_vs_baseline(runs, BASELINE_WINDOW, CURRENT_WINDOW)
    return _shape(change, "", None, F.col("dag_id"), F.col("pct_change"))


def _task_change(t):
    change = RS.duration_vs_baseline(t["task_runs"], BASELINE_WINDOW, CURRENT_WINDOW)
    return _shape(change, "", None, F.concat_ws("|", "dag_id", "task_id"), F.col("pct_change"))


WORKER_GAUGES = ["cpu_utilization", "memory_utilization"]

PANELS = [
    Panel("environment_health_status", _gauge("environment_healthy", HOUR, "min", ["environment"])),
    Panel("dag_parsing_time", _gauge("dag_processing_seconds", FIVE_MIN, "mean", [])),
    Panel("component_health", _by_metric(["environment_healthy", "webserver_health", "database_health"], HOUR)),
    Panel("database_query_latency", _gauge("database_query_latency_seconds", FIVE_MIN, "mean", ["environment"], "p95")),
    Panel("webserver_requests", _counter("webserver_requests_total", FIVE_MIN, ["status_code"])),
    Panel("dag_status_distribution", _dag_states),
    Panel("scheduler_heartbeat", _counter("scheduler_heartbeat_total", FIVE_MIN, ["environment"])),
    Panel("worker_count", _worker_count),
    Panel("cpu_utilization_by_component", _gauge("cpu_utilization", HOUR, "mean", ["component"])),
    Panel("memory_utilization_by_component", _gauge("memory_utilization", HOUR, "mean", ["component"])),
    Panel("disk_utilization_by_component", _gauge("disk_utilization", HOUR, "mean", ["component"])),
    Panel("task_queue_size_by_pool", _queue_size),
    Panel("dag_success_rate", _dag_success),
    Panel("dag_run_duration_p95", _dag_duration_p95),
    Panel("dag_runs_by_state", _dag_states),
    Panel("dag_schedule_delay", _gauge("dag_schedule_delay_seconds", HOUR, "mean", ["dag_id"])),
    # Workers are shared, so their load is not split by pipeline or task.
    Panel("resource_utilization_by_dag", _by_metric(WORKER_GAUGES, HOUR, {"component": "worker"})),
    Panel("task_success_rate_by_dag", _rate("dag_id")),
    Panel("task_execution_duration_p95", _task_p95),
    Panel("task_success_rate", _rate("overall")),
    Panel("task_queue_time_p95", _queue_p95),
    Panel("task_state_by_type", _state_by_type),
    Panel("task_retry_counts", _retries),
    Panel("task_resource_utilization", _by_metric(WORKER_GAUGES, FIVE_MIN, {"component": "worker"})),
    Panel("task_success_rate_by_operator", _rate("operator")),
    Panel("task_performance_stability", _stability),
    Panel("slowest_tasks", _slowest),
    Panel("most_failing_dags", _most_failing),
    Panel("longest_running_dags", _longest_dags),
    Panel("failed_dags", _failed_dags),
    Panel("failed_tasks", _failed_tasks),
    Panel("recent_failures", _recent_failures),
    Panel("dag_duration_comparison", _dag_change),
    Panel("task_duration_comparison", _task_change),
    Panel("worker_pod_evictions", _counter("worker_pod_evictions_total", HOUR, ["environment"])),
    Panel("task_failures_by_dag", _counter("task_failed_total", HOUR, ["dag_id"])),
    Panel("task_successes_by_dag", _counter("task_success_total", HOUR, ["dag_id"])),
    Panel("dag_failures_by_dag", _counter("dag_failed_total", HOUR, ["dag_id"])),
]


def _all_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples").unionByName(read_table(spark, tables_dir, "health_samples"))


def dashboard_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel's table stacked into (panel, bucket_start, group_value, value)."""
    ensure_checkpoint_dir(spark)
    samples = _all_samples(spark, tables_dir)
    # The samples are cleaned once and then read once for each period, not for each panel: what the panels
    # read is as small as their periods are long. The task attempts are de-duplicated once.
    cleaned = S.clean(S.pick(samples, PANEL_METRICS)).checkpoint(eager=True)
    t = {"aligned": {(period, aligner): S.align(S.pick(cleaned, metrics), period, aligner).checkpoint(eager=True)
                     for (period, aligner), metrics in ALIGNED.items()},
         "increases": {period: _labelled_increase(cleaned, period).checkpoint(eager=True) for period in INCREASES},
         "task_runs": read_table(spark, tables_dir, "task_runs").dropDuplicates().checkpoint(eager=True),
         "dag_runs": read_table(spark, tables_dir, "dag_runs")}
    out = None
    for p in PANELS:
        df = p.build(t).withColumn("panel", F.lit(p.name)).select(*PANEL_COLUMNS)
        out = df if out is None else out.unionByName(df)
    return out


def evaluate_alert_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firing episodes of all alert rules and policy conditions, over the metric and health samples."""
    return RU.evaluate(_all_samples(spark, tables_dir), RU.RULE_SET + RU.CONDITIONS)
