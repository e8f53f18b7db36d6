"""Rule-set evaluation and dashboard panels, checked against the single-purpose jobs."""

import pytest
from pyspark.sql import functions as F

from flowmetry.plans import dashboards as db
from flowmetry.operators import rules
from flowmetry.plans import health, metrics, run_history


PANEL_NAMES = set("""
environment_health_status dag_parsing_time component_health database_query_latency webserver_requests dag_status_distribution
scheduler_heartbeat worker_count cpu_utilization_by_component memory_utilization_by_component disk_utilization_by_component
task_queue_size_by_pool dag_success_rate dag_run_duration_p95 dag_runs_by_state dag_schedule_delay resource_utilization_by_dag
task_success_rate_by_dag task_execution_duration_p95 task_success_rate task_queue_time_p95 task_state_by_type task_retry_counts
task_resource_utilization task_success_rate_by_operator task_performance_stability slowest_tasks most_failing_dags
longest_running_dags failed_dags failed_tasks recent_failures dag_duration_comparison task_duration_comparison
worker_pod_evictions task_failures_by_dag task_successes_by_dag dag_failures_by_dag
""".split())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rule_set_matches_single_rules(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    episodes = db.evaluate_alert_rules(spark, d).cache()
    rules = {r.rule for r in episodes.select("rule").distinct().collect()}
    assert "TaskDurationTooLong" in rules
    got = sorted(map(tuple, episodes.where(F.col("rule") == "TaskDurationTooLong")
                     .select("series_key", "since", "until").collect()))
    want = sorted(map(tuple, metrics.task_duration_alerts(spark, d).where(F.col("severity") == "warning")
                      .select("series_key", "since", "until").collect()))
    assert got == want
    queue = sorted(map(tuple, episodes.where(F.col("rule") == "ExcessiveTaskQueueTime")
                       .select("series_key", "since", "until").collect()))
    assert queue == sorted(map(tuple, metrics.queue_time_alerts(spark, d).select("series_key", "since", "until")
                               .collect()))
    down = sorted(map(tuple, health.component_down_alerts(spark, d).select("rule", "series_key", "since", "until").collect()))
    assert down and down == sorted(map(tuple, episodes.where(F.col("rule").isin("WebServerDown", "DatabaseConnectionIssues"))
                                       .select("rule", "series_key", "since", "until").collect()))
    episodes.unpersist()


def test_conditions_over_whole_periods(spark):
    """Durations of four tasks, made up for this test: three climb by 400 seconds an hour, one stays."""
    rows = [("task_duration_seconds", {"dag_id": "d", "task_id": f"t{i}"}, 3600 * hour, 400.0 * hour if i else 50.0) for i in range(4) for hour in range(4)]
    samples = spark.createDataFrame(rows, "metric string, labels map<string,string>, s long, value double")
    samples = samples.select("metric", "labels", F.timestamp_seconds("s").alias("ts"), "value")
    trend = [r for r in rules.CONDITIONS if r.name == "Increasing Duration Trend"]
    fired = rules.evaluate(samples, trend).select("series_key", F.unix_seconds("since"), F.unix_seconds("until")).collect()
    assert sorted(map(tuple, fired)) == [(f"Increasing Duration Trend{{t{i}|d}}", 7200, 10_800) for i in (1, 2, 3)]
    assert rules.evaluate(samples.where("labels['task_id'] != 't3'"), trend).count() == 0


def test_dashboard_panels(spark, data_root):
    d = f"{data_root}/sf0.1"
    tables = db.dashboard_tables(spark, d).cache()
    per_panel = {r.panel: r["count"] for r in tables.groupBy("panel").count().collect()}
    assert set(per_panel) == PANEL_NAMES
    runs, tasks = (spark.read.parquet(f"{d}/{name}.parquet").distinct().toPandas() for name in ("dag_runs", "task_runs"))
    panel = {name: {r.group_value: r.value for r in tables.where(F.col("panel") == name).collect()}
             for name in ("longest_running_dags", "failed_dags", "failed_tasks", "recent_failures")}
    longest = (runs.end_date - runs.start_date).dt.total_seconds().nlargest(10)
    assert sorted(panel["longest_running_dags"].values()) == pytest.approx(sorted(longest))
    assert sorted(panel["failed_dags"].values()) == sorted(runs[runs.state == "failed"].dag_id.value_counts().head(10))
    assert sorted(panel["failed_tasks"].values()) == sorted(tasks[tasks.state == "failed"].groupby(["dag_id", "task_id"]).size().nlargest(10))
    assert per_panel["recent_failures"] == 20
    load = tables.where("panel = 'resource_utilization_by_dag'").agg(F.max("value"), F.count_distinct("group_value")).first()
    assert load[0] <= 1 and load[1] == 2
    rate = {(r.bucket_start, r.group_value): r.value for r in tables.where(F.col("panel") == "task_success_rate_by_dag")
            .collect()}
    want = {(r.bucket_start, r.group_value): r.success_rate for r in
            run_history.task_success_rate(spark, d).collect()}
    assert rate == pytest.approx(want)
    tables.unpersist()


def test_samples_are_read_for_each_period_not_for_each_panel(spark, data_root, monkeypatch):
    scans = []
    for name in ("align", "counter_increase"):
        def counted(cleaned, *args, whole=getattr(db.S, name)):
            scans.append(args)
            return whole(cleaned, *args)
        monkeypatch.setattr(db.S, name, counted)
    db.dashboard_tables(spark, f"{data_root}/sf0.01")
    assert len(scans) == len(set(scans)) == 5
