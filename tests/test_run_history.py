"""Run-history jobs against their SQL statements, on the regular and the odd export."""

import pytest
from pyspark.sql import functions as F

from flowmetry.operators.run_stats import INSTANCE_KEYS, slowest_tasks
from flowmetry.plans import run_history as rh
from flowmetry.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (rh.task_duration_p95, rh.TASK_DURATION_P95_SQL),
    (rh.queue_time_p95, rh.QUEUE_TIME_P95_SQL),
    (rh.dag_run_duration_p95, rh.DAG_RUN_DURATION_P95_SQL),
    (rh.pool_load, rh.POOL_LOAD_SQL),
    (rh.dag_recovery, rh.DAG_RECOVERY_SQL),
    (rh.task_state_changes, rh.TASK_STATE_CHANGES_SQL),
    (rh.slowest_tasks, rh.SLOWEST_TASKS_SQL),
    (rh.most_failing_dags, rh.MOST_FAILING_DAGS_SQL),
    (rh.retry_counts, rh.RETRY_COUNTS_SQL),
    (rh.duration_stats, rh.DURATION_STATS_SQL),
    (rh.duration_vs_baseline, rh.DURATION_VS_BASELINE_SQL),
    (rh.task_state_distribution, rh.TASK_STATE_DISTRIBUTION_SQL),
    (rh.task_success_rate, rh.TASK_SUCCESS_RATE_SQL),
    (rh.success_rate_bands, rh.SUCCESS_RATE_BANDS_SQL),
    (rh.latest_success_per_dag, rh.LATEST_SUCCESS_PER_DAG_SQL),
    (rh.orphan_task_runs, rh.ORPHAN_TASK_RUNS_SQL),
    (rh.constraint_violations, rh.CONSTRAINT_VIOLATIONS_SQL),
    (rh.failure_alerts_rows, rh.FAILURE_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql)


def test_approx_p95_within_rank_bound(spark, data_root):
    tables = f"{data_root}/sf0.1"
    groups = {}
    for r in read_table(spark, tables, "task_runs").where("duration is not null").distinct().selectExpr("to_date(end_date) d", "dag_id", "duration").collect():
        groups.setdefault((r.d, r.dag_id), []).append(r.duration)
    for r in rh.approx_duration_p95(spark, tables).collect():
        values = sorted(groups.pop((r.day, r.dag_id)))
        wanted = 0.95 * (len(values) - 1)
        assert r.attempts == len(values)
        assert min(abs(i - wanted) for i, v in enumerate(values) if v == r.p95) <= max(0.01 * len(values), abs(round(wanted) - wanted)) + 1e-9
    assert not groups


def test_slowest_tasks_with_a_duration_that_is_no_number(spark):
    rows = [(f"t{i}", float(i)) for i in range(3)] + [("t3", float("nan"))]
    keys = [F.lit("x").alias(c) if c != "task_id" else F.col(c) for c in INSTANCE_KEYS]
    runs = spark.createDataFrame(rows, "task_id string, duration double").select(*keys, "duration", F.lit("success").alias("state"))
    assert [r.task_id for r in slowest_tasks(runs, 3).orderBy("rank").collect()] == ["t3", "t2", "t1"]


@pytest.mark.parametrize("job", [rh.duration_stats, rh.task_duration_p95, rh.dag_run_duration_p95])
def test_percentiles_read_their_table_once(spark, data_root, job):
    """All passes of the result read stored values; none goes back to the table's files."""
    assert job(spark, f"{data_root}/sf0.01").inputFiles() == []
