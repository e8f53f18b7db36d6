"""Jobs over the run-history export: percentiles, top lists, retries, rates and integrity checks.

Each job takes a session and the folder holding the exported tables, reads
only the columns it needs, and returns a lazy DataFrame.  The ``*_SQL``
constants state the same results as plain SQL over the tables (views named
after them); the test suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmetry.operators import run_stats
from flowmetry.sources.tables import read_table

# Windows compared by duration_vs_baseline: January against March 2026.
BASELINE_WINDOW = ("2026-01-01 00:00:00", "2026-02-01 00:00:00")
CURRENT_WINDOW = ("2026-03-01 00:00:00", "2026-04-01 00:00:00")


def task_duration_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily exact p95 of attempt duration per pipeline."""
    return run_stats.daily_duration_p95(read_table(spark, tables_dir, "task_runs"))


TASK_DURATION_P95_SQL = """
SELECT CAST(end_date AS DATE) AS day, dag_id,
       quantile_cont(duration, 0.95) AS p95, count(*) AS attempts
FROM (SELECT DISTINCT * FROM task_runs WHERE duration IS NOT NULL)
GROUP BY ALL
"""


def approx_duration_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based daily p95 of duration per pipeline, for histories too large for exact ranks."""
    return run_stats.approx_daily_duration_p95(read_table(spark, tables_dir, "task_runs"))


def dag_run_duration_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily exact p95 of run duration per pipeline."""
    return run_stats.daily_run_duration_p95(read_table(spark, tables_dir, "dag_runs"))


DAG_RUN_DURATION_P95_SQL = """
SELECT CAST(end_date AS DATE) AS day, dag_id,
       quantile_cont((epoch_us(end_date) - epoch_us(start_date)) / 1e6, 0.95) AS p95, count(*) AS runs
FROM dag_runs WHERE start_date IS NOT NULL AND end_date IS NOT NULL GROUP BY ALL
"""


def pool_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly peak and mean of running and queued attempts per pool, for sizing the pools."""
    return run_stats.hourly_pool_load(read_table(spark, tables_dir, "task_runs"))


POOL_LOAD_SQL = """
WITH t AS (SELECT DISTINCT * FROM task_runs),
s AS (SELECT pool, 'running' AS kind, epoch_us(start_date) AS b, epoch_us(end_date) AS e FROM t
      UNION ALL SELECT pool, 'queued', epoch_us(queued_at), epoch_us(start_date) FROM t),
h AS (SELECT pool, kind, b, e, unnest(range(b // 3600000000, (e - 1) // 3600000000 + 1)) AS h FROM s WHERE b < e),
c AS (SELECT pool, kind, h, greatest(b, h * 3600000000) AS b, least(e, (h + 1) * 3600000000) AS e FROM h),
n AS (SELECT x.pool, x.kind, x.h, x.b, count(*) AS n
      FROM (SELECT DISTINCT pool, kind, h, b FROM c) x JOIN c y ON x.pool = y.pool AND x.kind = y.kind AND x.h = y.h AND y.b <= x.b AND x.b < y.e
      GROUP BY ALL),
p AS (SELECT pool, h, coalesce(max(n) FILTER (WHERE kind = 'running'), 0) AS peak_running,
             coalesce(max(n) FILTER (WHERE kind = 'queued'), 0) AS peak_queued FROM n GROUP BY ALL),
m AS (SELECT pool, h, coalesce(sum(e - b) FILTER (WHERE kind = 'running'), 0) / 3600000000 AS mean_running,
             coalesce(sum(e - b) FILTER (WHERE kind = 'queued'), 0) / 3600000000 AS mean_queued FROM c GROUP BY ALL)
SELECT make_timestamp(CAST(h * 3600000000 AS BIGINT)) AS hour, pool, peak_running, peak_queued, mean_running, mean_queued
FROM p JOIN m USING (pool, h)
"""


def queue_time_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily exact p95 of queue time per pool."""
    return run_stats.daily_queue_p95(read_table(spark, tables_dir, "task_runs"))


QUEUE_TIME_P95_SQL = """
SELECT CAST(start_date AS DATE) AS day, pool,
       quantile_cont((epoch_us(start_date) - epoch_us(queued_at)) / 1e6, 0.95) AS p95,
       count(*) AS attempts
FROM (SELECT DISTINCT * FROM task_runs WHERE queued_at IS NOT NULL AND start_date IS NOT NULL)
GROUP BY ALL
"""


def slowest_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten longest successful attempts."""
    return run_stats.slowest_tasks(read_table(spark, tables_dir, "task_runs"), 10)


SLOWEST_TASKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY duration DESC, dag_id, task_id, run_id, map_index) AS INTEGER) AS rank,
       dag_id, task_id, run_id, map_index, duration
FROM (SELECT DISTINCT * FROM task_runs WHERE state = 'success' AND duration IS NOT NULL)
ORDER BY rank LIMIT 10
"""


def most_failing_dags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pipelines with the most failed runs."""
    return run_stats.most_failing_dags(read_table(spark, tables_dir, "dag_runs"), 10)


MOST_FAILING_DAGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY failed_runs DESC, dag_id) AS INTEGER) AS rank,
       dag_id, failed_runs, total_runs, failed_runs * 100.0 / total_runs AS failure_pct
FROM (SELECT dag_id, count(*) FILTER (WHERE state = 'failed') AS failed_runs, count(*) AS total_runs
      FROM dag_runs GROUP BY dag_id)
WHERE failed_runs > 0
ORDER BY rank LIMIT 10
"""


def retry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pipeline and day: instances, retried instances and retries spent."""
    return run_stats.retry_counts(read_table(spark, tables_dir, "task_runs"))


RETRY_COUNTS_SQL = """
SELECT day, dag_id, count(*) AS instances,
       count(*) FILTER (WHERE max_try > 1) AS retried_instances,
       CAST(coalesce(sum(max_try - 1), 0) AS BIGINT) AS retries
FROM (SELECT CAST(execution_date AS DATE) AS day, dag_id, task_id, run_id, map_index, max(try_number) AS max_try
      FROM task_runs GROUP BY ALL)
GROUP BY day, dag_id
"""


def duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task duration statistics."""
    return run_stats.duration_stats(read_table(spark, tables_dir, "task_runs"))


DURATION_STATS_SQL = """
SELECT dag_id, task_id, count(*) AS n, avg(duration) AS mean, quantile_cont(duration, 0.5) AS median,
       min(duration) AS min, max(duration) AS max,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(duration) END AS stddev
FROM (SELECT DISTINCT * FROM task_runs WHERE duration IS NOT NULL)
GROUP BY dag_id, task_id
"""


def duration_vs_baseline(spark: SparkSession, tables_dir: str,
                         baseline: tuple[str, str] = BASELINE_WINDOW,
                         current: tuple[str, str] = CURRENT_WINDOW) -> DataFrame:
    """Per task change of mean duration, current window against baseline window."""
    return run_stats.duration_vs_baseline(read_table(spark, tables_dir, "task_runs"), baseline, current)


DURATION_VS_BASELINE_SQL = """
WITH a AS (SELECT DISTINCT * FROM task_runs WHERE duration IS NOT NULL),
b AS (SELECT dag_id, task_id, avg(duration) AS baseline_mean FROM a
      WHERE start_date >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND start_date < TIMESTAMPTZ '2026-02-01 00:00:00+00'
      GROUP BY ALL),
c AS (SELECT dag_id, task_id, avg(duration) AS current_mean FROM a
      WHERE start_date >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND start_date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
      GROUP BY ALL)
SELECT dag_id, task_id, baseline_mean, current_mean, current_mean - baseline_mean AS difference,
       (current_mean - baseline_mean) / nullif(baseline_mean, 0) * 100 AS pct_change,
       coalesce((current_mean - baseline_mean) / nullif(baseline_mean, 0) * 100 <= 10, false) AS passed
FROM b JOIN c USING (dag_id, task_id)
"""


def task_state_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt counts and shares per environment and state."""
    return run_stats.state_distribution(read_table(spark, tables_dir, "task_runs"))


TASK_STATE_DISTRIBUTION_SQL = """
SELECT environment, state, count(*) AS attempts,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY environment) AS share_pct
FROM (SELECT DISTINCT * FROM task_runs) GROUP BY environment, state
"""


def task_success_rate(spark: SparkSession, tables_dir: str, period_seconds: int = 86_400,
                      grouping: str = "dag_id") -> DataFrame:
    """Daily success rate of finished attempts per pipeline (grouping and period are parameters)."""
    return run_stats.success_rate(read_table(spark, tables_dir, "task_runs"), period_seconds, grouping)


TASK_SUCCESS_RATE_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(end_date) / 86400000000) AS BIGINT) * 86400000000) AS bucket_start,
       dag_id AS group_value,
       count(*) FILTER (WHERE state = 'success') AS successes,
       count(*) FILTER (WHERE state = 'failed') AS failures,
       count(*) FILTER (WHERE state = 'success') * 100.0 / count(*) AS success_rate
FROM (SELECT DISTINCT * FROM task_runs WHERE state IN ('success', 'failed') AND end_date IS NOT NULL)
GROUP BY ALL
"""


def success_rate_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily success-rate colour band per pipeline."""
    return run_stats.success_rate_bands(read_table(spark, tables_dir, "task_runs"))


SUCCESS_RATE_BANDS_SQL = f"""
SELECT bucket_start, group_value AS dag_id, success_rate,
       CASE WHEN success_rate >= 99 THEN 'GREEN' WHEN success_rate >= 95 THEN 'YELLOW' ELSE 'RED' END AS band
FROM ({TASK_SUCCESS_RATE_SQL})
"""


def latest_success_per_dag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent successful run of each pipeline."""
    return run_stats.latest_success_per_dag(read_table(spark, tables_dir, "dag_runs"))


LATEST_SUCCESS_PER_DAG_SQL = """
SELECT dag_id, id, run_id, execution_date, end_date FROM (
  SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY execution_date DESC, id DESC) AS rn
  FROM dag_runs WHERE state = 'success') WHERE rn = 1
"""


def orphan_task_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task attempts whose run is missing from the run table."""
    return run_stats.orphan_task_runs(read_table(spark, tables_dir, "task_runs"),
                                      read_table(spark, tables_dir, "dag_runs"))


ORPHAN_TASK_RUNS_SQL = """
SELECT t.dag_id, t.run_id, count(*) AS orphan_rows
FROM task_runs t
WHERE t.dag_id IS NOT NULL AND t.run_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dag_runs d WHERE d.dag_id = t.dag_id AND d.run_id = t.run_id)
GROUP BY t.dag_id, t.run_id
"""


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared key, unique and not-null constraint violations of the run tables."""
    return run_stats.constraint_violations(read_table(spark, tables_dir, "dag_runs"),
                                           read_table(spark, tables_dir, "task_runs"))


CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'dag_runs' AS table_name, 'pk_dag_runs' AS constraint_name, CAST(id AS VARCHAR) AS key_value,
       count(*) AS violations FROM dag_runs GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'dag_runs', 'uq_dag_runs_run', concat_ws('|', dag_id, run_id), count(*)
FROM dag_runs GROUP BY dag_id, run_id HAVING count(*) > 1
UNION ALL
SELECT 'task_runs', 'pk_task_runs', concat_ws('|', dag_id, task_id, run_id, map_index, try_number), count(*)
FROM task_runs GROUP BY dag_id, task_id, run_id, map_index, try_number HAVING count(*) > 1
UNION ALL
SELECT * FROM (
  SELECT 'dag_runs', 'nn_dag_runs_' || c, c, n FROM (
    SELECT unnest(['dag_id', 'run_id', 'state']) AS c,
           unnest([count(*) FILTER (WHERE dag_id IS NULL), count(*) FILTER (WHERE run_id IS NULL),
                   count(*) FILTER (WHERE state IS NULL)]) AS n FROM dag_runs)
  UNION ALL
  SELECT 'task_runs', 'nn_task_runs_' || c, c, n FROM (
    SELECT unnest(['dag_id', 'run_id', 'state']) AS c,
           unnest([count(*) FILTER (WHERE dag_id IS NULL), count(*) FILTER (WHERE run_id IS NULL),
                   count(*) FILTER (WHERE state IS NULL)]) AS n FROM task_runs))
WHERE n > 0
"""


def failure_alerts_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert records for failed attempts (without writing them anywhere)."""
    return run_stats.failure_alerts(read_table(spark, tables_dir, "task_runs"))


FAILURE_ALERTS_SQL = """
SELECT dag_id, task_id, run_id, try_number, 'ERROR' AS level, 2 AS level_rank,
       'Alert: ERROR in ' || dag_id || '.' || task_id AS subject,
       CASE WHEN length(t) > 2000 THEN substr(t, 1, 2000) || '...[truncated]' ELSE t END AS exception_text,
       'alert_error' AS metric_name, coalesce(end_date, recorded_at) AS alert_time
FROM (SELECT *, 'task failed after ' || try_number || ' of ' || max_tries || ' tries on '
                || coalesce(hostname, 'unknown') AS t
      FROM (SELECT DISTINCT * FROM task_runs WHERE state = 'failed'))
"""


def dag_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each pipeline stayed broken: its streaks of failed runs and the successes that ended them."""
    return run_stats.dag_recovery(read_table(spark, tables_dir, "dag_runs"))


DAG_RECOVERY_SQL = """
WITH r AS (SELECT *, count(*) FILTER (WHERE state = 'success') OVER (PARTITION BY dag_id ORDER BY execution_date, id) AS successes
           FROM dag_runs WHERE state IN ('success', 'failed')),
f AS (SELECT dag_id, successes, arg_min(id, (execution_date, id)) AS first_failed_id, min(execution_date) AS failed_from, count(*) AS failed_runs
      FROM r WHERE state = 'failed' GROUP BY dag_id, successes)
SELECT f.dag_id, first_failed_id, failed_from, failed_runs, s.id AS recovered_id, epoch_us(s.end_date - b.end_date) / 1e6 AS recovery_seconds
FROM f JOIN r b ON b.id = first_failed_id
LEFT JOIN r s ON s.state = 'success' AND s.dag_id = f.dag_id AND s.successes = f.successes + 1
"""


def task_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily change feed of the task history: instances that are new or changed in each day's export."""
    return run_stats.task_state_changes(read_table(spark, tables_dir, "task_runs"))


TASK_STATE_CHANGES_SQL = """
WITH r AS (SELECT dag_id, task_id, run_id, map_index, try_number, recorded_at, state, end_date,
                  CASE WHEN CAST(duration AS VARCHAR) NOT LIKE '%nan' THEN duration END AS duration FROM task_runs),
d AS (SELECT DISTINCT dag_id, task_id, run_id, map_index, CAST(recorded_at AS DATE) AS day FROM r),
o AS (SELECT d.day, r.* FROM d JOIN r USING (dag_id, task_id, run_id, map_index) WHERE CAST(r.recorded_at AS DATE) <= d.day
      QUALIFY row_number() OVER (PARTITION BY dag_id, task_id, run_id, map_index, d.day
        ORDER BY try_number DESC NULLS LAST, recorded_at DESC, state IS NOT NULL DESC, end_date DESC NULLS LAST, duration DESC NULLS LAST, state DESC NULLS LAST) = 1),
p AS (SELECT *, lag(try_number) OVER w AS previous_try_number, lag(state) OVER w AS previous_state, lag(end_date) OVER w AS pe,
             lag(duration) OVER w AS pd, row_number() OVER w AS n
      FROM o WINDOW w AS (PARTITION BY dag_id, task_id, run_id, map_index ORDER BY day))
SELECT day, dag_id, task_id, run_id, map_index, CASE WHEN n = 1 THEN 'added' ELSE 'changed' END AS change,
       try_number, state, end_date, duration, previous_try_number, previous_state
FROM p WHERE n = 1 OR try_number IS DISTINCT FROM previous_try_number OR state IS DISTINCT FROM previous_state
          OR end_date IS DISTINCT FROM pe OR duration IS DISTINCT FROM pd
"""
