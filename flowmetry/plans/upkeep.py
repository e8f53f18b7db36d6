"""Table upkeep jobs: snapshots, restores, retention, schema evolution, cascading purges,
copies, keyed merges, catalog descriptions, readiness checks and user SQL.

Jobs that change a table write it as a new version below the run's scratch
folder and return what the new version holds, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.operators import checks as CK
from flowmetry.operators import keyed_tables, run_stats
from flowmetry.operators import snapshots as SN
from flowmetry.operators import tables as TB
from flowmetry.session import scratch_dir
from flowmetry.sinks.writers import append_rows
from flowmetry.sources.tables import read_table

SNAPSHOT_TABLES = ["dag_runs", "task_runs", "config_entries"]
SNAPSHOT_ENV, SNAPSHOT_TYPE = "prod", "full"
RETENTION_NOW = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
NEAREST_DATES = [dt.date(2026, 1, 1), dt.date(2026, 1, 20), dt.date(2026, 2, 14), dt.date(2026, 3, 3),
                 dt.date(2026, 4, 30)]
PURGE_CUTOFF = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
COPY_COLUMNS = ["dag_id", "task_id", "run_id", "map_index", "try_number", "end_date"]
DESCRIBED_TABLES = ["dag_runs", "task_runs", "metric_samples", "config_entries"]
ROW_COUNT_CHECKS = [
    CK.RowCountCheck("dag_runs", "state = 'success'", 1),
    CK.RowCountCheck("task_runs", "state = 'failed'", 5),
    CK.RowCountCheck("sync_rows", "origin = 'database' AND status IS NOT NULL", 100),
]
VALUE_CHECKS = [
    CK.ValueCheck("latest_run_state", "SELECT state FROM dag_runs ORDER BY execution_date DESC, id DESC LIMIT 1",
                  "success", True),
    CK.ValueCheck("first_run_type", "SELECT run_type FROM dag_runs ORDER BY id LIMIT 1", "sched", False),
    CK.ValueCheck("runs_present", "SELECT CAST(count(*) > 0 AS STRING) FROM dag_runs", "true", True),
    CK.ValueCheck("no_negative_ids", "SELECT id FROM dag_runs WHERE id < 0 ORDER BY id LIMIT 1", None, True),
]
RUN_SQL = ("SELECT t.dag_id, count(*) AS failed_attempts, count(DISTINCT t.run_id) AS failed_runs "
           "FROM task_runs t JOIN dag_runs d ON t.dag_id = d.dag_id AND t.run_id = d.run_id "
           "WHERE t.state = :state AND d.environment = :env GROUP BY t.dag_id")
RUN_SQL_ARGS = {"state": "failed", "env": "prod"}
STATEMENTS = [
    "CREATE OR REPLACE TEMPORARY VIEW finished AS "
    "SELECT * FROM task_runs WHERE state IN ('success', 'failed') AND end_date IS NOT NULL",
    "CREATE OR REPLACE TEMPORARY VIEW per_run AS "
    "SELECT dag_id, run_id, count_if(state = 'failed') AS failed, count(*) AS attempts FROM finished GROUP BY 1, 2",
    "SELECT r.dag_id, r.state AS run_state, sum(p.failed) AS failed_attempts, sum(p.attempts) AS attempts "
    "FROM dag_runs r JOIN per_run p ON r.dag_id = p.dag_id AND r.run_id = p.run_id GROUP BY 1, 2",
]


def _register(spark: SparkSession, tables_dir: str, names: list[str]) -> None:
    for n in names:
        read_table(spark, tables_dir, n).createOrReplaceTempView(n)


def _snapshot(spark, tables_dir, root, now=None) -> tuple[str, DataFrame]:
    now = now or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    tables = {n: read_table(spark, tables_dir, n) for n in SNAPSHOT_TABLES}
    manifest = SN.snapshot(spark, tables, root, SNAPSHOT_ENV, SNAPSHOT_TYPE, now)
    return f"{root}/{SN.backup_id(SNAPSHOT_ENV, SNAPSHOT_TYPE, now)}", manifest


def snapshot_tables(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                    root: str | None = None) -> DataFrame:
    """Snapshot the run tables and settings; returns the manifest written beside the data."""
    return _snapshot(spark, tables_dir, root or scratch_dir(spark, "snapshots"), now)[1]


def restore_snapshot(spark: SparkSession, tables_dir: str, tables: list[str] | None = None,
                     dry_run: bool = False, critical: list[str] | None = None) -> DataFrame:
    """Snapshot the tables, restore them into a fresh target and verify the counts."""
    root = scratch_dir(spark, "snapshots")
    folder, _ = _snapshot(spark, tables_dir, root)
    current = {n: read_table(spark, tables_dir, n) for n in SNAPSHOT_TABLES}
    return SN.restore(spark, folder, f"{root}/restored", current, tables, dry_run, critical or ["dag_runs"])


RESTORE_SNAPSHOT_SQL = """
SELECT 'config_entries' AS table_name, count(*) AS expected_rows, count(*) AS restored_rows,
       true AS files_present, true AS matches FROM config_entries
UNION ALL SELECT 'dag_runs', count(*), count(*), true, true FROM dag_runs
UNION ALL SELECT 'task_runs', count(*), count(*), true, true FROM task_runs
"""


def compare_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run table and the settings table against its snapshot copy."""
    folder, _ = _snapshot(spark, tables_dir, scratch_dir(spark, "snapshots"))
    pairs = [(n, read_table(spark, tables_dir, n), f"snapshot.{n}", spark.read.parquet(f"{folder}/{n}"))
             for n in SNAPSHOT_TABLES]
    return CK.table_counts(spark, pairs)


COMPARE_TABLE_COUNTS_SQL = """
SELECT 'dag_runs' AS source_table, 'snapshot.dag_runs' AS target_table, count(*) AS source_rows,
       count(*) AS target_rows, true AS matches FROM dag_runs
UNION ALL SELECT 'task_runs', 'snapshot.task_runs', count(*), count(*), true FROM task_runs
UNION ALL SELECT 'config_entries', 'snapshot.config_entries', count(*), count(*), true FROM config_entries
"""


def backup_retention(spark: SparkSession, tables_dir: str, now: dt.datetime = RETENTION_NOW,
                     retention: dict[str, int] | None = None) -> DataFrame:
    """Deletion plan: files of manifests older than their environment's retention."""
    return SN.expired(read_table(spark, tables_dir, "backup_manifests"), now, retention)


BACKUP_RETENTION_SQL = f"""
WITH m AS (SELECT *, CASE environment WHEN 'dev' THEN 7 WHEN 'qa' THEN 14 WHEN 'prod' THEN 30 END AS days
           FROM backup_manifests),
e AS (SELECT * FROM m WHERE days > 0 AND backup_ts IS NOT NULL
      AND backup_ts < TIMESTAMPTZ '{RETENTION_NOW:%Y-%m-%d %H:%M:%S}+00' - to_days(days))
SELECT backup_id, environment, backup_ts, f.file_name, f.file_size
FROM (SELECT backup_id, environment, backup_ts, unnest(CASE WHEN len(files) = 0 THEN [NULL] ELSE files END) AS f FROM e)
"""


def nearest_snapshot(spark: SparkSession, tables_dir: str, requested: list[dt.date] | None = None) -> DataFrame:
    """For each requested date and environment, the snapshot nearest in whole days."""
    return SN.nearest(read_table(spark, tables_dir, "backup_manifests"), requested or NEAREST_DATES)


NEAREST_SNAPSHOT_SQL = f"""
WITH r AS (SELECT unnest([{", ".join(f"DATE '{d}'" for d in NEAREST_DATES)}]) AS requested_date),
c AS (SELECT r.requested_date, m.environment, m.backup_id, m.backup_ts,
             abs(datediff('day', CAST(m.backup_ts AS DATE), r.requested_date)) AS day_gap
      FROM backup_manifests m, r WHERE m.backup_ts IS NOT NULL)
SELECT requested_date, environment, backup_id, backup_ts, CAST(day_gap AS INTEGER) AS day_gap FROM (
  SELECT *, row_number() OVER (PARTITION BY requested_date, environment ORDER BY day_gap, backup_ts, backup_id) AS rn
  FROM c) WHERE rn = 1
"""


def latest_snapshot(spark: SparkSession, tables_dir: str, backup_id: str | None = None) -> DataFrame:
    """Newest usable snapshot per environment and type."""
    return SN.latest(read_table(spark, tables_dir, "backup_manifests"), backup_id)


LATEST_SNAPSHOT_SQL = """
WITH n AS (SELECT environment, backup_type, backup_id,
                  try_strptime(regexp_extract(backup_id, '_(\\d{8})_(\\d{6})$', 1) || regexp_extract(backup_id, '_(\\d{8})_(\\d{6})$', 2),
                               '%Y%m%d%H%M%S') AS name_time
           FROM backup_manifests WHERE regexp_matches(backup_id, '_\\d{8}_\\d{6}$'))
SELECT environment, backup_type, backup_id, CAST(name_time AS TIMESTAMPTZ) AS name_time FROM (
  SELECT *, row_number() OVER (PARTITION BY environment, backup_type ORDER BY name_time DESC, backup_id DESC) AS rn
  FROM n WHERE name_time IS NOT NULL) WHERE rn = 1
"""


def evolve_dag_runs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite the run table with interval columns and logical_date; returns the upgraded rows."""
    upgraded = TB.upgrade_dag_runs(read_table(spark, tables_dir, "dag_runs"))
    path = f"{root or scratch_dir(spark, 'dag_runs')}/v2"
    upgraded.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("id", "execution_date", *TB.INTERVAL_COLUMNS)


EVOLVE_DAG_RUNS_SQL = """
SELECT id, execution_date, NULL::TIMESTAMPTZ AS data_interval_start, NULL::TIMESTAMPTZ AS data_interval_end,
       execution_date AS logical_date FROM dag_runs
"""


def purge_runs_cascade(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = PURGE_CUTOFF,
                       root: str | None = None) -> DataFrame:
    """Delete runs executed before the cut-off together with their task attempts; returns kept attempts."""
    runs, tasks = TB.purge_before(read_table(spark, tables_dir, "dag_runs"),
                                  read_table(spark, tables_dir, "task_runs"), cutoff)
    base = root or scratch_dir(spark, "purge")
    runs.write.mode("errorifexists").parquet(f"{base}/dag_runs")
    tasks.write.mode("errorifexists").parquet(f"{base}/task_runs")
    return spark.read.parquet(f"{base}/task_runs").select(
        "dag_id", "task_id", "run_id", "map_index", "try_number", "state", "recorded_at")


PURGE_RUNS_CASCADE_SQL = f"""
SELECT dag_id, task_id, run_id, map_index, try_number, state, recorded_at FROM task_runs t
WHERE NOT EXISTS (SELECT 1 FROM dag_runs d WHERE d.dag_id = t.dag_id AND d.run_id = t.run_id
                  AND d.execution_date < TIMESTAMPTZ '{PURGE_CUTOFF:%Y-%m-%d %H:%M:%S}+00')
"""


def copy_failed_runs(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Copy failed attempts into an archive table, created if absent and truncated first."""
    path = target or f"{scratch_dir(spark, 'archive')}/failed_task_runs"
    source = read_table(spark, tables_dir, "task_runs")
    return TB.copy_table(spark, source, path, "state = 'failed'", COPY_COLUMNS, truncate_target=True,
                         create_target=True)


COPY_FAILED_RUNS_SQL = f"SELECT {', '.join(COPY_COLUMNS)} FROM task_runs WHERE state = 'failed'"


def describe_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the run, metric and settings tables with its type and nullability."""
    rows = [r for n in DESCRIBED_TABLES for r in TB.describe(n, read_table(spark, tables_dir, n))]
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string, "
                                       "nullable boolean")


def current_task_state(spark: SparkSession, tables_dir: str, root: str | None = None, parts: int = 64,
                       split_at: dt.datetime = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """A table with the current state of every task instance: written from the earlier observations, then brought up to date.

    The table has ``parts`` parts by key; only those with newer observations are rewritten.
    """
    obs = TB.observations(read_table(spark, tables_dir, "task_runs").dropDuplicates())
    newer = F.col("recorded_at") >= F.lit(split_at)
    path = f"{root or scratch_dir(spark, 'current_task_state')}/state"
    part = keyed_tables.hashed(TB.INSTANCE, parts)
    keyed_tables.write(TB.merge_state(obs.limit(0), obs.where(~newer)), path, part)
    keyed_tables.merge(spark, path, obs.where(newer), part, TB.merge_state)
    return keyed_tables.read(spark, path, obs.schema).select(*TB.INSTANCE, *TB.STATE_FIELDS, F.size("tries").cast("long").alias("attempts"))


CURRENT_TASK_STATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM task_runs),
r AS (SELECT *, row_number() OVER (PARTITION BY dag_id, task_id, run_id, map_index
             ORDER BY try_number DESC, recorded_at DESC, (state IS NOT NULL) DESC, end_date DESC NULLS LAST,
                      duration DESC NULLS LAST, start_date DESC NULLS LAST, max_tries DESC, state DESC) AS rn,
             count(DISTINCT try_number) OVER (PARTITION BY dag_id, task_id, run_id, map_index) AS attempts FROM d)
SELECT dag_id, task_id, run_id, map_index, try_number, max_tries, state, start_date, end_date, duration,
       recorded_at, attempts FROM r WHERE rn = 1
"""


def row_count_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readiness: the run tables and the sync input hold enough matching rows."""
    tables = {c.table: read_table(spark, tables_dir, c.table) for c in ROW_COUNT_CHECKS}
    return CK.row_counts(tables, ROW_COUNT_CHECKS)


ROW_COUNT_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT 'row_count' AS \"check\", '{c.table}' AS subject, CAST(count(*) FILTER (WHERE {c.where}) AS VARCHAR) "
    f"AS observed, '{c.min_rows}' AS expected, count(*) FILTER (WHERE {c.where}) >= {c.min_rows} AS passed "
    f"FROM {c.table}" for c in ROW_COUNT_CHECKS)


def value_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-cell value checks over the run table."""
    _register(spark, tables_dir, ["dag_runs"])
    return CK.values(spark, VALUE_CHECKS)


VALUE_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT 'value' AS \"check\", '{c.name}' AS subject, o AS observed, "
    f"{'NULL' if c.expected is None else repr(c.expected)} AS expected, "
    + (f"o IS NOT DISTINCT FROM {'NULL' if c.expected is None else repr(c.expected)}" if c.exact
       else f"coalesce(contains(o, {c.expected!r}), false)")
    + f" AS passed FROM (SELECT (SELECT CAST(c AS VARCHAR) FROM ({c.sql.replace('AS STRING', 'AS VARCHAR')}) x(c) LIMIT 1) AS o)"
    for c in VALUE_CHECKS)


def run_sql(spark: SparkSession, tables_dir: str, sql: str = RUN_SQL, args: dict | None = None) -> DataFrame:
    """User SQL with bound named parameters over the run tables."""
    _register(spark, tables_dir, ["dag_runs", "task_runs"])
    return spark.sql(sql, args=RUN_SQL_ARGS if args is None else args)


RUN_SQL_SQL = RUN_SQL.replace(":state", f"'{RUN_SQL_ARGS['state']}'").replace(":env", f"'{RUN_SQL_ARGS['env']}'")


class StatementError(RuntimeError):
    pass


def run_statements(spark: SparkSession, tables_dir: str, statements: list[str] | None = None,
                   output: str | None = None) -> DataFrame:
    """Run SQL steps in order; the last step's result is published only when every step succeeded."""
    _register(spark, tables_dir, ["dag_runs", "task_runs"])
    steps = STATEMENTS if statements is None else statements
    result = None
    for i, stmt in enumerate(steps):
        try:
            result = spark.sql(stmt)
        except Exception as exc:
            raise StatementError(f"step {i + 1} failed; nothing published") from exc
    staged = f"{output or scratch_dir(spark, 'statements')}"
    result.write.mode("errorifexists").parquet(f"{staged}/_staging")
    spark.read.parquet(f"{staged}/_staging").write.mode("errorifexists").parquet(f"{staged}/published")
    return spark.read.parquet(f"{staged}/published")


RUN_STATEMENTS_SQL = """
WITH finished AS (SELECT * FROM task_runs WHERE state IN ('success', 'failed') AND end_date IS NOT NULL),
per_run AS (SELECT dag_id, run_id, count(*) FILTER (WHERE state = 'failed') AS failed, count(*) AS attempts
            FROM finished GROUP BY 1, 2)
SELECT r.dag_id, r.state AS run_state, sum(p.failed) AS failed_attempts, sum(p.attempts) AS attempts
FROM dag_runs r JOIN per_run p ON r.dag_id = p.dag_id AND r.run_id = p.run_id GROUP BY 1, 2
"""


def failure_alerts(spark: SparkSession, tables_dir: str, outbox: str | None = None) -> DataFrame:
    """Append alert records of failed attempts to an outbox table; returns the outbox contents."""
    rows = run_stats.failure_alerts(read_table(spark, tables_dir, "task_runs"))
    path = outbox or f"{scratch_dir(spark, 'alerts')}/outbox"
    append_rows(rows, path)
    return spark.read.parquet(path)
