"""Table upkeep jobs: SQL statements, versioned writes, snapshots and merges."""

import datetime as dt

import pytest

from flowmetry.operators import snapshots as SN
from flowmetry.operators import tables as TB
from flowmetry.plans import upkeep as up
from flowmetry.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (up.restore_snapshot, up.RESTORE_SNAPSHOT_SQL),
    (up.compare_table_counts, up.COMPARE_TABLE_COUNTS_SQL),
    (up.backup_retention, up.BACKUP_RETENTION_SQL),
    (up.nearest_snapshot, up.NEAREST_SNAPSHOT_SQL),
    (up.latest_snapshot, up.LATEST_SNAPSHOT_SQL),
    (up.evolve_dag_runs, up.EVOLVE_DAG_RUNS_SQL),
    (up.purge_runs_cascade, up.PURGE_RUNS_CASCADE_SQL),
    (up.copy_failed_runs, up.COPY_FAILED_RUNS_SQL),
    (up.current_task_state, up.CURRENT_TASK_STATE_SQL),
    (up.row_count_checks, up.ROW_COUNT_CHECKS_SQL),
    (up.value_checks, up.VALUE_CHECKS_SQL),
    (up.run_sql, up.RUN_SQL_SQL),
    (up.run_statements, up.RUN_STATEMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql)


def test_snapshot_manifest(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    now = dt.datetime(2026, 3, 1, 12, 30, 5, tzinfo=dt.timezone.utc)
    man = {r.table_name: r for r in up.snapshot_tables(spark, tables, now=now, root=str(tmp_path)).collect()}
    assert set(man) == set(up.SNAPSHOT_TABLES)
    for name, r in man.items():
        assert r.backup_id == "prod_full_20260301_123005" and r.file_type == "schema+data"
        assert r.row_count == read_table(spark, tables, name).count()
    changed = read_table(spark, tables, "dag_runs").limit(3)
    assert spark.createDataFrame([], changed.schema).count() == 0
    other = SN.snapshot(spark, {"dag_runs": changed}, str(tmp_path / "b"), "dev", "incremental", now).first()
    assert other.checksum != man["dag_runs"].checksum and other.file_type == "data"


def test_restore_missing_critical_table_fails(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    folder = str(tmp_path / "snap")
    SN.snapshot(spark, {"dag_runs": read_table(spark, tables, "dag_runs")}, folder, "qa", "full",
                dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    snap = f"{folder}/qa_full_20260101_000000"
    with pytest.raises(SN.MissingSnapshotError):
        SN.restore(spark, snap, str(tmp_path / "t"), {}, ["dag_runs", "task_runs"], critical=["task_runs"])
    dry = SN.restore(spark, snap, str(tmp_path / "t"), {"dag_runs": read_table(spark, tables, "dag_runs")},
                     dry_run=True).first()
    assert dry.matches and dry.files_present


def test_describe_tables(spark, data_root):
    rows = up.describe_tables(spark, f"{data_root}/sf0.01").collect()
    ms = [(r.ordinal, r.column_name, r.data_type) for r in rows if r.table_name == "metric_samples"]
    assert ms == [(1, "metric", "string"), (2, "labels", "map<string,string>"), (3, "ts", "timestamp"),
                  (4, "value", "double")]
    assert len([r for r in rows if r.table_name == "task_runs"]) == 17


def test_merge_state_is_order_free(spark, data_root):
    obs = TB.observations(read_table(spark, f"{data_root}/odd", "task_runs").dropDuplicates())
    empty = spark.createDataFrame([], obs.schema)
    a, b = obs.where("try_number <= 1"), obs.where("try_number > 1")
    one = TB.merge_state(TB.merge_state(empty, a), b)
    two = TB.merge_state(TB.merge_state(TB.merge_state(empty, b), a), a)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))


def test_run_statements_publishes_nothing_on_failure(spark, data_root, tmp_path):
    with pytest.raises(up.StatementError):
        up.run_statements(spark, f"{data_root}/sf0.01", ["SELECT * FROM task_runs", "SELECT nope FROM missing"],
                          output=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
