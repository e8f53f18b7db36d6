"""Settings jobs against SQL statements and Python checks of JSON rewriting."""

import json

import pytest

from flowmetry.plans import settings as se
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (se.effective_variables, se.EFFECTIVE_VARIABLES_SQL),
    (se.import_variables, se.IMPORT_VARIABLES_SQL),
    (se.validate_connections, se.VALIDATE_CONNECTIONS_SQL),
    (se.remap_conn_types, se.REMAP_CONN_TYPES_SQL),
    (se.placeholder_refs, se.PLACEHOLDER_REFS_SQL),
    (se.config_drift, se.CONFIG_DRIFT_SQL),
    (se.apply_config_changes, se.APPLY_CONFIG_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_backfill_against_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    raw = duckdb_rows(tables, "SELECT import_id, extra FROM config_imports WHERE kind = 'connection' AND extra IS NOT NULL")
    got = {r.import_id: r for r in se.backfill_extra_keys(spark, tables).collect()}
    assert len(got) == len(raw)
    for rec in raw.itertuples():
        try:
            doc = json.loads(rec.extra)
        except ValueError:
            doc = None
        change = isinstance(doc, dict) and "project" in doc and "project_id" not in doc
        row = got[rec.import_id]
        assert row.changed == change
        if change:
            assert json.loads(row.extra_out) == {**doc, "project_id": doc["project"]}
        else:
            assert row.extra_out == rec.extra


def test_import_connections_rules(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.1"
    out = se.import_connections(spark, tables, output_root=str(tmp_path)).collect()
    keys = [r.entry_key for r in out]
    assert len(keys) == len(set(keys))
    assert all(r.conn_type not in ("google_cloud_storage", "bigquery") for r in out)
    assert {r.action for r in out} <= {"insert", "skip"}
    for r in out:
        if r.conn_type == "google_cloud_platform" and r.extra:
            try:
                doc = json.loads(r.extra)
            except ValueError:
                continue
            if isinstance(doc, dict) and "project" in doc:
                assert doc["project_id"] is not None
    written = spark.read.parquet(str(tmp_path / "settings" / "v2"))
    inserted = {r.entry_key for r in out if r.action == "insert"}
    assert inserted <= {r.entry_key for r in written.collect()}
