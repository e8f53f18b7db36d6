"""Listing, findings and payload jobs: SQL statements and brute-force Python checks."""

import datetime as dt
import json

import pytest

from flowmetry.plans import landing as ld
from flowmetry.plans import payloads as pl
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (ld.list_landing_files, ld.LIST_LANDING_FILES_SQL),
    (ld.object_uris, ld.OBJECT_URIS_SQL),
    (ld.landing_readiness, ld.LANDING_READINESS_SQL),
    (ld.finding_rollup, ld.FINDING_ROLLUP_SQL),
    (ld.top_findings, ld.TOP_FINDINGS_SQL),
    (pl.response_checks, pl.RESPONSE_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql)


def test_file_record_counts_appended(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    now = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    got = ld.file_record_counts(spark, tables, now=now, log_path=str(tmp_path / "log"))
    assert_same(got, tables, ld.FILE_RECORD_COUNTS_SQL_TEMPLATE.replace("{now}", "2026-04-01 00:00:00+00"))
    again = ld.file_record_counts(spark, tables, now=now, log_path=str(tmp_path / "log"))
    assert again.count() == 2 * got.count()


def _matches(doc, path):
    steps = path[1:].replace("[*]", ".*").split(".")[1:]
    found = [doc]
    for s in steps:
        nxt = []
        for x in found:
            if s == "*":
                if isinstance(x, list):
                    nxt.extend(x)
            elif isinstance(x, dict) and s in x:
                nxt.append(x[s])
        found = nxt
    return found


def _head_present(doc, path):
    head = path.split("[*]")[0]
    return bool(_matches(doc, head)) and _matches(doc, head)[0] is not None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_and_checks_against_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    raw = duckdb_rows(tables, "SELECT request_id, content_type, content FROM http_responses")
    got = {r.request_id: r for r in pl.extract_response_fields(spark, tables).collect()}
    checks = {r.request_id: r.matched for r in pl.json_path_checks(spark, tables).collect()}
    custom = {r.request_id: r.passed for r in pl.custom_payload_check(spark, tables).collect()}
    for rec in raw.itertuples():
        try:
            doc = json.loads(rec.content) if rec.content is not None else None
            ok = rec.content is not None
        except ValueError:
            doc, ok = None, False
        is_json = isinstance(rec.content_type, str) and rec.content_type.lower().startswith("application/json")
        row = got[rec.request_id]
        if is_json and ok:
            assert row.parsed
            want = _matches(doc, pl.EXTRACT_PATH) if _head_present(doc, pl.EXTRACT_PATH) else None
            assert (json.loads(row.result) if row.result is not None else None) == want
        else:
            assert not row.parsed and row.result == rec.content
        status = _matches(doc, pl.CHECK_PATH) if ok else []
        assert checks[rec.request_id] == (pl.CHECK_EXPECTED in [s for s in status if isinstance(s, str)])
        ready = ok and isinstance(doc, dict) and isinstance(doc.get("data"), dict) and \
            isinstance(doc["data"].get("status"), str) and doc["data"]["status"].lower() == "ready"
        assert custom[rec.request_id] == ready
