"""Report jobs against SQL statements; placeholders for empty reports; column widths."""

import datetime as dt
import glob
import tempfile

import pytest

from flowmetry.plans import reports as rp
from tests.oracle import assert_same

NOW = dt.datetime(2026, 3, 21, 6, 0, tzinfo=dt.timezone.utc)
NOW_SQL = "2026-03-21 06:00:00+00"

CASES = [
    (rp.report_extract_mtd, rp.REPORT_EXTRACT_MTD_SQL),
    (rp.period_totals, rp.PERIOD_TOTALS_SQL),
    (rp.period_growth, rp.PERIOD_GROWTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql)


REPORTS = [
    (rp.weekly_report, rp.WEEKLY_REPORT_SQL_TEMPLATE),
    (rp.monthly_report, rp.MONTHLY_REPORT_SQL_TEMPLATE),
    (rp.quarterly_report, rp.QUARTERLY_REPORT_SQL_TEMPLATE),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[c[0].__name__ for c in REPORTS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_reports_match_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    root = tempfile.mkdtemp(prefix="reports-")
    got = job(spark, tables, now=NOW, output_root=root)
    assert_same(got, tables, sql.replace("{now}", NOW_SQL))
    assert glob.glob(f"{root}/reports/*/2026/03/20/*.csv")


def test_empty_report_writes_placeholder(spark, data_root):
    root = tempfile.mkdtemp(prefix="reports-empty-")
    got = rp.weekly_report(spark, f"{data_root}/sf0.01", run_date=dt.date(2025, 6, 1), now=NOW, output_root=root)
    assert got.count() == 0
    written = spark.read.option("header", True).csv(f"{root}/reports/weekly/2025/06/01")
    assert written.count() == 1 and "No data available" in written.first()[0]


def test_column_widths(spark, data_root):
    widths = {r.column_name: r.width for r in rp.report_column_widths(spark, f"{data_root}/sf0.01").collect()}
    assert list(widths)[:3] == ["row_id", "date", "value"]
    assert widths["report_generation_time"] == len("report_generation_time") + 2
    assert widths["metric"] == len("Average") + 2
