"""Property checks of the date functions against Python's datetime, and plan checks for scan pushdown."""

import calendar
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from flowmetry.functions import dates as D
from flowmetry.plans import etl, metrics, reports
from flowmetry.sources.tables import read_table

VALID = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2199, 12, 31)).map(
    lambda d: f"{d.year:04d}-{d.month}-{d.day}" if d.day % 3 == 0 else d.isoformat())
JUNK = st.sampled_from(["", " 2023-01-05", "2023-02-30", "2023/01/05", "20230105", "2023-13-01", "abc",
                        "2023-1-32", "0999-01-01x"])


def python_ds_add(s: str, days: int) -> str:
    try:
        y, m, d = (int(x) for x in s.split("-"))
        if not (len(s.split("-")[0]) == 4 and s.count("-") == 2 and s == s.strip()):
            return s
        return (dt.date(y, m, d) + dt.timedelta(days=days)).isoformat()
    except (ValueError, OverflowError):
        return s


def python_month_end(s: str) -> str:
    try:
        y, m, d = (int(x) for x in s.split("-"))
        if not (len(s.split("-")[0]) == 4 and s.count("-") == 2 and s == s.strip()):
            return s
        dt.date(y, m, d)
        return dt.date(y, m, calendar.monthrange(y, m)[1]).isoformat()
    except ValueError:
        return s


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(VALID, JUNK), min_size=1, max_size=60), st.integers(-400, 400))
def test_date_functions_match_python(spark, values, days):
    df = spark.createDataFrame([(v,) for v in values], "ds string")
    got = df.select("ds", D.ds_add("ds", days).alias("a"), D.month_end("ds").alias("e")).collect()
    for r in got:
        assert r.a == python_ds_add(r.ds, days), r.ds
        assert r.e == python_month_end(r.ds), r.ds


def _scan_filters(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf001):
    plan = _scan_filters(metrics.select_series(spark, sf001))
    assert "PushedFilters: [IsNotNull(metric), EqualTo(metric,task_duration_seconds)]" in plan
    lines = etl.day_folder_lines(read_table(spark, sf001, "etl_rows"), dt.date(2026, 2, 15))
    assert "StringStartsWith(source_file,landing/ledger/2026/02/15/)" in _scan_filters(lines)
    explained = _scan_filters(reports.report_extract_mtd(spark, sf001))
    assert "EqualTo(report_type,weekly)" in explained and "GreaterThanOrEqual(date" in explained


def test_column_pruning(spark, sf001):
    plan = _scan_filters(metrics.worker_utilization(spark, sf001))
    assert "ReadSchema: struct<metric:string,labels:map<string,string>,ts:timestamp,value:double>" in plan
