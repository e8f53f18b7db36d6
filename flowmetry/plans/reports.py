"""Weekly, monthly and quarterly reports over month-to-date inputs, plus period totals and growth.

A report is built in one plan from the month-to-date extract, stamped with
its type, period and generation time, and written as CSV under
``reports/{type}/YYYY/MM/DD/`` of the run date.  An empty report is written as
a single row saying that no data is available.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flowmetry.operators import reports as R
from flowmetry.session import scratch_dir
from flowmetry.sinks.writers import write_dated_csv
from flowmetry.sources.tables import read_table

REPORT_RUN_DATE = dt.date(2026, 3, 20)
EXTRACT_TYPE = "weekly"
TOTALS_TYPE, TOTALS_UNIT = "monthly", "week"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _extract(spark: SparkSession, tables_dir: str, report_type: str, run_date: dt.date) -> DataFrame:
    return R.month_to_date(read_table(spark, tables_dir, "report_rows"), report_type, run_date)


def write_report(report: DataFrame, report_type: str, run_date: dt.date, root: str) -> str:
    """Write under ``root/reports/{type}/YYYY/MM/DD/``; an empty report becomes a placeholder row."""
    target = f"{root.rstrip('/')}/reports/{report_type}"
    body = report if not report.isEmpty() else R.no_data_placeholder(report.sparkSession, report_type, run_date)
    return write_dated_csv(body, target, run_date)


def _build_and_write(spark, tables_dir, report_type, builder, run_date, now, output_root) -> DataFrame:
    report = builder(_extract(spark, tables_dir, report_type, run_date), run_date, now or _now())
    write_report(report, report_type, run_date, output_root or scratch_dir(spark, "reports"))
    return report


def weekly_report(spark: SparkSession, tables_dir: str, run_date: dt.date = REPORT_RUN_DATE,
                  now: dt.datetime | None = None, output_root: str | None = None) -> DataFrame:
    """Weekday names, shares of the total and four summary rows over month-to-date weekly inputs."""
    return _build_and_write(spark, tables_dir, "weekly", R.weekly, run_date, now, output_root)


def monthly_report(spark: SparkSession, tables_dir: str, run_date: dt.date = REPORT_RUN_DATE,
                   now: dt.datetime | None = None, output_root: str | None = None) -> DataFrame:
    """ISO week and growth against the previous row in week order over month-to-date monthly inputs."""
    return _build_and_write(spark, tables_dir, "monthly", R.monthly, run_date, now, output_root)


def quarterly_report(spark: SparkSession, tables_dir: str, run_date: dt.date = REPORT_RUN_DATE,
                     now: dt.datetime | None = None, output_root: str | None = None) -> DataFrame:
    """Month number, growth against the previous row in month order and share of the total."""
    return _build_and_write(spark, tables_dir, "quarterly", R.quarterly, run_date, now, output_root)


def report_extract_mtd(spark: SparkSession, tables_dir: str, report_type: str = EXTRACT_TYPE,
                       run_date: dt.date = REPORT_RUN_DATE) -> DataFrame:
    """Rows of a report type from the month's start through the run date."""
    return _extract(spark, tables_dir, report_type, run_date)


_MTD = (f"date >= TIMESTAMPTZ '{REPORT_RUN_DATE:%Y-%m}-01 00:00:00+00' "
        f"AND date < TIMESTAMPTZ '{REPORT_RUN_DATE + dt.timedelta(days=1)} 00:00:00+00'")

REPORT_EXTRACT_MTD_SQL = f"""
SELECT row_id, date, value FROM report_rows WHERE report_type = '{EXTRACT_TYPE}' AND {_MTD}
"""

# Report statements with the generation clock as a parameter, used by the tests.
WEEKLY_REPORT_SQL_TEMPLATE = f"""
WITH e AS (SELECT row_id, date, value FROM report_rows WHERE report_type = 'weekly' AND {_MTD}),
t AS (SELECT coalesce(sum(value), 0) AS s, avg(value) AS a, min(value) AS mn, max(value) AS mx, count(*) AS n FROM e)
SELECT row_id, date, value, dayname(date) AS day_of_week,
       CASE WHEN t.s <> 0 THEN value / t.s * 100 END AS weekly_pct, NULL::VARCHAR AS metric,
       'weekly' AS report_type, '{REPORT_RUN_DATE}' AS report_period, TIMESTAMPTZ '{{now}}' AS report_generation_time
FROM e, t
UNION ALL
SELECT NULL, NULL, v, NULL, NULL, m, 'weekly', '{REPORT_RUN_DATE}', TIMESTAMPTZ '{{now}}'
FROM (SELECT unnest(['Total', 'Average', 'Min', 'Max']) AS m, unnest([s, a, mn, mx]) AS v, n FROM t) WHERE n > 0
"""

MONTHLY_REPORT_SQL_TEMPLATE = f"""
WITH e AS (SELECT row_id, date, value, CAST(weekofyear(date) AS INTEGER) AS week_of_month
           FROM report_rows WHERE report_type = 'monthly' AND {_MTD}),
l AS (SELECT *, lag(value) OVER (ORDER BY week_of_month NULLS LAST, date NULLS LAST, row_id NULLS LAST) AS prev_week_value FROM e)
SELECT row_id, date, value, week_of_month, prev_week_value,
       CASE WHEN prev_week_value <> 0 THEN (value - prev_week_value) / prev_week_value * 100 END AS wow_growth,
       'monthly' AS report_type, '{REPORT_RUN_DATE}' AS report_period, TIMESTAMPTZ '{{now}}' AS report_generation_time
FROM l
"""

QUARTERLY_REPORT_SQL_TEMPLATE = f"""
WITH e AS (SELECT row_id, date, value, CAST(month(date) AS INTEGER) AS month
           FROM report_rows WHERE report_type = 'quarterly' AND {_MTD}),
t AS (SELECT coalesce(sum(value), 0) AS s FROM e),
l AS (SELECT *, lag(value) OVER (ORDER BY month NULLS LAST, date NULLS LAST, row_id NULLS LAST) AS prev_month_value FROM e)
SELECT row_id, date, value, month, prev_month_value,
       CASE WHEN prev_month_value <> 0 THEN (value - prev_month_value) / prev_month_value * 100 END AS mom_growth,
       CASE WHEN t.s <> 0 THEN value / t.s * 100 END AS pct_of_quarter,
       'quarterly' AS report_type, '{REPORT_RUN_DATE}' AS report_period, TIMESTAMPTZ '{{now}}' AS report_generation_time
FROM l, t
"""


def period_totals(spark: SparkSession, tables_dir: str, report_type: str = TOTALS_TYPE,
                  unit: str = TOTALS_UNIT) -> DataFrame:
    """Weekly totals, means and counts of the monthly report's inputs."""
    rows = read_table(spark, tables_dir, "report_rows").where(f"report_type = '{report_type}'")
    return R.period_totals(rows, unit)


PERIOD_TOTALS_SQL = f"""
SELECT CAST(date_trunc('{TOTALS_UNIT}', date) AS DATE) AS period_start, coalesce(sum(value), 0) AS total,
       avg(value) AS mean, count(*) AS rows
FROM report_rows WHERE report_type = '{TOTALS_TYPE}' AND date IS NOT NULL GROUP BY 1
"""


def period_growth(spark: SparkSession, tables_dir: str, report_type: str = TOTALS_TYPE,
                  unit: str = TOTALS_UNIT) -> DataFrame:
    """Week-over-week growth of the monthly report's input totals, against the calendar week before."""
    return R.period_growth(period_totals(spark, tables_dir, report_type, unit), unit)


PERIOD_GROWTH_SQL = f"""
WITH t AS ({PERIOD_TOTALS_SQL})
SELECT t.period_start, t.total, p.total AS prev_total,
       CASE WHEN p.total <> 0 THEN (t.total - p.total) / p.total * 100 END AS growth_pct
FROM t LEFT JOIN t p ON p.period_start = t.period_start - INTERVAL 7 DAY
"""


def report_column_widths(spark: SparkSession, tables_dir: str, run_date: dt.date = REPORT_RUN_DATE) -> DataFrame:
    """Display width of each column of the weekly report for the run date."""
    report = R.weekly(_extract(spark, tables_dir, "weekly", run_date), run_date, _now())
    return R.column_widths(report)
