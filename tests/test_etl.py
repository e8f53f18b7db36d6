"""Daily ETL, sync and calendar jobs against SQL statements, plus sink behaviour."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from flowmetry.functions import dates as D
from flowmetry.plans import etl
from flowmetry.sinks.writers import EmptyInputError
from tests.oracle import assert_same

CASES = [
    (etl.fiscal_quarter_totals, etl.FISCAL_QUARTER_TOTALS_SQL),
    (etl.date_macros, etl.DATE_MACROS_SQL),
    (etl.date_spans, etl.DATE_SPANS_SQL),
    (etl.day_extract, etl.DAY_EXTRACT_SQL),
    (etl.hourly_sync, etl.HOURLY_SYNC_SQL),
    (etl.etl_reconcile, etl.ETL_RECONCILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_daily_etl_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    now = dt.datetime(2026, 2, 16, 3, 0, tzinfo=dt.timezone.utc)
    sql = etl.DAILY_ETL_SQL_TEMPLATE.replace("{now}", "2026-02-16 03:00:00+00")
    assert_same(etl.daily_etl(spark, tables, now=now), tables, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    now = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    assert_same(etl.etl_backfill(spark, tables, now=now), tables, etl.ETL_BACKFILL_SQL_TEMPLATE.replace("{now}", "2026-04-01 00:00:00+00"))


def test_backfill_replaces_only_its_days(spark, data_root, tmp_path):
    tables, first, last = f"{data_root}/sf0.01", dt.date(2026, 2, 13), dt.date(2026, 2, 15)
    early = etl.run_etl_backfill(spark, tables, dt.date(2026, 2, 10), first, output_root=str(tmp_path))
    for _ in range(2):
        run = etl.run_etl_backfill(spark, tables, first, last, output_root=str(tmp_path))
    expected = {r.run_date: r.output_rows for r in early["records"].collect() + run["records"].collect()}
    assert all(r.passed for r in run["records"].collect()) and run["days"] == [first, dt.date(2026, 2, 14), last]
    for stored in (spark.read.parquet(run["roots"]["warehouse"]), spark.read.orc(run["roots"]["database"])):
        assert {r.day: r["count"] for r in stored.groupBy("day").count().collect()} == expected


def test_rerun_replaces_only_that_day(spark, data_root):
    tables = f"{data_root}/sf0.01"
    root = tempfile.mkdtemp(prefix="etl-rerun-")
    first = etl.run_daily_etl(spark, tables, dt.date(2026, 2, 10), output_root=root)
    etl.run_daily_etl(spark, tables, dt.date(2026, 2, 15), output_root=root)
    etl.run_daily_etl(spark, tables, dt.date(2026, 2, 15), output_root=root)
    warehouse = spark.read.parquet(first["roots"]["warehouse"])
    per_day = {r["day"]: r["count"] for r in warehouse.groupBy("day").count().collect()}
    assert per_day[dt.date(2026, 2, 10)] == first["output_rows"]
    assert set(per_day) == {dt.date(2026, 2, 10), dt.date(2026, 2, 15)}
    rec = etl.reconcile(spark, etl.run_daily_etl(spark, tables, dt.date(2026, 2, 15), output_root=root)).first()
    assert rec.passed and rec.warehouse_rows == rec.output_rows == rec.file_rows == rec.database_rows


def test_empty_day_is_refused_and_sinks_untouched(spark, data_root):
    root = tempfile.mkdtemp(prefix="etl-empty-")
    with pytest.raises(EmptyInputError):
        etl.run_daily_etl(spark, f"{data_root}/sf0.01", dt.date(2025, 1, 1), output_root=root)
    assert os.listdir(root) == []


def test_sync_fails_without_rows(spark, data_root):
    with pytest.raises(EmptyInputError):
        etl.hourly_sync(spark, f"{data_root}/sf0.01", dt.date(2025, 1, 1))


def test_dates_keep_their_format_and_bad_ones_stay(spark):
    df = spark.createDataFrame([("2027-02-26",), ("2028-02-28",), ("2026-11-3",), ("soon",), ("2026-06-31",)], "ds string")
    got = [tuple(r) for r in df.select(D.ds_add("ds", 3), D.ds_subtract("ds", 60), D.month_start("ds"), D.month_end("ds"),
                                       D.ds_format("ds", "%Y-%m-%d", "%d.%m.%Y")).collect()]
    assert got == [("2027-03-01", "2026-12-28", "2027-02-01", "2027-02-28", "26.02.2027"),
                   ("2028-03-02", "2027-12-30", "2028-02-01", "2028-02-29", "28.02.2028"),
                   ("2026-11-06", "2026-09-04", "2026-11-01", "2026-11-30", "03.11.2026"),
                   ("soon",) * 5, ("2026-06-31",) * 5]


@pytest.mark.parametrize("start_month", [1, 2, 10])
def test_fiscal_quarters_tile_the_year(spark, start_month):
    days = spark.sql("select explode(sequence(date'2027-01-01', date'2028-12-31')) as d")
    for r in days.select("d", D.fiscal_quarter(F.col("d"), start_month).alias("q")).collect():
        months = (r.d.year * 12 + r.d.month - start_month)
        assert (r.q.fiscal_year, r.q.quarter) == (months // 12 if start_month > 1 else r.d.year, months % 12 // 3 + 1)
        assert r.q.quarter_start <= r.d <= r.q.quarter_end and r.q.quarter_start.day == 1


def test_line_breaks_in_a_memo_do_not_split_rows(spark, tmp_path):
    line = ("landing/ledger/2026/02/15/a.csv", 1, "2026-02-15", 2.0, 1.0, "1", "2026-02-16", "north")
    rows = [(*line, "two\nlines"), (*line[:1], 2, *line[2:], "plain")]
    spark.createDataFrame(rows, "source_file string, id bigint, data_date string, revenue double, cost double, tax_amount string, "
                                "settle_date string, region string, memo string").write.parquet(f"{tmp_path}/etl_rows.parquet")
    record = etl.etl_reconcile(spark, str(tmp_path), dt.date(2026, 2, 15)).first()
    assert (record.file_rows, record.output_rows, record.passed) == (2, 2, True)
