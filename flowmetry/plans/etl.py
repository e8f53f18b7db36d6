"""Daily ledger ETL, hourly sync, and calendar jobs over the landed ledger lines.

The daily ETL reads every line landed directly in ``landing/ledger/YYYY/MM/DD/``
for the run date (older and newer file layouts alike), removes repeated
lines, fills gaps, converts dates and amounts, derives profit and margin,
and loads three sinks (a warehouse table, a database table and a dated CSV
folder).  Each sink holds one partition per day, replaced on rerun, and is
read back to reconcile the run.
"""

from __future__ import annotations

import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.functions import dates as D
from flowmetry.operators import cleaning as C
from flowmetry.session import ensure_checkpoint_dir, scratch_dir
from flowmetry.sinks import writers as W
from flowmetry.sources.tables import read_table

ETL_RUN_DATE = dt.date(2026, 2, 15)
SYNC_RUN_DATE = dt.date(2026, 3, 8)
LANDING_PREFIX = "landing/ledger/"
FISCAL_START_MONTH = 7

LEDGER_COLUMNS = ["id", "data_date", "revenue", "cost", "tax_amount", "settle_date", "region", "memo",
                  "profit", "profit_margin", "etl_execution_date", "etl_process_timestamp"]
SYNC_COLUMNS = ["record_id", "origin", "date_column", "numeric_col", "string_col", "date_col",
                "value_a", "value_b", "status", "calculated_value"]


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def day_folder_lines(etl_rows: DataFrame, run_date: dt.date, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Lines of the files lying directly in the run date's landing folder."""
    folder = f"{prefix}{run_date:%Y/%m/%d}/"
    return etl_rows.where(F.col("source_file").startswith(folder)
                          & F.col("source_file").rlike("^" + re.escape(folder) + "[^/]+$"))


def clean_ledger(lines: DataFrame, run_date: dt.date | Column, now: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dedupe (ignoring the file name), fill, convert, derive and stamp the lines of one day, or of several told apart by ``keep``."""
    deduped = C.dedupe_rows(lines.drop("source_file"))
    cleaned = C.derive_profit(C.coerce_types(C.fill_by_type(deduped)))
    return C.add_etl_audit(cleaned, run_date, now).select(*LEDGER_COLUMNS, *keep)


def _sink_roots(spark: SparkSession, output_root: str | None, name: str) -> dict[str, str]:
    root = output_root or scratch_dir(spark, name)
    return {"warehouse": f"{root}/warehouse/{name}", "database": f"{root}/database/{name}",
            "files": f"{root}/files/{name}"}


def load_day(cleaned: DataFrame, roots: dict[str, str], run_date: dt.date) -> None:
    """Fan one day's result out to the three sinks; each replaces only that day."""
    W.replace_day_partition(cleaned, roots["warehouse"], run_date, "parquet")
    W.replace_day_partition(cleaned, roots["database"], run_date, "orc")
    W.write_dated_csv(cleaned, roots["files"], run_date)


def run_daily_etl(spark: SparkSession, tables_dir: str, run_date: dt.date = ETL_RUN_DATE,
                  now: dt.datetime | None = None, output_root: str | None = None) -> dict:
    """Clean and load one landing day; returns sink locations and the input/output counts."""
    lines = day_folder_lines(read_table(spark, tables_dir, "etl_rows"), run_date)
    W.refuse_empty(lines, f"landing day {run_date}")
    cleaned = clean_ledger(lines, run_date, now or _utc_now()).persist()
    try:
        roots = _sink_roots(spark, output_root, "ledger")
        load_day(cleaned, roots, run_date)
        counts = {"input_rows": lines.count(), "output_rows": cleaned.count()}
    finally:
        cleaned.unpersist()
    return {"roots": roots, "run_date": run_date, **counts}


def read_back(spark: SparkSession, roots: dict[str, str], run_date: dt.date) -> dict[str, DataFrame]:
    return {
        "warehouse": spark.read.parquet(f"{roots['warehouse']}/day={run_date.isoformat()}"),
        "database": spark.read.orc(f"{roots['database']}/day={run_date.isoformat()}"),
        "files": spark.read.option("header", True).option("multiLine", True).csv(W.day_folder(roots["files"], run_date)),
    }


def daily_etl(spark: SparkSession, tables_dir: str, run_date: dt.date = ETL_RUN_DATE,
              now: dt.datetime | None = None, output_root: str | None = None) -> DataFrame:
    """Run the day's ETL and return the rows the warehouse table holds for it."""
    run = run_daily_etl(spark, tables_dir, run_date, now, output_root)
    return read_back(spark, run["roots"], run_date)["warehouse"].select(*LEDGER_COLUMNS)


def reconcile(spark: SparkSession, run: dict) -> DataFrame:
    """One reconciliation row: input, output and what each sink holds, read back."""
    held = {k: v.count() for k, v in read_back(spark, run["roots"], run["run_date"]).items()}
    out = run["output_rows"]
    ratio = out / run["input_rows"] if run["input_rows"] else 0.0
    ok = all(n == out for n in held.values())
    return spark.createDataFrame(
        [(run["run_date"], run["input_rows"], out, held["warehouse"], held["database"], held["files"],
          float(ratio), 1.0 if ok else 0.0, ok)],
        "run_date date, input_rows bigint, output_rows bigint, warehouse_rows bigint, database_rows bigint, "
        "file_rows bigint, input_to_output_ratio double, success_rate double, passed boolean")


def etl_reconcile(spark: SparkSession, tables_dir: str, run_date: dt.date = ETL_RUN_DATE,
                  output_root: str | None = None) -> DataFrame:
    """Run the day's ETL and reconcile its sinks against its input and output."""
    return reconcile(spark, run_daily_etl(spark, tables_dir, run_date, None, output_root))


ETL_RECONCILE_SQL = f"""
WITH l AS (SELECT * FROM etl_rows WHERE regexp_full_match(source_file, 'landing/ledger/{ETL_RUN_DATE:%Y/%m/%d}/[^/]+')),
o AS (SELECT DISTINCT id, data_date, revenue, cost, tax_amount, settle_date, region, memo FROM l)
SELECT DATE '{ETL_RUN_DATE.isoformat()}' AS run_date, (SELECT count(*) FROM l) AS input_rows,
       (SELECT count(*) FROM o) AS output_rows, (SELECT count(*) FROM o) AS warehouse_rows,
       (SELECT count(*) FROM o) AS database_rows, (SELECT count(*) FROM o) AS file_rows,
       (SELECT count(*) FROM o) / (SELECT count(*) FROM l) AS input_to_output_ratio,
       1.0 AS success_rate, true AS passed
"""

def backfill_lines(etl_rows: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None,
                   prefix: str = LANDING_PREFIX) -> DataFrame:
    """Lines with the ``day`` that loads them and their ``source``: a day's landed files, or the database where it has none."""
    def in_range(lines: DataFrame) -> DataFrame:
        lines = lines.where(F.col("day") >= first_day) if first_day else lines.where("day is not null")
        return lines.where(F.col("day") <= last_day) if last_day else lines

    folder = F.regexp_extract("source_file", "^" + re.escape(prefix) + r"([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+$", 1)
    landed = in_range(etl_rows.withColumn("day", F.to_date(D.parse_ymd(folder))))
    stored = in_range(etl_rows.withColumn("day", F.to_date(D.parse_ymd("data_date"))))
    days = F.broadcast(landed.select("day").distinct())  # at most one row per calendar day
    return landed.withColumn("source", F.lit("files")).unionByName(stored.join(days, "day", "left_anti").withColumn("source", F.lit("database")))


def run_etl_backfill(spark: SparkSession, tables_dir: str, first_day: dt.date | None = None, last_day: dt.date | None = None,
                     now: dt.datetime | None = None, output_root: str | None = None) -> dict:
    """Clean and load every day of a range; returns the sink locations, the days and one reconciliation row per day.

    All days are cleaned together, and each replaces only its own partition of the sinks.
    """
    lines = backfill_lines(read_table(spark, tables_dir, "etl_rows"), first_day, last_day)
    W.refuse_empty(lines, f"backfill from {first_day} to {last_day}")
    roots = _sink_roots(spark, output_root, "ledger")
    ensure_checkpoint_dir(spark)
    cleaned = clean_ledger(lines, F.col("day"), now or _utc_now(), ("day", "source")).checkpoint()
    days = sorted(r.day for r in cleaned.select("day").distinct().collect())
    W.replace_day_partitions(cleaned, roots["warehouse"], "parquet")
    W.replace_day_partitions(cleaned, roots["database"], "orc")

    def write_files(day: dt.date) -> None:
        W.write_dated_csv(spark.read.parquet(f"{roots['warehouse']}/day={day.isoformat()}"), roots["files"], day)

    with ThreadPoolExecutor(8) as pool:  # one small job per day, several at a time
        list(pool.map(write_files, days))
    return {"roots": roots, "days": days, "records": reconcile_days(spark, roots, days, lines, cleaned)}


def reconcile_days(spark: SparkSession, roots: dict[str, str], days: list[dt.date], lines: DataFrame, cleaned: DataFrame) -> DataFrame:
    """For each day the same record as :func:`reconcile`, counted over all days at once."""
    files = spark.read.option("header", True).option("multiLine", True).csv([W.day_folder(roots["files"], day) for day in days])
    written_for = F.to_date(F.regexp_extract(F.col("_metadata.file_path"), "([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+$", 1), "yyyy/MM/dd")
    counted = {"input_rows": lines, "output_rows": cleaned, "warehouse_rows": spark.read.parquet(roots["warehouse"]),
               "database_rows": spark.read.orc(roots["database"]), "file_rows": files.select(written_for.alias("day"))}
    tagged = reduce(DataFrame.unionByName, (rows.groupBy("day").count().withColumn("of", F.lit(name)) for name, rows in counted.items()))
    counts = tagged.where(F.col("day").isin(*days)).groupBy(F.col("day").alias("run_date")).agg(
        *(F.coalesce(F.sum(F.when(F.col("of") == name, F.col("count"))), F.lit(0)).alias(name) for name in counted))
    passed = reduce(and_, (F.col(name) == F.col("output_rows") for name in ("warehouse_rows", "database_rows", "file_rows")))
    return counts.withColumns({"input_to_output_ratio": F.col("output_rows") / F.col("input_rows"),
                               "success_rate": passed.cast("double"), "passed": passed}).checkpoint()  # before a later run replaces the files


def etl_backfill(spark: SparkSession, tables_dir: str, first_day: dt.date | None = None, last_day: dt.date | None = None,
                 now: dt.datetime | None = None, output_root: str | None = None) -> DataFrame:
    """Run the ledger ETL for every day of a range and return the rows that the warehouse table holds for them."""
    run = run_etl_backfill(spark, tables_dir, first_day, last_day, now, output_root)
    W.append_rows(run["records"], f"{run['roots']['warehouse']}_reconciliation")
    return spark.read.parquet(run["roots"]["warehouse"]).where(F.col("day").isin(*run["days"])).select(*LEDGER_COLUMNS, "source")


# The ledger cleaning rules as SQL (with the run clock as a parameter), used by the tests.
DAILY_ETL_SQL_TEMPLATE = f"""
WITH l AS (SELECT DISTINCT id, data_date, revenue, cost, tax_amount, settle_date, region, memo
           FROM etl_rows WHERE regexp_full_match(source_file, 'landing/ledger/{ETL_RUN_DATE:%Y/%m/%d}/[^/]+')),
f AS (SELECT coalesce(id, 0) AS id, coalesce(data_date, '') AS data_date,
             CASE WHEN revenue IS NULL OR CAST(revenue AS VARCHAR) LIKE '%nan' THEN 0.0 ELSE revenue END AS revenue,
             CASE WHEN cost IS NULL OR CAST(cost AS VARCHAR) LIKE '%nan' THEN 0.0 ELSE cost END AS cost,
             trim(coalesce(tax_amount, '')) AS tax, trim(coalesce(settle_date, '')) AS sd, trim(coalesce(data_date, '')) AS dd,
             coalesce(region, '') AS region, coalesce(memo, '') AS memo FROM l)
SELECT id,
       CASE WHEN regexp_full_match(dd, '\\d{{4}}[-/]\\d{{1,2}}[-/]\\d{{1,2}}') AND (dd NOT LIKE '%-%' OR dd NOT LIKE '%/%')
            THEN CAST(try_strptime(replace(dd, '/', '-'), '%Y-%m-%d') AS TIMESTAMPTZ) END AS data_date,
       revenue, cost,
       CASE WHEN regexp_full_match(tax, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') THEN CAST(tax AS DOUBLE) END AS tax_amount,
       CASE WHEN regexp_full_match(sd, '\\d{{4}}[-/]\\d{{1,2}}[-/]\\d{{1,2}}') AND (sd NOT LIKE '%-%' OR sd NOT LIKE '%/%')
            THEN CAST(try_strptime(replace(sd, '/', '-'), '%Y-%m-%d') AS TIMESTAMPTZ) END AS settle_date,
       region, memo, revenue - cost AS profit, (revenue - cost) / nullif(revenue, 0) AS profit_margin,
       DATE '{ETL_RUN_DATE.isoformat()}' AS etl_execution_date, TIMESTAMPTZ '{{now}}' AS etl_process_timestamp
FROM f
"""


_PARSED_DATE = """CASE WHEN regexp_full_match(trim(data_date), '\\d{4}-\\d{1,2}-\\d{1,2}|\\d{4}/\\d{1,2}/\\d{1,2}')
  THEN CAST(try_strptime(replace(trim(data_date), '/', '-'), '%Y-%m-%d') AS DATE) END"""

ETL_BACKFILL_SQL_TEMPLATE = f"""
WITH x AS (SELECT * EXCLUDE source_file, {_PARSED_DATE} AS stored, CAST(try_strptime(regexp_extract(source_file,
             '^{LANDING_PREFIX}(\\d{{4}}/\\d\\d/\\d\\d)/[^/]+$', 1), '%Y/%m/%d') AS DATE) AS landed FROM etl_rows),
a AS (SELECT * EXCLUDE (stored, landed), landed AS day, 'files' AS source FROM x WHERE landed IS NOT NULL
      UNION ALL SELECT * EXCLUDE (stored, landed), stored, 'database' FROM x
      WHERE stored IS NOT NULL AND stored NOT IN (SELECT landed FROM x WHERE landed IS NOT NULL)),
l AS (SELECT DISTINCT * FROM a),
""" + DAILY_ETL_SQL_TEMPLATE[DAILY_ETL_SQL_TEMPLATE.index("f AS ("):].replace(" FROM l)", ", day, source FROM l)").replace(
    f"DATE '{ETL_RUN_DATE.isoformat()}' AS etl_execution_date", "day AS etl_execution_date").replace(
    "AS etl_process_timestamp", "AS etl_process_timestamp, source")


def fiscal_quarter_totals(spark: SparkSession, tables_dir: str,
                          fiscal_start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Revenue per fiscal quarter of the ledger lines' data dates (fiscal year starting in July)."""
    rows = read_table(spark, tables_dir, "etl_rows").select(
        F.to_date(D.parse_ymd("data_date")).alias("d"),
        F.when(F.col("revenue").isNull() | F.isnan("revenue"), 0.0).otherwise(F.col("revenue")).alias("revenue"))
    fq = rows.where(F.col("d").isNotNull()).select(D.fiscal_quarter(F.col("d"), fiscal_start_month).alias("q"), "revenue")
    return (fq.groupBy("q.fiscal_year", "q.quarter")
            .agg(F.first("q.quarter_start").alias("quarter_start"), F.first("q.quarter_end").alias("quarter_end"),
                 F.sum("revenue").alias("revenue"), F.count("*").alias("rows")))


FISCAL_QUARTER_TOTALS_SQL = f"""
WITH p AS (SELECT trim(data_date) AS t,
                  CASE WHEN revenue IS NULL OR CAST(revenue AS VARCHAR) LIKE '%nan' THEN 0.0 ELSE revenue END AS revenue
           FROM etl_rows),
d AS (SELECT CAST(try_strptime(replace(t, '/', '-'), '%Y-%m-%d') AS DATE) AS d, revenue FROM p
      WHERE regexp_full_match(t, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}|\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}')),
k AS (SELECT d, revenue, (month(d) - {FISCAL_START_MONTH} + 12) % 12 AS k FROM d WHERE d IS NOT NULL),
q AS (SELECT CAST(CASE WHEN month(d) >= {FISCAL_START_MONTH} THEN year(d) ELSE year(d) - 1 END AS INTEGER) AS fiscal_year,
             CAST(k // 3 + 1 AS INTEGER) AS quarter,
             CAST(date_trunc('month', d) - to_months(CAST(k % 3 AS INTEGER)) AS DATE) AS quarter_start, revenue FROM k)
SELECT fiscal_year, quarter, quarter_start, last_day(quarter_start + INTERVAL 2 MONTH) AS quarter_end,
       sum(revenue) AS revenue, count(*) AS rows
FROM q GROUP BY fiscal_year, quarter, quarter_start
"""


def date_macros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar functions applied to every distinct data_date string of the ledger lines."""
    d = read_table(spark, tables_dir, "etl_rows").select("data_date").where(F.col("data_date").isNotNull()).distinct()
    c = F.col("data_date")
    return d.select("data_date",
                    D.ds_format(c, "%Y-%m-%d", "%m/%d/%Y").alias("formatted"),
                    D.ds_add(c, 5).alias("plus_5"), D.ds_subtract(c, 5).alias("minus_5"),
                    D.month_start(c).alias("month_start"), D.month_end(c).alias("month_end"))


_YMD_OK = "regexp_full_match({c}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL"

DATE_MACROS_SQL = f"""
WITH d AS (SELECT DISTINCT data_date FROM etl_rows WHERE data_date IS NOT NULL),
p AS (SELECT data_date, CASE WHEN {_YMD_OK.format(c='data_date')} THEN CAST(strptime(data_date, '%Y-%m-%d') AS DATE) END AS x FROM d)
SELECT data_date,
       coalesce(strftime(x, '%m/%d/%Y'), data_date) AS formatted,
       coalesce(strftime(x + 5, '%Y-%m-%d'), data_date) AS plus_5,
       coalesce(strftime(x - 5, '%Y-%m-%d'), data_date) AS minus_5,
       coalesce(strftime(date_trunc('month', x), '%Y-%m-%d'), data_date) AS month_start,
       coalesce(strftime(last_day(x), '%Y-%m-%d'), data_date) AS month_end
FROM p
"""


def date_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inclusive daily dates between each distinct (data_date, settle_date) pair."""
    pairs = (read_table(spark, tables_dir, "etl_rows").select("data_date", "settle_date")
             .where(F.col("data_date").isNotNull() & F.col("settle_date").isNotNull()).distinct())
    return pairs.select("data_date", "settle_date", D.date_range_array("data_date", "settle_date").alias("days"))


DATE_SPANS_SQL = f"""
WITH d AS (SELECT DISTINCT data_date, settle_date FROM etl_rows WHERE data_date IS NOT NULL AND settle_date IS NOT NULL),
p AS (SELECT *, CASE WHEN {_YMD_OK.format(c='data_date')} THEN CAST(strptime(data_date, '%Y-%m-%d') AS DATE) END AS a,
                CASE WHEN {_YMD_OK.format(c='settle_date')} THEN CAST(strptime(settle_date, '%Y-%m-%d') AS DATE) END AS b
      FROM d)
SELECT data_date, settle_date,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN
            list_transform(generate_series(least(a, b), greatest(a, b), INTERVAL 1 DAY), lambda x: strftime(x, '%Y-%m-%d'))
            ELSE [data_date, settle_date] END AS days
FROM p
"""


def sync_day(sync_rows: DataFrame, run_date: dt.date) -> DataFrame:
    """Pick the day's source (database rows when there are any, else files) and clean by name."""
    offered = C.filter_day(C.normalize_names(sync_rows), "date_column", run_date)
    if offered.isEmpty():
        raise W.EmptyInputError(f"no origin offers rows for {run_date}")
    origin = "files" if offered.where(F.col("origin") == "database").isEmpty() else "database"
    chosen = offered.where(F.col("origin") == origin)
    filled = C.fill_by_name(chosen, {"numeric_col": 0.0, "string_col": "", "date_col": "1970-01-01"})
    converted = filled.withColumn("date_col", D.parse_ymd("date_col"))
    return C.require_status(C.derive_sum(converted)).select(*SYNC_COLUMNS)


def hourly_sync(spark: SparkSession, tables_dir: str, run_date: dt.date = SYNC_RUN_DATE,
                output_root: str | None = None) -> DataFrame:
    """Sync one day of offered rows into the three sinks; returns the warehouse table's rows for the day."""
    cleaned = sync_day(read_table(spark, tables_dir, "sync_rows"), run_date).persist()
    try:
        roots = _sink_roots(spark, output_root, "sync")
        load_day(cleaned, roots, run_date)
    finally:
        cleaned.unpersist()
    return read_back(spark, roots, run_date)["warehouse"].select(*SYNC_COLUMNS)


_SYNC_DAY = f"CAST(date_column AS DATE) = DATE '{SYNC_RUN_DATE.isoformat()}'"

HOURLY_SYNC_SQL = f"""
WITH c AS (SELECT * FROM sync_rows WHERE {_SYNC_DAY}),
o AS (SELECT CASE WHEN count(*) FILTER (WHERE origin = 'database') > 0 THEN 'database' ELSE 'files' END AS origin FROM c),
f AS (SELECT record_id, c.origin, date_column,
             CASE WHEN numeric_col IS NULL OR CAST(numeric_col AS VARCHAR) LIKE '%nan' THEN 0.0 ELSE numeric_col END AS numeric_col,
             coalesce(string_col, '') AS string_col, trim(coalesce(date_col, '1970-01-01')) AS dc,
             value_a, value_b, status
      FROM c JOIN o ON c.origin = o.origin)
SELECT record_id, origin, date_column, numeric_col, string_col,
       CASE WHEN regexp_full_match(dc, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}|\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}')
            THEN CAST(try_strptime(replace(dc, '/', '-'), '%Y-%m-%d') AS TIMESTAMPTZ) END AS date_col,
       value_a, value_b, status, value_a + value_b AS calculated_value
FROM f WHERE status IS NOT NULL
"""


def day_extract(spark: SparkSession, tables_dir: str, run_date: dt.date = SYNC_RUN_DATE) -> DataFrame:
    """The database's rows for one day, sorted by record id (the sink applies the order)."""
    rows = read_table(spark, tables_dir, "sync_rows").where(F.col("origin") == "database")
    return (C.filter_day(rows, "date_column", run_date)
            .select("record_id", "date_column", "value_a", "value_b", "status")
            .orderBy("record_id"))


DAY_EXTRACT_SQL = f"""
SELECT record_id, date_column, value_a, value_b, status FROM sync_rows
WHERE origin = 'database' AND {_SYNC_DAY} ORDER BY record_id
"""
