"""Report building blocks: month-to-date extracts, shares, summaries, period totals and growth.

Growth "against the previous row" needs a lag over the whole report in
(period, date, id) order.  Instead of one unpartitioned window, rows are
lagged within chunks of (period, day, id block), and each chunk's first row
takes the last value of the chunk before it from a small table with one row
per chunk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetry.functions.dates import iso_week, weekday_name
from flowmetry.operators.ordered import with_previous


def month_to_date(report_rows: DataFrame, report_type: str, run_date: dt.date) -> DataFrame:
    """Rows of one report type dated from the first of run_date's month through the end of run_date."""
    start = dt.datetime(run_date.year, run_date.month, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)
    return (report_rows.where((F.col("report_type") == report_type)
                              & (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
            .select("row_id", "date", "value"))


def totals(df: DataFrame, value: str = "value") -> dict:
    """Sum (0 when there is nothing to add), mean, min, max and row count, as one small aggregate."""
    r = df.agg(F.sum(value).alias("sum"), F.avg(value).alias("avg"), F.min(value).alias("min"),
               F.max(value).alias("max"), F.count("*").alias("rows")).first()
    return {"sum": r["sum"] if r["sum"] is not None else 0.0, "avg": r["avg"], "min": r["min"],
            "max": r["max"], "rows": r["rows"]}


def share_pct(value: Column, total: float) -> Column:
    """value / total * 100; null when the value is null or the total is 0."""
    if not total:
        return F.lit(None).cast("double")
    return value / F.lit(float(total)) * 100.0


def audit(df: DataFrame, report_type: str, run_date: dt.date, now: dt.datetime) -> DataFrame:
    return df.withColumns({"report_type": F.lit(report_type),
                           "report_period": F.lit(run_date.isoformat()),
                           "report_generation_time": F.lit(now).cast("timestamp")})


def summary_rows(df: DataFrame, stats: dict) -> DataFrame:
    """Four rows (metric, value): Total, Average, Min, Max."""
    spark = df.sparkSession
    return spark.createDataFrame(
        [("Total", float(stats["sum"])), ("Average", stats["avg"]), ("Min", stats["min"]), ("Max", stats["max"])],
        "metric string, value double")


ROW_BLOCK = 1_000_000


def lag_in_order(df: DataFrame, period: str, order: list[str], value: str, out: str) -> DataFrame:
    """Value of the previous row in (period, *order) order, across period borders.

    The scan is cut into chunks of (period, day, block of ids) that follow the
    report order, so no task holds a whole week or month; the chunk summaries
    carry the last value across chunk borders (see :func:`with_previous`).
    ``order`` is (timestamp column, id column); rows with a null period or
    timestamp are not expected (the extract drops undated rows).
    """
    ts_col, id_col = order
    keyed = df.withColumns({
        "__order": F.struct(F.col(period), F.col(ts_col), F.col(id_col)),
        "__chunk": F.struct(F.col(period), F.unix_date(F.to_date(ts_col)),
                            F.floor(F.col(id_col) / ROW_BLOCK).cast("long")),
    })
    prev = with_previous(keyed, [], "__order", [value], "__chunk", prefix="__prev_")
    return prev.withColumnRenamed(f"__prev_{value}", out).drop("__order", "__chunk")


def growth_pct(value: Column, prev: Column) -> Column:
    return F.when(prev != 0, (value - prev) / prev * 100.0)


def weekly(extract: DataFrame, run_date: dt.date, now: dt.datetime) -> DataFrame:
    stats = totals(extract)
    if stats["rows"] == 0:
        return audit(extract.select("row_id", "date", "value",
                                    F.lit(None).cast("string").alias("day_of_week"),
                                    F.lit(None).cast("double").alias("weekly_pct"),
                                    F.lit(None).cast("string").alias("metric")), "weekly", run_date, now)
    detail = extract.select("row_id", "date", "value", weekday_name(F.col("date")).alias("day_of_week"),
                            share_pct(F.col("value"), stats["sum"]).alias("weekly_pct"),
                            F.lit(None).cast("string").alias("metric"))
    summary = summary_rows(extract, stats)
    return audit(detail.unionByName(summary, allowMissingColumns=True), "weekly", run_date, now)


def monthly(extract: DataFrame, run_date: dt.date, now: dt.datetime) -> DataFrame:
    rows = extract.withColumn("week_of_month", iso_week(F.col("date")))
    lagged = lag_in_order(rows, "week_of_month", ["date", "row_id"], "value", "prev_week_value")
    out = lagged.select("row_id", "date", "value", "week_of_month", "prev_week_value",
                        growth_pct(F.col("value"), F.col("prev_week_value")).alias("wow_growth"))
    return audit(out, "monthly", run_date, now)


def quarterly(extract: DataFrame, run_date: dt.date, now: dt.datetime) -> DataFrame:
    stats = totals(extract)
    rows = extract.withColumn("month", F.month("date"))
    lagged = lag_in_order(rows, "month", ["date", "row_id"], "value", "prev_month_value")
    out = lagged.select("row_id", "date", "value", "month", "prev_month_value",
                        growth_pct(F.col("value"), F.col("prev_month_value")).alias("mom_growth"),
                        share_pct(F.col("value"), stats["sum"]).alias("pct_of_quarter"))
    return audit(out, "quarterly", run_date, now)


UNITS = {"day": "DAY", "week": "WEEK", "month": "MONTH"}


def period_totals(rows: DataFrame, unit: str) -> DataFrame:
    """Total (0 when no values), mean and row count per day, ISO week (Monday) or month."""
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {sorted(UNITS)}")
    return (rows.where(F.col("date").isNotNull())
            .groupBy(F.to_date(F.date_trunc(UNITS[unit], "date")).alias("period_start"))
            .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"), F.avg("value").alias("mean"),
                 F.count("*").alias("rows")))


def shift_period(d: Column, unit: str, n: int) -> Column:
    if unit == "day":
        return F.date_add(d, n)
    if unit == "week":
        return F.date_add(d, 7 * n)
    return F.add_months(d, n)


def period_growth(totals_df: DataFrame, unit: str) -> DataFrame:
    """Growth of each period's total against the calendar period right before it."""
    prev = totals_df.select(shift_period(F.col("period_start"), unit, 1).alias("period_start"),
                            F.col("total").alias("prev_total"))
    joined = totals_df.join(prev, "period_start", "left")
    return joined.select("period_start", "total", "prev_total",
                         growth_pct(F.col("total"), F.col("prev_total")).alias("growth_pct"))


def column_widths(report: DataFrame) -> DataFrame:
    """Per column, in report order: max(header length, longest rendered value) + 2 (null renders empty)."""
    lengths = report.agg(*[F.max(F.length(F.coalesce(F.col(c).cast("string"), F.lit("")))).alias(f"c{i}")
                           for i, c in enumerate(report.columns)])
    stacked = lengths.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"),
                 (F.greatest(F.coalesce(F.col(f"c{i}"), F.lit(0)), F.lit(len(c))) + 2).cast("int").alias("width"))
        for i, c in enumerate(report.columns)])).alias("s"))
    return stacked.select("s.pos", "s.column_name", "s.width").orderBy("pos").drop("pos")


def no_data_placeholder(spark, report_type: str, run_date: dt.date) -> DataFrame:
    return spark.createDataFrame([(f"No data available for {report_type} report {run_date.isoformat()}",)],
                                 "message string")
