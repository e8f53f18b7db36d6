"""Database reads and parameterised SQL.

``read_jdbc`` splits a numeric column into ranges so each partition issues its
own query; ``run_sql`` binds named parameters instead of pasting values into
the text; ``run_report_sql`` turns a report's date tokens into such parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None, names: list[str] | None = None) -> DataFrame:
    """A table or ``(query) alias`` over JDBC, split by ``column`` when bounds are given.

    ``names`` renames the columns by position, only when the counts match.
    """
    props = properties or {}
    if column is not None:
        df = spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                             numPartitions=num_partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    if names and len(names) == len(df.columns):
        df = df.toDF(*names)
    return df


def run_sql(spark: SparkSession, sql: str, params: dict | None = None) -> DataFrame:
    """Run SQL with bound named parameters (``:name``) over the session's tables and views."""
    return spark.sql(sql, args=params or {})


REPORT_TOKENS = {"{{date}}": ":report_date", "{{month_start}}": ":month_start", "{{month_end}}": ":month_end"}


def run_report_sql(spark: SparkSession, sql_template: str, run_date: dt.date) -> DataFrame:
    """Fill the date tokens of a report query as bound parameters and run it.

    ``month_end`` is the run date itself, so the range is month to date.
    """
    sql = sql_template
    for token, marker in REPORT_TOKENS.items():
        sql = sql.replace(token, marker)
    params = {"report_date": run_date, "month_start": run_date.replace(day=1), "month_end": run_date}
    used = {k: v for k, v in params.items() if f":{k}" in sql}
    return spark.sql(sql, args=used)
