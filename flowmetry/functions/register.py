"""Make the date and path functions callable by name from SQL, as SQL functions of the session.

The bodies are SQL expressions, so calls stay inside whole-stage code
generation; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_YMD = "CASE WHEN ds RLIKE '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$' THEN to_date(try_to_timestamp(ds, 'yyyy-M-d')) END"

SQL_FUNCTIONS = {
    "ds_add": ("ds STRING, days INT", "STRING",
               f"coalesce(date_format(date_add({_YMD}, days), 'yyyy-MM-dd'), ds)"),
    "ds_subtract": ("ds STRING, days INT", "STRING",
                    f"coalesce(date_format(date_sub({_YMD}, days), 'yyyy-MM-dd'), ds)"),
    "month_start": ("ds STRING", "STRING", f"coalesce(date_format(trunc({_YMD}, 'MM'), 'yyyy-MM-dd'), ds)"),
    "month_end": ("ds STRING", "STRING", f"coalesce(date_format(last_day({_YMD}), 'yyyy-MM-dd'), ds)"),
    "object_uri": ("bucket STRING, path STRING", "STRING",
                   "concat('gs://', bucket, '/', regexp_replace(regexp_replace(path, '^gs://', ''), '^/', ''))"),
    "fiscal_quarter_number": ("d DATE, start_month INT", "INT",
                              "CAST(floor(pmod(month(d) - start_month, 12) / 3) + 1 AS INT)"),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions; returns their names."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return sorted(SQL_FUNCTIONS)
