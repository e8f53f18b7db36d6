"""Reading the exported run-history, metric and landing tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Reads are lazy: callers select columns and filter, and Catalyst pushes both
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmetry.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one table of the export folder ``tables_dir``."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))
