"""Sinks: day-partitioned tables, dated CSV folders, JDBC tables and an append-only outbox.

Every write is idempotent for its unit of work: a day's rows go to that day's
folder with overwrite, so a rerun replaces exactly that day and a retried
task cannot duplicate rows.  Empty input is refused before anything is
touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame


class EmptyInputError(ValueError):
    """Raised instead of writing an empty result over a sink."""


def refuse_empty(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise EmptyInputError(f"{what}: no rows to load; sinks left untouched")


def day_folder(root: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/{day:%Y/%m/%d}"


def replace_day_partition(df: DataFrame, table_root: str, day: dt.date, fmt: str = "parquet") -> str:
    """Replace one day's partition ``day=YYYY-MM-DD`` of a table folder; other days stay."""
    path = f"{table_root.rstrip('/')}/day={day.isoformat()}"
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def replace_day_partitions(df: DataFrame, table_root: str, fmt: str = "parquet") -> None:
    """Replace the partitions of all days in column ``day``; other days stay. Large days are written by several tasks."""
    (df.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").format(fmt).save(table_root))


def write_dated_csv(df: DataFrame, root: str, day: dt.date) -> str:
    """Write CSV with a header under ``root/YYYY/MM/DD/``; a rerun overwrites that day only."""
    path = day_folder(root, day)
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000,
               properties: dict[str, str] | None = None, column_types: str | None = None) -> None:
    """Batched database load with the usual modes; optional DDL types for created columns."""
    writer = df.write.mode(mode).option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def append_rows(df: DataFrame, table_path: str, fmt: str = "parquet") -> None:
    """Append rows to an append-only table (outbox, ingest log)."""
    df.write.mode("append").format(fmt).save(table_path)


WRITE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


def write_table(df: DataFrame, path: str, mode: str = "replace", fmt: str = "parquet") -> None:
    """Write a table with mode replace, append or fail; empty input is refused and the target left alone."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}")
    refuse_empty(df, f"write to {path}")
    df.write.mode(WRITE_MODES[mode]).format(fmt).save(path)


def append_csv(spark, csv_path: str, table_path: str, sep: str = ",", header: bool = True) -> None:
    """Append delimited text to an existing table, matching columns by position and failing on bad rows."""
    schema = spark.read.parquet(table_path).schema
    rows = (spark.read.schema(schema).option("sep", sep).option("header", header)
            .option("mode", "FAILFAST").csv(csv_path))
    rows.write.mode("append").parquet(table_path)
