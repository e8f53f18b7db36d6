"""Cleaning steps for landed and offered rows, each a single projection or filter.

Steps inspect ``df.schema`` once on the driver and emit one ``select``: a step
that names absent columns is skipped, as the pipelines it serves receive files
of more than one layout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetry.functions.dates import parse_ymd

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case column names with spaces turned into underscores; a collision is an error."""
    names = [c.lower().replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {names}")
    return df.toDF(*names)


def dedupe_rows(df: DataFrame, ignore: list[str] | None = None) -> DataFrame:
    """Drop rows equal in every column (nulls equal), optionally ignoring some columns."""
    if not ignore:
        return df.dropDuplicates()
    return df.dropDuplicates([c for c in df.columns if c not in ignore])


def fill_by_type(df: DataFrame, run_ts: dt.datetime | None = None, skip: list[str] | None = None) -> DataFrame:
    """Missing numbers (null or NaN) become 0, strings '', typed timestamps the run time."""
    skip = set(skip or [])
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in skip:
            cols.append(c)
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            cols.append(F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, NUMERIC):
            cols.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.coalesce(c, F.lit("")).alias(f.name))
        elif isinstance(f.dataType, T.TimestampType) and run_ts is not None:
            cols.append(F.coalesce(c, F.lit(run_ts).cast("timestamp")).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def fill_by_name(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Fill the named columns that exist (NaN counts as missing for floats); absent names are ignored."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in values:
            missing = c.isNull()
            if isinstance(types[name], (T.FloatType, T.DoubleType)):
                missing = missing | F.isnan(c)
            c = F.when(missing, F.lit(values[name]).cast(types[name])).otherwise(c).alias(name)
        cols.append(c)
    return df.select(*cols)


# Plain decimal text: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def parse_amount(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def coerce_types(df: DataFrame, date_columns: list[str] | None = None) -> DataFrame:
    """``*_date`` (and named) text columns become timestamps, ``*_amount`` text becomes double."""
    named = set(date_columns or [])
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in df.columns:
        c = F.col(name)
        is_text = isinstance(types[name], T.StringType)
        if is_text and (name.endswith("_date") or name in named):
            c = parse_ymd(c).alias(name)
        elif is_text and name.endswith("_amount"):
            c = parse_amount(c).alias(name)
        cols.append(c)
    return df.select(*cols)


def derive_profit(df: DataFrame) -> DataFrame:
    """profit = revenue - cost and profit_margin = profit / revenue (null when revenue is 0)."""
    if not {"revenue", "cost"} <= set(df.columns):
        return df
    profit = F.col("revenue") - F.col("cost")
    return df.withColumns({"profit": profit, "profit_margin": F.try_divide(profit, F.col("revenue"))})


def derive_sum(df: DataFrame) -> DataFrame:
    """calculated_value = value_a + value_b when both columns exist; a missing operand propagates."""
    if not {"value_a", "value_b"} <= set(df.columns):
        return df
    return df.withColumn("calculated_value", F.col("value_a") + F.col("value_b"))


def require_status(df: DataFrame) -> DataFrame:
    return df.where(F.col("status").isNotNull()) if "status" in df.columns else df


def add_etl_audit(df: DataFrame, run_date: dt.date, now: dt.datetime) -> DataFrame:
    return df.withColumns({"etl_execution_date": F.lit(run_date),
                           "etl_process_timestamp": F.lit(now).cast("timestamp")})


def filter_day(df: DataFrame, ts_col: str, day: dt.date) -> DataFrame:
    """Rows whose timestamp falls on ``day`` (UTC), as a range predicate that reaches the scan."""
    start = dt.datetime.combine(day, dt.time(0), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return df.where((F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end)))


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates and filling absent columns with null.

    Columns whose types differ between frames are read as text first, so that a
    file holding numbers and one holding text for the same column both load.
    """
    types: dict[str, set] = {}
    for f in frames:
        for fld in f.schema.fields:
            types.setdefault(fld.name, set()).add(fld.dataType.simpleString())
    clash = {n for n, ts in types.items() if len(ts) > 1}
    out = None
    for f in frames:
        g = f.select(*[F.col(c).cast("string").alias(c) if c in clash else F.col(c) for c in f.columns])
        out = g if out is None else out.unionByName(g, allowMissingColumns=True)
    return out


def apply_steps(df: DataFrame, steps) -> DataFrame:
    """Chain user-written ``DataFrame -> DataFrame`` steps in order."""
    for step in steps:
        df = df.transform(step)
    return df
