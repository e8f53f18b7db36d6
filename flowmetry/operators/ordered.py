"""Ordered scans per key that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one
task.  Here each key is cut into time chunks; the window runs per
``(key, chunk)`` and a small per-chunk summary, scanned per key, carries the
state across chunk borders.  The result equals the unchunked window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def time_chunk(ts: Column | str, seconds: int = DAY_SECONDS) -> Column:
    """Index of the ``seconds``-long slice (from the epoch) that holds ``ts``."""
    return F.floor(F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
                   / F.lit(seconds * 1_000_000)).cast("long")


def with_previous(df: DataFrame, keys: list[str], order: str, cols: list[str],
                  chunk: str, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: its value in the preceding row of the same key.

    ``order`` must be unique within a key; ``chunk`` is a column that never
    decreases along ``order`` (for example :func:`time_chunk` of it).
    """
    part = [*keys, chunk]
    w = Window.partitionBy(*part).orderBy(order)
    local = df.select("*", F.row_number().over(w).alias("__pos"),
                      *[F.lag(c).over(w).alias(f"__lag_{c}") for c in cols])
    tails = df.groupBy(*part).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("__tail"))
    carry = tails.select(*part, F.lag("__tail").over(
        Window.partitionBy(*keys).orderBy(chunk)).alias("__carry"))
    joined = local.join(carry, part, "left")
    return joined.select(
        *df.columns,
        *[F.when(F.col("__pos") == 1, F.col("__carry")[c]).otherwise(F.col(f"__lag_{c}")).alias(prefix + c)
          for c in cols])


def with_running_max(df: DataFrame, keys: list[str], order: str, col: str,
                     chunk: str, out: str) -> DataFrame:
    """Add ``out``: the maximum of ``col`` over all rows of the key up to and including this one."""
    part = [*keys, chunk]
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("__local", F.max(col).over(w))
    per_chunk = df.groupBy(*part).agg(F.max(col).alias("__cmax"))
    carry = per_chunk.select(*part, F.max("__cmax").over(
        Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"))
    joined = local.join(carry, part, "left")
    return joined.select(*df.columns, F.greatest("__local", "__carry").alias(out))
