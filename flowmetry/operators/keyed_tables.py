"""Tables cut into parts by key, so that changes and comparisons touch only the parts that they concern.

A row's part follows from its key alone: :func:`hashed` spreads any key evenly, :func:`ranges` keeps neighbouring numbers
together. Every part is a partition folder. Choose the number of parts so that one holds some hundred thousand rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetry.operators.compare import diff_tables
from flowmetry.session import scratch_dir

PART = "part__"


def hashed(keys: list[str], parts: int) -> Column:
    """One of ``parts`` parts, evenly filled whatever the keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def ranges(key: str, width: int) -> Column:
    """Parts of ``width`` consecutive numbers."""
    return F.floor(F.col(key) / width).cast("int")


def write(rows: DataFrame, path: str, part: Column) -> None:
    """Write a new table, a folder for each part."""
    rows.withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).parquet(path)


def read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The whole table, with its parts in column ``part__``."""
    reader = spark.read
    return (reader.schema(T.StructType([*schema.fields, T.StructField(PART, T.IntegerType())])) if schema else reader).parquet(path)


def merge(spark: SparkSession, path: str, changes: DataFrame, part: Column, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
    """Rewrite the parts that ``changes`` concern with ``combine(their rows, changes)``; returns these parts.

    ``changes`` has the table's columns. ``combine`` must keep a row for every key it is given: to delete one, mark it.
    The new rows are written aside before they replace the old ones, so that a run that was cut off can be repeated.
    """
    touched = [r[0] for r in changes.select(part.alias(PART)).distinct().collect()]  # at most all parts
    if touched:
        current = read(spark, path, changes.schema).where(F.col(PART).isin(touched)).drop(PART)
        aside = scratch_dir(spark, "merge")
        write(combine(current, changes), aside, part)
        read(spark, aside, changes.schema).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path)
    return sorted(touched)


def _digests(rows: DataFrame) -> DataFrame:
    """Each part's number of rows and two sums over hashes of whole rows, which no order of rows changes."""
    values = [F.array_sort(F.map_entries(f.name)) if isinstance(f.dataType, T.MapType) else F.col(f.name) for f in rows.schema.fields if f.name != PART]
    # Nulls leave a hash as it was, so the places of nulls are hashed too.
    nulls = F.concat(*(F.when(value.isNull(), "1").otherwise("0") for value in values))
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *values).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    return rows.groupBy(PART).agg(F.count("*").alias("n"), *sums)


def write_snapshot(rows: DataFrame, path: str, part: Column) -> None:
    """Write a table in parts, and a digest of each part beside it."""
    write(rows, f"{path}/rows", part)
    _digests(read(rows.sparkSession, f"{path}/rows", rows.schema)).write.parquet(f"{path}/digests")


def differing_parts(spark: SparkSession, earlier: str, later: str) -> list[int]:
    """The parts whose digests differ between two snapshots, or that only one of them has."""
    before, after = (spark.read.parquet(f"{path}/digests").select(PART, F.struct("n", "sum_1", "sum_2").alias(side)) for path, side in ((earlier, "before"), (later, "after")))
    return sorted(r[0] for r in before.join(after, PART, "full_outer").where(~F.col("before").eqNullSafe(F.col("after"))).select(PART).collect())


def diff_snapshots(spark: SparkSession, earlier: str, later: str, keys: list[str], schema: T.StructType, tolerance: float = 0.001) -> DataFrame:
    """The keys whose rows differ between two snapshots: ``change`` (added, removed, changed) and the ``changed_columns``.

    Only parts with differing digests are read. Null equals null; fractions within ``tolerance`` are equal.
    """
    parts = differing_parts(spark, earlier, later)
    before, after = (read(spark, f"{path}/rows", schema).where(F.col(PART).isin(parts) if parts else F.lit(False)).drop(PART) for path in (earlier, later))
    side = F.col("side")
    change = F.when(side == "left_only", "removed").when(side == "right_only", "added").otherwise("changed")
    return diff_tables(before, after, keys, tolerance).select(*keys, change.alias("change"), F.array_join("columns", ",").alias("changed_columns"))
