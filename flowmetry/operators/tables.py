"""Table upkeep on path-based tables: create, truncate, copy, describe, evolve, cascade deletes,
and the keyed merge of task observations into a current-state table.

Parquet tables take no row-level updates, so every change writes a new
version folder and then reads it; the version being read is never
overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetry.operators.snapshots import path_exists


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` unless one exists; True when it was created."""
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.parquet(path)
    return True


def truncate_table(spark: SparkSession, path: str) -> None:
    """Remove every row, keeping the schema; a missing table is an error."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"cannot truncate missing table {path}")
    schema = spark.read.parquet(path).schema
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table; a missing one is fine."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def copy_table(spark: SparkSession, source: DataFrame, target: str, where: str | None = None,
               columns: list[str] | None = None, truncate_target: bool = False,
               create_target: bool = False) -> DataFrame:
    """Insert-select into ``target`` matching columns by name; other target columns are null."""
    rows = source.where(where) if where else source
    rows = rows.select(*columns) if columns else rows
    if create_target:
        create_table(spark, target, rows.schema)
    if truncate_target:
        truncate_table(spark, target)
    target_schema = spark.read.parquet(target).schema
    aligned = rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in target_schema.fields])
    aligned.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def describe(name: str, df: DataFrame) -> list[tuple]:
    """(table_name, ordinal, column_name, data_type, nullable) for every column, in order."""
    return [(name, i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]


INTERVAL_COLUMNS = ["data_interval_start", "data_interval_end", "logical_date"]


class NullLogicalDateError(ValueError):
    pass


def upgrade_dag_runs(dag_runs: DataFrame) -> DataFrame:
    """Add the interval columns and logical_date = execution_date; refuse when it would be null."""
    out = dag_runs.withColumns({"data_interval_start": F.lit(None).cast("timestamp"),
                                "data_interval_end": F.lit(None).cast("timestamp"),
                                "logical_date": F.col("execution_date")})
    nulls = out.where(F.col("logical_date").isNull()).limit(1).count()
    if nulls:
        raise NullLogicalDateError("logical_date would be null for some runs")
    return out


def downgrade_dag_runs(dag_runs: DataFrame) -> DataFrame:
    return dag_runs.drop(*INTERVAL_COLUMNS)


def purge_before(dag_runs: DataFrame, task_runs: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """(kept runs, kept task attempts): runs executed before ``cutoff`` go, with their attempts."""
    deleted = dag_runs.where(F.col("execution_date") < F.lit(cutoff)).select("dag_id", "run_id").distinct()
    kept_runs = dag_runs.where(~(F.col("execution_date") < F.lit(cutoff)) | F.col("execution_date").isNull())
    kept_tasks = task_runs.join(deleted, ["dag_id", "run_id"], "left_anti")
    return kept_runs, kept_tasks


INSTANCE = ["dag_id", "task_id", "run_id", "map_index"]
STATE_FIELDS = ["try_number", "max_tries", "state", "start_date", "end_date", "duration", "recorded_at"]


def observations(task_runs: DataFrame) -> DataFrame:
    """Task attempts as state rows: the observed fields plus the set of tries seen."""
    return task_runs.select(*INSTANCE, *STATE_FIELDS, F.array(F.col("try_number")).alias("tries"))


def merge_state(current: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per task instance: the winning observation and the union of tries seen.

    The winner has the largest try_number, then the latest recorded_at, then a
    non-null state, then the latest end_date.  The merge is associative and
    idempotent, so batches may be applied in any order or more than once.
    """
    both = current.unionByName(batch)
    order = F.struct("try_number", "recorded_at", F.col("state").isNotNull(), "end_date", "duration", "start_date",
                     "max_tries", "state")
    merged = (both.groupBy(*INSTANCE)
              .agg(F.max_by(F.struct(*STATE_FIELDS), order).alias("w"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("tries")))).alias("tries")))
    return merged.select(*INSTANCE, *[F.col(f"w.{f}").alias(f) for f in STATE_FIELDS], "tries")
