"""Snapshots of tables: copy with a manifest, restore with verification, retention and lookup.

A snapshot is one folder per backup id holding one Parquet dataset per table,
a ``_manifest`` dataset (one row per table with its row count and an
order-independent checksum) and, for full snapshots, each table's schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Retention in days per environment.
DEFAULT_RETENTION = {"dev": 7, "qa": 14, "prod": 30}


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def checksum(df: DataFrame) -> Column:
    """Order-independent checksum of the rows: the sum of 64-bit row hashes, as text.

    The hash skips nulls, so each value's null flag is hashed with it: a value in another column is another row.
    """
    h = F.xxhash64(*[x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]).cast("decimal(38,0)")
    return F.coalesce(F.sum(h), F.lit(0).cast("decimal(38,0)")).cast("string")


def backup_id(environment: str, backup_type: str, now: dt.datetime) -> str:
    return f"{environment}_{backup_type}_{now:%Y%m%d_%H%M%S}"


def snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str, environment: str,
             backup_type: str, now: dt.datetime) -> DataFrame:
    """Copy each table under ``root/<backup_id>/<table>`` and write the manifest beside them."""
    if backup_type not in ("full", "incremental"):
        raise ValueError("backup_type must be 'full' or 'incremental'")
    bid = backup_id(environment, backup_type, now)
    folder = f"{root.rstrip('/')}/{bid}"
    entries = None
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        if backup_type == "full":
            spark.createDataFrame([(df.schema.json(),)], "schema string").write.mode("errorifexists").json(
                f"{folder}/_schema/{name}")
        copy = spark.read.parquet(f"{folder}/{name}")
        entry = copy.agg(F.count("*").alias("row_count"), checksum(copy).alias("checksum")).select(
            F.lit(bid).alias("backup_id"), F.lit(now).cast("timestamp").alias("backup_ts"),
            F.lit(name).alias("table_name"), "row_count",
            F.lit("schema+data" if backup_type == "full" else "data").alias("file_type"), "checksum")
        entries = entry if entries is None else entries.unionByName(entry)
    entries.write.mode("errorifexists").parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest")


class MissingSnapshotError(RuntimeError):
    pass


def restore(spark: SparkSession, snapshot_folder: str, target_root: str, current: dict[str, DataFrame],
            tables: list[str] | None = None, dry_run: bool = False,
            critical: list[str] | None = None) -> DataFrame:
    """Restore chosen tables from a snapshot folder and verify row counts against its manifest."""
    manifest = {r.table_name: r.row_count for r in spark.read.parquet(f"{snapshot_folder}/_manifest").collect()}
    chosen = tables or sorted(manifest)
    rows = []
    for name in chosen:
        src = f"{snapshot_folder}/{name}"
        present = path_exists(spark, src)
        if not present and name in (critical or []):
            raise MissingSnapshotError(f"snapshot data of critical table {name} is missing")
        if dry_run or not present:
            restored = current[name].count() if name in current else 0
        else:
            target = f"{target_root.rstrip('/')}/{name}"
            spark.read.parquet(src).write.mode("overwrite").parquet(target)
            restored = spark.read.parquet(target).count()
        expected = manifest.get(name)
        rows.append((name, expected, restored, present, bool(present and expected == restored)))
    return spark.createDataFrame(rows, "table_name string, expected_rows bigint, restored_rows bigint, "
                                       "files_present boolean, matches boolean")


def expired(manifests: DataFrame, now: dt.datetime, retention: dict[str, int] | None = None) -> DataFrame:
    """File entries of manifests strictly older than their environment's retention (<= 0 keeps all)."""
    days = retention or DEFAULT_RETENTION
    limit = F.create_map(*[x for k, v in days.items() for x in (F.lit(k), F.lit(v))])[F.col("environment")]
    cutoff = F.lit(now).cast("timestamp") - F.make_dt_interval(limit)
    old = manifests.where((limit > 0) & F.col("backup_ts").isNotNull() & (F.col("backup_ts") < cutoff))
    return (old.select("backup_id", "environment", "backup_ts", F.explode_outer("files").alias("f"))
            .select("backup_id", "environment", "backup_ts", F.col("f.file_name").alias("file_name"),
                    F.col("f.file_size").alias("file_size")))


def nearest(manifests: DataFrame, requested: list[dt.date]) -> DataFrame:
    """Per requested date and environment, the manifest nearest in whole days (ties: earlier, smaller id)."""
    usable = manifests.where(F.col("backup_ts").isNotNull())
    # Each manifest is compared with every requested date: the fan-out is the length of the parameter list.
    cand = usable.select("environment", "backup_id", "backup_ts",
                         F.explode(F.array(*[F.lit(d) for d in requested])).alias("requested_date"))
    gap = F.abs(F.datediff(F.col("requested_date"), F.to_date("backup_ts")))
    best = (cand.withColumn("day_gap", gap)
            .groupBy("requested_date", "environment")
            .agg(F.min_by(F.struct("backup_id", "backup_ts", "day_gap"),
                          F.struct("day_gap", "backup_ts", "backup_id")).alias("b")))
    return best.select("requested_date", "environment", "b.backup_id", "b.backup_ts",
                       F.col("b.day_gap").cast("int").alias("day_gap"))


NAME_TIME = r"_(\d{8})_(\d{6})$"


def name_time(backup_id_col: Column) -> Column:
    """The time encoded in a ``..._YYYYMMDD_HHMMSS`` id; null when absent or not a valid time."""
    digits = F.concat(F.regexp_extract(backup_id_col, NAME_TIME, 1), F.regexp_extract(backup_id_col, NAME_TIME, 2))
    return F.when(backup_id_col.rlike(NAME_TIME), F.try_to_timestamp(digits, F.lit("yyyyMMddHHmmss")))


def latest(manifests: DataFrame, only_id: str | None = None) -> DataFrame:
    """Newest usable snapshot per (environment, backup_type), by the time in its id."""
    named = manifests.withColumn("name_time", name_time(F.col("backup_id"))).where(F.col("name_time").isNotNull())
    if only_id is not None:
        named = named.where(F.col("backup_id") == only_id)
    best = (named.groupBy("environment", "backup_type")
            .agg(F.max_by(F.struct("backup_id", "name_time"), F.struct("name_time", "backup_id")).alias("b")))
    return best.select("environment", "backup_type", "b.backup_id", "b.name_time")
