"""Tables in parts: what a change rewrites, and what a comparison reads."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from flowmetry.operators import keyed_tables
from flowmetry.operators import tables as TB


def files(path):
    """Each part's data files with the time of their last change."""
    return {part.name: {f.name: os.stat(f).st_mtime_ns for f in part.glob("*.parquet")} for part in Path(path).glob(f"{keyed_tables.PART}=*")}


def latest(current, changes):
    return current.unionByName(changes).groupBy("k").agg(F.max_by("v", "at").alias("v"), F.max("at").alias("at"))


def test_one_changed_key_rewrites_one_part(spark, tmp_path):
    path, part = f"{tmp_path}/table", keyed_tables.hashed(["k"], 16)
    rows = spark.range(500).select(F.col("id").alias("k"), F.lit("old").alias("v"), F.lit(1).alias("at"))
    keyed_tables.write(rows, path, part)
    before = files(path)
    change = spark.createDataFrame([(77, "new", 2)], "k bigint, v string, at int")
    (touched,) = keyed_tables.merge(spark, path, change, part, latest)
    after = files(path)
    assert len(before) == 16 and [name for name in before if before[name] != after[name]] == [f"{keyed_tables.PART}={touched}"]
    assert {r.k: r.v for r in keyed_tables.read(spark, path).collect()} == {k: "new" if k == 77 else "old" for k in range(500)}
    assert keyed_tables.merge(spark, path, change.limit(0), part, latest) == [] and files(path) == after


def test_observations_may_be_merged_again(spark, tmp_path, sf001):
    seen = TB.observations(spark.read.parquet(f"{sf001}/task_runs.parquet").dropDuplicates())
    half = F.xxhash64("run_id", "try_number") % 2 == 0
    path, part = f"{tmp_path}/state", keyed_tables.hashed(TB.INSTANCE, 8)
    keyed_tables.write(TB.merge_state(seen.limit(0), seen.where(half)), path, part)
    for _ in range(2):
        keyed_tables.merge(spark, path, seen.where(~half), part, TB.merge_state)
    found = keyed_tables.read(spark, path, seen.schema).drop(keyed_tables.PART)
    expected = TB.merge_state(seen.limit(0), seen).select(*found.columns)
    assert found.count() == expected.count() and found.exceptAll(expected).count() == 0


def test_comparison_reads_differing_parts_only(spark, tmp_path):
    rows = spark.range(1000).select("id", (F.col("id") * 1.5).alias("x"), F.when(F.col("id") % 3 > 0, "a").alias("s"), F.create_map(F.lit("m"), "id").alias("tags"))
    changed = rows.where("id != 950").withColumn("s", F.when(F.col("id") == 120, "b").otherwise(F.col("s"))).withColumn("x", F.col("x") + F.when(F.col("id") == 130, 1e-5).otherwise(0.0))
    for name, table in (("a", rows), ("b", changed.repartition(3))):
        keyed_tables.write_snapshot(table, f"{tmp_path}/{name}", keyed_tables.ranges("id", 100))
    assert keyed_tables.differing_parts(spark, f"{tmp_path}/a", f"{tmp_path}/b") == [1, 9]
    for name in files(f"{tmp_path}/a/rows").keys() - {f"{keyed_tables.PART}=1", f"{keyed_tables.PART}=9"}:
        for file in Path(f"{tmp_path}/a/rows/{name}").glob("*.parquet"):
            file.write_bytes(b"unreadable")  # deliberately damaged: equal parts need no reading
    without_maps = rows.drop("tags").schema
    there = keyed_tables.diff_snapshots(spark, f"{tmp_path}/a", f"{tmp_path}/b", ["id"], without_maps).collect()
    back = keyed_tables.diff_snapshots(spark, f"{tmp_path}/b", f"{tmp_path}/a", ["id"], without_maps).collect()
    assert sorted(map(tuple, there)) == [(120, "changed", "s"), (950, "removed", "")]
    assert sorted(map(tuple, back)) == [(120, "changed", "s"), (950, "added", "")]
    assert keyed_tables.diff_snapshots(spark, f"{tmp_path}/b", f"{tmp_path}/b", ["id"], without_maps).count() == 0
