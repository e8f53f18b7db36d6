"""Writes and reads that must not lose or confuse values."""

import gzip

import pytest
from pyspark.sql import functions as F

from flowmetry.functions import payloads as P
from flowmetry.operators.snapshots import checksum
from flowmetry.plans import settings
from flowmetry.sources.files import read_csv_files


def test_every_csv_file_of_a_folder_counts(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,a\n")
    (tmp_path / "C.CSV").write_text("x,y\n2,b\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"x,y\n3,c\n"))
    assert sorted(r.x for r in read_csv_files(spark, str(tmp_path)).collect()) == [1, 2, 3]


def test_a_folder_without_files_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv_files(spark, str(tmp_path))


def test_checksum_sees_a_value_in_another_column(spark):
    one, other = (spark.createDataFrame([row], "a string, b string") for row in (("v", None), (None, "v")))
    assert one.agg(checksum(one)).first() != other.agg(checksum(other)).first()


def test_variable_import_leaves_a_connection_of_the_same_key(spark, sf001, tmp_path):
    imported = settings.import_variables(spark, sf001, dry_run=True).first().entry_key
    stored = spark.read.parquet(f"{sf001}/config_entries.parquet")
    clash = stored.where("kind = 'connection'").limit(1).withColumn("entry_key", F.lit(imported))
    stored.unionByName(clash).write.parquet(f"{tmp_path}/in/config_entries.parquet")
    spark.read.parquet(f"{sf001}/config_imports.parquet").write.parquet(f"{tmp_path}/in/config_imports.parquet")
    actions = settings.import_variables(spark, f"{tmp_path}/in", output_root=f"{tmp_path}/out")
    table = spark.read.parquet(f"{tmp_path}/out/settings/v2")
    assert sorted(r.kind for r in table.where(F.col("entry_key") == imported).collect()) == ["connection", "variable"]
    report = {r.action: r["count"] for r in spark.read.parquet(f"{tmp_path}/out/reports/variables").collect()}
    assert sum(n for action, n in report.items() if action != "rejected") == actions.count()


def test_a_path_can_match_anything(spark):
    bodies = spark.createDataFrame([('{"a": {"b": 1}}',), ('{"a": {}}',)], "body string")
    assert [r[0] for r in bodies.select(P.json_path_matches(F.col("body"), "$.a.b", P.ANYTHING)).collect()] == [True, False]
