"""File sources, table sinks, SQL functions, diffs, ratios and severity ranks on small hand-built rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from flowmetry.sources.files import load_csv_table
from flowmetry.functions.register import register_functions
from flowmetry.functions.text import severity_rank
from flowmetry.operators.cleaning import apply_steps
from flowmetry.operators.compare import diff_tables
from flowmetry.operators.series import series_ratio
from flowmetry.sinks import writers as W
from flowmetry.sources import files as FS
from flowmetry.sources.jdbc import run_report_sql


def test_csv_null_tokens_types_and_layouts(spark, tmp_path):
    day = tmp_path / "landing" / "2026" / "02" / "15"
    day.mkdir(parents=True)
    # Made-up ledger lines: a quoted newline, null tokens and a bad number.
    (day / "a.csv").write_text('id,revenue,memo\n1,10.5,"two\nlines"\n2,NA,\n3,,null\n')
    (day / "b.csv").write_text("id,revenue,tax_amount\n4,oops,1.5\n")
    df = FS.read_date_partition(spark, str(tmp_path / "landing"), dt.date(2026, 2, 15))
    rows = sorted(df.collect(), key=lambda r: str(r.id))
    assert len(rows) == 4
    by_id = {str(r.id): r for r in rows}
    assert by_id["1"].memo == "two\nlines" and by_id["2"].revenue is None and by_id["3"].memo is None
    assert by_id["4"].tax_amount == "1.5" or by_id["4"].tax_amount == 1.5
    assert all(r.source_file.endswith(".csv") for r in rows)


def test_json_records_one_object_or_list(spark, tmp_path):
    (tmp_path / "one.json").write_text(json.dumps({"key": "a", "val": "1"}))
    (tmp_path / "many.json").write_text(json.dumps([{"key": "b", "val": "2"}, {"key": "c", "val": None}]))
    got = sorted((r.key, r.val) for r in FS.read_json_records(spark, str(tmp_path)).collect())
    assert got == [("a", "1"), ("b", "2"), ("c", None)]


def test_write_table_modes_and_empty_guard(spark, tmp_path):
    target = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "x"), (2, None)], "id int, name string")
    W.write_table(df, target, "replace")
    W.write_table(df, target, "append")
    assert spark.read.parquet(target).count() == 4
    with pytest.raises(Exception):
        W.write_table(df, target, "fail")
    with pytest.raises(W.EmptyInputError):
        W.write_table(df.where("id < 0"), target, "replace")
    assert spark.read.parquet(target).count() == 4


def test_append_csv_by_position(spark, tmp_path):
    target = str(tmp_path / "t")
    spark.createDataFrame([(1, "a")], "col1 int, col2 string").write.parquet(target)
    (tmp_path / "in.csv").write_text("x|y\n2|b\n3|c\n")
    W.append_csv(spark, str(tmp_path / "in.csv"), target, sep="|")
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_report_sql_tokens(spark):
    spark.createDataFrame([(dt.date(2026, 3, d), float(d)) for d in (1, 10, 20, 21)], "date date, value double") \
        .createOrReplaceTempView("report_input")
    got = run_report_sql(spark, "SELECT sum(value) AS s FROM report_input "
                                "WHERE date BETWEEN {{month_start}} AND {{month_end}}", dt.date(2026, 3, 20))
    assert got.first().s == 31.0


def test_sql_functions(spark):
    register_functions(spark)
    r = spark.sql("SELECT ds_add('2023-01-31', 1) a, ds_subtract('2023-01-01', 1) b, month_end('2024-02-15') c, "
                  "month_start('bad') d, object_uri('b', '/x/y') e, "
                  "fiscal_quarter_number(DATE'2023-01-15', 7) f").first()
    assert (r.a, r.b, r.c, r.d, r.e, r.f) == ("2023-02-01", "2022-12-31", "2024-02-29", "bad", "gs://b/x/y", 3)


def test_severity_rank(spark):
    df = spark.createDataFrame([(" warning ",), ("Critical",), ("error",), ("info",), ("weird",), (None,)], "s string")
    assert [r.r for r in df.select(severity_rank(F.col("s")).alias("r")).collect()] == [1, 3, 2, 0, 0, 0]


def test_diff_tables(spark):
    a = spark.createDataFrame([(1, 1.0, "x"), (2, 2.0, "y"), (3, 3.0, None)], "k int, v double, s string")
    b = spark.createDataFrame([(1, 1.0004, "x"), (2, 2.5, "y"), (4, 4.0, "z"), (3, 3.0, None)], "k int, v double, s string")
    keyed = {r.k: (r.side, list(r.columns)) for r in diff_tables(a, b, ["k"]).collect()}
    assert keyed == {2: ("both", ["v"]), 4: ("right_only", [])}
    plain = diff_tables(a, a.union(a.limit(1)))
    assert plain.count() == 1 and plain.first().side == "right_only"


def test_series_ratio_and_steps(spark):
    n = spark.createDataFrame([(dt.datetime(2026, 1, 1), "a", 9.0), (dt.datetime(2026, 1, 1), "b", 0.0)],
                              "bucket_start timestamp, group_value string, value double")
    d = spark.createDataFrame([(dt.datetime(2026, 1, 1), "a", 10.0), (dt.datetime(2026, 1, 1), "b", 0.0)],
                              "bucket_start timestamp, group_value string, value double")
    got = {r.group_value: r.ratio for r in series_ratio(n, d).collect()}
    assert got == {"a": 90.0, "b": None}
    out = apply_steps(n, [lambda df: df.where("value > 0"), lambda df: df.withColumn("x", F.lit(1))])
    assert out.count() == 1 and "x" in out.columns


def test_csv_table_reads_all_files_in_one_scan(spark, tmp_path):
    """Made-up files whose columns differ in order and number, in folders of odd names."""
    for name, text in (("x", "a,b\n1,x\n"), ("source_file=p%2Fq+r", "b,a\n\" y \",2\nNA,3\n"), ("z", "a\n4\n")):
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "part.CSV").write_text(text)
    (tmp_path / "in" / "note.txt").write_text("a\n9\n")
    loaded = load_csv_table(spark, f"{tmp_path}/in", "a int, b string", f"{tmp_path}/out")
    assert sorted((r.a, r.b) for r in loaded.collect() if r.a != 3) == [(1, "x"), (2, " y "), (4, None)]
    assert {r.source_file for r in loaded.where("a in (2, 3)").collect()} == {"p/q+r"} and loaded.where("a = 3 and b is null").count() == 1
