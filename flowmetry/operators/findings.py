"""Roll-ups of pipeline source-check findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def normalised(findings: DataFrame) -> DataFrame:
    return findings.withColumns({"severity": F.upper(F.trim("severity")),
                                 "category": F.substring_index("component", ".", 1)})


def rollup(findings: DataFrame) -> DataFrame:
    """Findings, files, failing and passing files per (severity, category).

    A file fails when any of its findings is ERROR or CRITICAL.
    """
    f = normalised(findings)
    failing = (f.groupBy("file_path")
               .agg(F.max(F.col("severity").isin("ERROR", "CRITICAL").cast("int")).alias("fails")))
    joined = f.join(failing, "file_path")
    out = (joined.groupBy("severity", "category")
           .agg(F.count("*").alias("findings"), F.countDistinct("file_path").alias("files"),
                F.countDistinct(F.when(F.col("fails") == 1, F.col("file_path"))).alias("failed_files")))
    return out.withColumn("passed_files", F.col("files") - F.col("failed_files"))


def top_pairs(findings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (severity, message) pairs, ties by severity then message."""
    counts = normalised(findings).groupBy("severity", "message").agg(F.count("*").alias("findings"))
    order = [F.col("findings").desc(), F.col("severity").asc(), F.col("message").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "severity", "message", "findings")
