"""Connected groups of linked ids, found by rounds of joins and small aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.llm.texts import written


def _smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``m``, the smallest of u and all its neighbours."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest, "u").withColumn("m", F.least("u", "m"))


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Links (a, b) to memberships (node, root): ``root`` is the smallest id that ``node`` reaches.

    Each round hangs every node's larger neighbours on its smallest one, then every node's smaller neighbours,
    until all edges are stars around a root. The number of rounds grows with the logarithm of the longest path.
    Roots themselves and nodes without links have no row.
    """
    edges, before = written(spark, links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        hung = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = _smallest(hung)
        edges = written(spark, near.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                        .select("e.*").where("u != v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
