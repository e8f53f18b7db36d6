"""Comparing two results: where they differ, with numbers equal within a tolerance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def diff_tables(left: DataFrame, right: DataFrame, keys: list[str] | None = None,
                tolerance: float = 0.001) -> DataFrame:
    """Rows that differ between two results.

    Without keys: rows only in one side (repeats counted), tagged 'left_only'
    or 'right_only'.  With keys: a full outer join on the keys; a key differs
    when it is missing on one side or any column differs (numbers by more than
    ``tolerance``, other values exactly, null equal to null), and the row lists
    the differing columns.
    """
    if not keys:
        return (left.exceptAll(right).withColumn("side", F.lit("left_only"))
                .unionByName(right.exceptAll(left).withColumn("side", F.lit("right_only"))))
    types = {f.name: f.dataType for f in left.schema.fields}
    values = [c for c in left.columns if c not in keys]
    l = left.select(*keys, F.struct(*values).alias("l"))
    r = right.select(*keys, F.struct(*[c for c in right.columns if c not in keys]).alias("r"))
    joined = l.join(r, keys, "full_outer")
    checks = []
    for c in values:
        a, b = F.col(f"l.{c}"), F.col(f"r.{c}")
        same = a.eqNullSafe(b)
        if isinstance(types[c], FRACTIONAL):
            same = same | (F.abs(a.cast("double") - b.cast("double")) <= tolerance)
        checks.append(F.when(~F.coalesce(same, F.lit(False)), F.lit(c)))
    differing = F.filter(F.array(*checks), lambda x: x.isNotNull())
    side = F.when(F.col("l").isNull(), "right_only").when(F.col("r").isNull(), "left_only").otherwise("both")
    listed = F.when(side == "both", differing).otherwise(F.array().cast("array<string>"))
    out = joined.select(*keys, side.alias("side"), listed.alias("columns"))
    return out.where((F.col("side") != "both") | (F.size("columns") > 0))
