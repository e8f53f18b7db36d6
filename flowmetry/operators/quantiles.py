"""Exact percentiles that do not gather a whole group into one task.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, which fails for a hot group.  The exact value is found in two passes:

1. an approximate sketch per group (``percentile_approx``, mergeable and
   small) brackets the wanted order statistics between ``lo`` and ``hi``;
2. an exact count of the values below ``lo`` plus value counts inside
   ``[lo, hi]`` (a few multiples of ``n / accuracy`` rows) pin the two
   order statistics, which are interpolated linearly at ``q * (n - 1)``.

All passes read one table of groups and values, written to the checkpoint folder first, so whatever prepared the input
(a de-duplication, say) runs once.

Groups whose bracket fails the exact rank check (possible only for tiny
groups, where the sketch guarantee is loose) are recomputed with
``percentile``, which is cheap for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetry.operators.joins import join_null_safe
from flowmetry.session import ensure_checkpoint_dir

DEFAULT_ACCURACY = 10_000


def exact_percentile(df: DataFrame, group_cols: list[str], value_col: str, q: float,
                     out: str = "p", count_out: str = "n",
                     accuracy: int = DEFAULT_ACCURACY, prepared: bool = False) -> DataFrame:
    """Per group: the exact ``q`` quantile of ``value_col`` (linear interpolation) and the count.

    Null and NaN values are ignored; groups with no values are absent.
    Group columns may be null (a null group is its own group).  ``prepared``
    says that ``df`` is a stored table, which needs no other copy.
    """
    vals = (df.select(*group_cols, F.col(value_col).cast("double").alias("__v"))
              .where(F.col("__v").isNotNull() & ~F.isnan("__v")))
    if not prepared:
        ensure_checkpoint_dir(df.sparkSession)
        vals = vals.checkpoint(eager=True)
    eps = 3.0 / accuracy
    q_lo, q_hi = max(q - eps, 0.0), min(q + eps, 1.0)
    stats = (vals.groupBy(*group_cols)
             .agg(F.count("*").alias("__n"),
                  F.min("__v").alias("__min"), F.max("__v").alias("__max"),
                  F.percentile_approx("__v", [q_lo, q_hi], accuracy).alias("__b"))
             .select(*group_cols, "__n",
                     (F.col("__min") if q_lo == 0.0 else F.col("__b")[0]).alias("__lo"),
                     (F.col("__max") if q_hi == 1.0 else F.col("__b")[1]).alias("__hi"))
             .withColumn("__pos", F.lit(q) * (F.col("__n") - 1))
             .withColumn("__k", F.floor("__pos").cast("long"))
             .withColumn("__k1", F.least(F.col("__k") + 1, F.col("__n") - 1)))

    bracketed = join_null_safe(vals, stats.select(*group_cols, "__lo", "__hi"), group_cols)
    edges = (bracketed.groupBy(*group_cols)
             .agg(F.count_if(F.col("__v") < F.col("__lo")).alias("__below"),
                  F.count_if(F.col("__v") <= F.col("__hi")).alias("__upto")))
    inside = (bracketed.where(F.col("__v").between(F.col("__lo"), F.col("__hi")))
              .groupBy(*group_cols, "__v").agg(F.count("*").alias("__c")))

    checked = join_null_safe(stats, edges, group_cols)
    ok_cond = (F.col("__below") <= F.col("__k")) & (F.col("__upto") >= F.col("__k1") + 1)
    good = checked.where(ok_cond)

    w = Window.partitionBy(*group_cols).orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = join_null_safe(inside.withColumn("__cum", F.sum("__c").over(w)), good, group_cols)
    first_rank = F.col("__below") + F.col("__cum") - F.col("__c")
    last_rank = F.col("__below") + F.col("__cum") - 1
    picked = (ranked.groupBy(*group_cols)
              .agg(F.max(F.when((first_rank <= F.col("__k")) & (F.col("__k") <= last_rank), F.col("__v"))).alias("__vk"),
                   F.max(F.when((first_rank <= F.col("__k1")) & (F.col("__k1") <= last_rank), F.col("__v"))).alias("__vk1"),
                   F.first("__pos").alias("__pos"), F.first("__k").alias("__k"), F.first("__n").alias("__n")))
    exact = picked.select(
        *group_cols,
        (F.col("__vk") + (F.col("__pos") - F.col("__k")) * (F.col("__vk1") - F.col("__vk"))).alias(out),
        F.col("__n").alias(count_out))

    failed = checked.where(~ok_cond).select(*group_cols)
    fallback = (join_null_safe(vals, failed, group_cols, "left_semi")
                .groupBy(*group_cols)
                .agg(F.percentile("__v", q).alias(out), F.count("*").alias(count_out)))
    return exact.unionByName(fallback)
