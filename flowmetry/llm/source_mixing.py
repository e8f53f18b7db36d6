"""Mixing sources to target weights by hierarchical budgets.

The corpus is a tree: domains, their languages, their sources. A budget of tokens is handed down the tree by weight.
What a node can't use - its documents, read ``epochs`` times, hold fewer tokens - goes to its siblings first; only what
the whole family can't use goes to the families beside its parent. Each leaf then reads its documents in a seeded
order, anew for each epoch, up to its budget.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmetry.llm.texts import written
from flowmetry.sources.tables import read_table

LEVELS = ("domain", "language", "source")
#: Documents of a leaf in one slice of its order; running totals are taken over slices, and over rows in one only.
SLICE_ROWS = 20_000


def _weights(column: Column, weights: Mapping[str, float], other: float) -> Column:
    """The weight given to a value, or ``other``."""
    return F.coalesce(*(F.when(column == name, F.lit(float(weight))) for name, weight in weights.items()), F.lit(float(other)))


def _share_out(nodes: DataFrame, parents: list[str], order: str) -> DataFrame:
    """Split each family's ``budget`` by ``weight``; nobody gets more than ``capacity``, and siblings take the rest.

    Seen from the node with the least capacity for its weight, everyone left gets weight x level, where the level is
    what is left of the budget over the weights left; the first node whose capacity reaches it fixes the level.
    """
    family = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), order)
    before = family.rowsBetween(Window.unboundedPreceding, -1)
    rest = family.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    level = F.when(level <= F.col("capacity") / F.col("weight"), level)
    leveled = nodes.withColumn("level__", level)
    fixed = F.first("level__", ignorenulls=True).over(family.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return leveled.withColumn("budget", F.least(F.col("capacity"), F.coalesce(fixed * F.col("weight"), F.col("capacity")))).drop("level__")


def leaf_budgets(leaves: DataFrame, budget: float | None, epochs: int, domains: Mapping[str, float], languages: Mapping[str, float], sources: Mapping[str, float]) -> DataFrame:
    """``leaves`` (domain, language, source, ``tokens``) with the ``budget`` of tokens of each; by default as many as there are.

    Values without a given weight have weight 1. Leaves without tokens or with a weight of 0 get nothing.
    """
    leaves = leaves.where("tokens > 0").withColumn("capacity", F.col("tokens") * float(epochs))
    weighted = list(zip(LEVELS, (domains, languages, sources), strict=True))
    total = F.lit(float(budget)) if budget is not None else F.sum("tokens")
    nodes = leaves.agg(total.cast("double").alias("budget"))
    for level, weights in weighted:  # before capacities are summed, so that no family gets a budget for what it may not use
        leaves = leaves.where(_weights(F.col(level), weights, 1.0) > 0)
    for depth, (level, weights) in enumerate(weighted):
        parents = list(LEVELS[:depth])
        children = leaves.groupBy(*parents, level).agg(F.sum("capacity").alias("capacity"), F.sum("tokens").alias("tokens"))
        children = children.withColumn("weight", _weights(F.col(level), weights, 1.0))
        joined = children.join(nodes, parents) if parents else children.crossJoin(F.broadcast(nodes))  # one row
        nodes = _share_out(joined, parents or [F.lit(0)], level).select(*parents, level, "budget", *(["tokens"] if depth == 2 else []))
    return nodes


def mix(spark: SparkSession, docs: DataFrame, *, domain: Column, tokens: Column | None = None, budget: float | None = None, epochs: int = 4, seed: int = 0,
        domains: Mapping[str, float] | None = None, languages: Mapping[str, float] | None = None, sources: Mapping[str, float] | None = None) -> DataFrame:
    """The documents to train on, with their columns and ``epoch`` (from 1), once for each time that they are read.

    A leaf takes its documents in the order of a seeded hash as long as their tokens fit its budget, so it ends at
    most one document short of it. ``tokens`` is a document's number of tokens, by default of its words. Null
    languages and sources are values of their own; null texts have no tokens and go along with their leaf's full
    epochs; repeated rows follow each other in the order and each count. An empty table gives an empty mix.
    """
    tokens = tokens if tokens is not None else F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != ""))
    keys = {"domain": domain, "language": F.col("lang"), "source": F.col("source")}
    leaf = F.struct(*(F.coalesce(c.cast("string"), F.lit("")).alias(k) for k, c in keys.items()))
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    narrow = written(spark, docs.select(leaf.alias("leaf"), order.alias("place"), tokens.cast("bigint").alias("tokens")), "mixing")
    sums = written(spark, narrow.groupBy("leaf").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")), "mixing")
    budgets = leaf_budgets(sums.select("leaf.*", "tokens"), budget, epochs, domains or {}, languages or {}, sources or {})
    full = F.floor(F.col("budget") / F.col("tokens") + 1e-9)  # a budget may be a hair below a whole epoch
    plan = budgets.select(F.struct(*LEVELS).alias("leaf"), full.cast("int").alias("full"),
                          F.greatest(F.col("budget") - full * F.col("tokens"), F.lit(0.0)).alias("rest")).join(sums.select("leaf", "rows"), "leaf")
    plan = written(spark, plan.withColumn("slices", F.ceil(F.col("rows") / SLICE_ROWS)), "mixing")

    # The last, partial epoch has an order of its own; it ends at some place in one slice of it.
    def last_place(place: Column) -> Column:
        return F.xxhash64(place, F.col("full"))

    def slice_of(place: Column) -> Column:
        return F.floor((place / 2.0**64 + 0.5) * F.col("slices")).cast("bigint")

    placed = narrow.join(plan, "leaf").withColumn("last", last_place(F.col("place"))).withColumn("slice", slice_of(F.col("last")))
    slices = placed.groupBy("leaf", "slice").agg(F.sum("tokens").alias("slice_tokens"), F.first("rest").alias("rest"))
    upto = F.sum("slice_tokens").over(Window.partitionBy("leaf").orderBy("slice"))
    partial = slices.withColumn("upto", upto).where("upto > rest and upto - slice_tokens <= rest")
    partial = partial.groupBy("leaf").agg(F.min_by(F.struct("slice", (F.col("upto") - F.col("slice_tokens")).alias("before")), "slice").alias("p")).select("leaf", "p.*")
    inside = placed.join(partial, ["leaf", "slice"]).groupBy("leaf", "last").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"), F.first("before").alias("before"))
    running = F.col("before") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("last"))
    ends = inside.withColumn("running", running).where("running > rest").groupBy("leaf").agg(F.min("last").alias("end"))
    ends = written(spark, plan.select("leaf", "full").join(ends, "leaf", "left"), "mixing")

    chosen = docs.withColumns({"leaf__": leaf, "place__": order}).join(ends.withColumnRenamed("leaf", "leaf__"), "leaf__")
    times = F.col("full") + (F.coalesce(last_place(F.col("place__")) < F.col("end"), F.lit(False))).cast("int")
    return chosen.withColumn("epoch__", F.explode(F.when(times > 0, F.sequence(F.lit(1), times)))).select(*(c for c in docs.columns if c != "epoch"), F.col("epoch__").alias("epoch"))


def by_length() -> Column:
    """Domains by the form of a text: notes, articles and long reads."""
    size = F.coalesce(F.length("text"), F.lit(0))
    return F.when(size < 1000, "note").when(size < 10_000, "article").otherwise("long_read")


#: A mix that favours articles over notes, and evens out languages.
DEFAULT_MIX = {"domains": {"article": 5.0, "long_read": 3.0, "note": 2.0}, "languages": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def default_mix(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` mixed by text length, language and source to the default weights; nulls, repeated rows and empty tables as in ``mix``."""
    return mix(spark, docs, domain=by_length(), **DEFAULT_MIX)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed to the default weights: id, leaf and epoch of each reading."""
    return default_mix(spark, read_table(spark, tables_dir, "documents")).select("doc_id", by_length().alias("domain"), "lang", "source", "epoch")
