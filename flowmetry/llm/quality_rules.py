"""Quality rules: fixed limits on a text's statistics, then outliers among the texts of its language and source.

What is usual differs between languages and sources, and the unusual texts themselves must not shift the estimate.
Each group's centre and covariance therefore come from the share of its texts that lie closest together (the minimum
covariance determinant): starting from all texts, each step keeps the texts nearest to the last estimate and
estimates again. Texts too far away by their Mahalanobis distance are rejected.

A few texts say little about what is usual among them. So the estimate of a source is blended with that of its language,
and that with the one of all texts, each by the number of its texts: the more there are, the more they count.

A step is one aggregation over a narrow table of statistics: sums for each group and distance band. Only these sums,
at most ``BANDS`` rows a group, meet in one place, so a group may hold any share of all texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.llm.texts import ROW_KEY, per_text, row_key, without, written
from flowmetry.sources.tables import read_table

_SPACES, _SYMBOLS, _CAPITALS = b" \t\n\v\f\r", b"#*$%&|<>", bytes(range(65, 91))
_COUNTS = {name: pa.int64() for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_distinct")}
#: Distances fall into bands of equal ratio, fine enough to cut a group's nearest share within a few percent.
BANDS, BANDS_A_DOUBLING = 240, 8
FEATURES = 4


def text_statistics(text: bytes, width: int = 8) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines, words in repeated windows, capitals (A-Z) and distinct words."""
    words = text.split()
    n_chars = len(text.decode(errors="replace"))
    lines = Counter(text.split(b"\n"))
    repeated_lines = sum(n - 1 for line, n in lines.items() if n > 1 and line.split())
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n_repeated = 0
    if len(words) > width:
        windows, factor = hashes, np.uint64(0x9E3779B97F4A7C15)
        for _ in range(width - 1):
            windows = windows[:-1] * factor + hashes[len(hashes) - len(windows) + 1 :]
        order = np.argsort(windows, kind="stable")
        same = np.diff(windows[order]) == 0
        twice = np.zeros(len(windows), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        covered = np.zeros(len(words) + 1, np.int64)
        covered[:-width][twice] = 1
        covered[width:][twice] -= 1
        n_repeated = int(np.count_nonzero(np.cumsum(covered)))
    return (len(words), n_chars - len(text) + len(text.translate(None, _SPACES)), len(text) - len(text.translate(None, _SYMBOLS)),
            repeated_lines, n_repeated, len(text) - len(text.translate(None, _CAPITALS)), len(set(words)))


def _features(s: Column) -> Column:
    """Statistics brought to scales on which ordinary texts spread evenly; short texts are drawn towards the usual."""
    chars = s["word_chars"] + 100
    return F.array(F.log((s["word_chars"] + 50) / (s["n_words"] + 10)), F.asin(F.sqrt((s["n_symbols"] + 0.5) / chars)),
                   F.asin(F.sqrt((s["n_capitals"] + 3) / chars)), F.asin(F.sqrt((s["n_repeat_words"] + 0.5) / (s["n_words"] + 300))))


def _distance(centre: Column, inverse: Column) -> Column:
    """The squared Mahalanobis distance of column ``x``, written out term by term."""
    off = [F.col("x")[i] - centre[i] for i in range(FEATURES)]
    return sum((off[i] * off[j] * inverse[FEATURES * i + j] for i in range(FEATURES) for j in range(FEATURES)), F.lit(0.0))


def _estimator(share: float, spread: float) -> Callable[[Column], Column]:
    """Size, centre, covariance and its inverse of a group's nearest texts, from the sums of its distance bands in order."""
    numbers = pa.list_(pa.float64())
    kind = pa.struct([("n", pa.int64()), ("centre", numbers), ("covariance", numbers), ("inverse", numbers)])

    def estimate(bands: list[dict]) -> dict:
        upto = np.cumsum([band["n"] for band in bands])
        nearest = bands[: int(np.searchsorted(upto, share * upto[-1])) + 1]
        n = sum(band["n"] for band in nearest)
        centre = np.sum([band["s"] for band in nearest], axis=0) / n
        square = np.sum([band["q"] for band in nearest], axis=0).reshape(FEATURES, FEATURES) / n
        covariance = square - np.outer(centre, centre) + np.eye(FEATURES) * spread**2
        return {"n": upto[-1], "centre": centre, "covariance": covariance.ravel(), "inverse": np.linalg.inv(covariance).ravel()}

    @F.arrow_udf(returnType="n bigint, centre array<double>, covariance array<double>, inverse array<double>")
    def of_groups(groups: pa.Array) -> pa.Array:
        return pa.array([estimate(bands.as_py()) for bands in groups], type=kind)

    return of_groups


def blend(groups: list[dict], weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance from estimates of ever narrower groups; a wider one counts like ``weight`` texts of the next."""
    centre, covariance = np.zeros(FEATURES), np.zeros((FEATURES, FEATURES))
    for i, group in enumerate(groups):
        own = group["n"] / (group["n"] + weight) if i else 1.0
        apart = np.array(group["centre"]) - centre if i else np.zeros(FEATURES)
        covariance = own * np.reshape(group["covariance"], (FEATURES, FEATURES)) + (1 - own) * covariance + own * (1 - own) * np.outer(apart, apart)
        centre = centre + own * apart if i else np.array(group["centre"])
    return centre, covariance


def _blended(weight: float) -> Callable[[Column], Column]:
    kind = pa.struct([("centre", pa.list_(pa.float64())), ("inverse", pa.list_(pa.float64()))])

    @F.arrow_udf(returnType="centre array<double>, inverse array<double>")
    def of_groups(rows: pa.Array) -> pa.Array:
        found = [blend(groups.as_py(), weight) for groups in rows]
        return pa.array([{"centre": centre, "inverse": np.linalg.inv(covariance).ravel()} for centre, covariance in found], type=kind)

    return of_groups


def group_estimates(spark: SparkSession, vectors: DataFrame, share: float = 0.75, steps: int = 6, spread: float = 0.02) -> DataFrame:
    """``grp``, size ``n``, ``centre``, ``covariance`` and its ``inverse`` of the nearest ``share`` of each group's vectors (``grp``, ``x``).

    ``spread`` is the least standard deviation of a feature: where all texts of a group agree, tiny differences are
    no outliers.
    """
    sums = [F.count("*").alias("n"), F.array(*(F.sum(F.col("x")[i]) for i in range(FEATURES))).alias("s"),
            F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(FEATURES) for j in range(FEATURES))).alias("q")]
    band = F.lit(0)
    model = None
    for step in range(steps):
        placed = vectors if model is None else vectors.join(model.select("grp", "centre", "inverse"), "grp")
        if model is not None:
            band = F.floor(F.log2(_distance(F.col("centre"), F.col("inverse")) + 2.0**-10) * BANDS_A_DOUBLING).cast("int")
            band = F.least(band, F.lit(BANDS - 10 * BANDS_A_DOUBLING))
        bands = placed.groupBy("grp", band.alias("band")).agg(*sums)
        ordered = F.array_sort(F.collect_list(F.struct("band", "n", "s", "q")))
        estimate = _estimator(share if step else 1.0, spread)
        model = written(spark, bands.groupBy("grp").agg(ordered.alias("bands")).select("grp", estimate("bands").alias("e")).select("grp", "e.*"), "estimates")
    return model


def judged(spark: SparkSession, docs: DataFrame, furthest: float = 12.0, weight: float = 200.0) -> DataFrame:
    """For each row its id, row key, statistics, ``base_failed`` and ``kept``.

    A text fails the fixed limits with under 20 words or over 30 % of its words in repeated windows. Of the others,
    those further than ``furthest`` standard deviations from what is usual in their language and source are rejected.
    There the language counts like ``weight`` texts of the source, and all texts like as many of the language. Null texts have no words, null languages and sources are groups like
    others, repeated rows are judged alike.
    """
    measure = per_text(lambda: text_statistics, _COUNTS, ", ".join(f"{name} bigint" for name in _COUNTS))
    keys = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]
    stats = docs.select("doc_id", row_key().alias(ROW_KEY), *keys, measure("text").alias("stats"))
    failed = (F.col("stats.n_words") < 20) | (100 * F.col("stats.n_repeat_words") > 30 * F.col("stats.n_words"))
    stats = written(spark, stats.select("doc_id", ROW_KEY, "lang", "source", "stats.*", failed.alias("base_failed"), _features(F.col("stats")).alias("x")), "statistics")
    passed = stats.where("not base_failed")
    sources = written(spark, passed.select("lang", "source").distinct(), "groups")
    names = F.array(F.lit("all"), F.concat_ws("\0", F.lit("language"), "lang"), F.concat_ws("\0", F.lit("source"), "lang", "source"))
    members = written(spark, sources.select("lang", "source", F.posexplode(names).alias("width", "grp")), "groups")
    model = group_estimates(spark, passed.join(members, ["lang", "source"]).select("grp", "x"))
    widths = members.join(model, "grp").groupBy("lang", "source").agg(F.array_sort(F.collect_list(F.struct("width", "n", "centre", "covariance"))).alias("groups"))
    estimates = widths.select("lang", "source", _blended(weight)("groups").alias("e")).select("lang", "source", "e.*")
    far = ~F.col("base_failed") & (_distance(F.col("centre"), F.col("inverse")) > furthest**2)
    return stats.join(written(spark, estimates, "estimates"), ["lang", "source"], "left").select(
        "doc_id", ROW_KEY, *_COUNTS, "base_failed", (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"),
        F.sqrt(_distance(F.col("centre"), F.col("inverse"))).alias("distance"))


def remove_poor_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that pass the limits and are no outliers, with their columns as they were."""
    return without(docs, written(spark, judged(spark, docs).where("not kept").select(ROW_KEY), "rejected"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    found = judged(spark, read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
