"""Text quality by naive Bayes support vectors.

A text is the set of its n-grams: of its bytes, and of the shapes of its characters (capital, letter, digit, sign).
An n-gram that makes up a large part of a text counts as a second indicator, so repetition shows too. Each
indicator is scaled by its log-count ratio between good and poor texts, and a linear model with hinge loss is fitted
to the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.llm.texts import per_text
from flowmetry.sources.tables import read_table

#: Hashed byte 4-grams, then shape 6-grams, then the same again for n-grams that fill over 1/FREQUENT of a text.
GRAM_BITS, SHAPE_BITS, FREQUENT = 18, 18, 50
N_INDICATORS = 2 * (2**GRAM_BITS + 2**SHAPE_BITS)
#: space, line end, small or non-ASCII letter, capital, digit, full stop and the like, quotes and brackets, other signs
_SHAPES = np.array([1 if c in (10, 13) else 0 if c <= 32 else 2 if c > 127 or 97 <= c <= 122 else 3 if 65 <= c <= 90 else 4 if 48 <= c <= 57
                    else 5 if chr(c) in ".,;:?" else 6 if chr(c) in "\"'()-" else 7 for c in range(256)], np.uint32)


def indicators(text: bytes) -> np.ndarray:
    """The numbers of a text's indicators, each once."""
    codes = np.frombuffer(text, np.uint8)
    if len(codes) < 6:
        return np.zeros(0, np.int32)
    wide = codes.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    grams = (grams * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
    shapes = _SHAPES[codes]
    windows = shapes[:-5].copy()
    for i in range(1, 6):
        windows = windows << 3 | shapes[i : len(shapes) - 5 + i]
    found, counts = np.unique(np.concatenate((grams, windows + np.uint32(2**GRAM_BITS))), return_counts=True)
    return np.concatenate((found, found[counts * FREQUENT > len(codes)] + np.uint32(N_INDICATORS // 2))).astype(np.int32)


def fit(examples: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 12, smoothing: float = 1.0) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights, bias and log-count ratios from indicator sets and labels 0 and 1; both classes weigh the same."""
    good, poor = (np.full(N_INDICATORS, smoothing) for _ in range(2))
    for example, label in zip(examples, labels, strict=True):
        (good if label else poor)[example] += 1
    ratios = np.log(good / good.sum()) - np.log(poor / poor.sum())
    signs = np.where(labels == 1, 1.0, -1.0)
    most = cost * len(labels) / 2 / np.where(labels == 1, (labels == 1).sum(), (labels == 0).sum())
    # Vectors have length 1, so that long texts don't outweigh short ones; the last coordinate of each is the bias.
    scales = [1 / np.sqrt((ratios[x] ** 2).sum() + 1) for x in examples]
    weights, bias, duals = np.zeros(N_INDICATORS), 0.0, np.zeros(len(labels))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(labels)):
            x, scale, sign = examples[i], scales[i], signs[i]
            margin = sign * scale * (weights[x] @ ratios[x] + bias)
            dual = min(max(duals[i] + 1 - margin, 0.0), most[i])
            if dual != duals[i]:
                step = (dual - duals[i]) * sign * scale
                weights[x] += step * ratios[x]
                bias += step
                duals[i] = dual
    return (weights * ratios).astype(np.float32), bias, ratios.astype(np.float32)


def learn(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str = "quality", examples: int = 6000):
    """A model from at most ``examples`` labelled documents, drawn by a hash of their ids; None without both classes.

    ``labels`` holds ``doc_id`` and the label 0 or 1; rows without one are left out. The bound keeps the drawn
    texts' indicators, about 6 KB each, within the memory of the process that fits the model.
    """
    drawn = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label")).dropDuplicates(["doc_id"])
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    sets = per_text(lambda: lambda text: (indicators(text).tobytes(),), {"x": pa.binary()}, "x binary")
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "label", sets("text")["x"].alias("x")).collect()
    rows.sort(key=lambda row: row.doc_id)
    y = np.array([row.label for row in rows])
    return fit([np.frombuffer(row.x, np.int32) for row in rows], y) if len(set(y.tolist())) == 2 else None


def score(spark: SparkSession, docs: DataFrame, model: tuple | None, into: str = "score") -> DataFrame:
    """``docs`` with the score of each text, 0 to 1, higher for good texts.

    Null and empty texts and texts under six bytes have no indicators and get the score of the bias alone; without a
    model every score is 0.5. Only the text decides; repeated rows score alike. No shuffle.
    """
    if model is None:
        return docs.withColumn(into, F.lit(0.5))
    shared = spark.sparkContext.broadcast(model)

    def build():
        weights, bias, ratios = shared.value

        def of_text(text: bytes) -> tuple[float]:
            x = indicators(text)
            margin = (weights[x].sum() + bias) / np.sqrt((ratios[x] ** 2).sum() + 1)
            return (float(1 / (1 + np.exp(-3 * margin))),)

        return of_text

    return docs.withColumn(into, per_text(build, {"score": pa.float64()}, "score double")("text")["score"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, by a model that never saw the labels of the held-out third."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn(spark, docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score(spark, docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
