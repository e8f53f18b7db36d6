"""The language of texts by a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes. Filters of several widths slide over each window; of each filter only
the strongest answer counts (max pooling), and a softmax layer turns these into the probability of each language. A
text's language is the one with the highest mean probability over all its windows.

A filter of width w is a table with a weight for each byte at each of its w places, so that sliding it is a sum of w
table rows. The network is trained here, with numpy, on one window of each of a bounded number of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.sources.tables import read_table

WINDOW = 256
WIDTHS, FILTERS = (2, 3, 4), 16
#: Windows that pass the network together; their answers, 5 MB, stay in the processor's cache.
TOGETHER = 128


@dataclass
class Network:
    """Filter tables (place, byte, filter) by width, then the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    offsets: np.ndarray
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 0) -> Network:
        draw, n = np.random.default_rng(seed), len(WIDTHS) * FILTERS
        tables = [draw.normal(0, 0.3 / width**0.5, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        return cls(languages, tables, np.zeros(n, np.float32), draw.normal(0, n**-0.5, (n, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))

    @property
    def weights(self) -> list[np.ndarray]:
        return [*self.tables, self.offsets, self.dense, self.bias]

    def strongest(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's strongest answer in each window, and on demand where it is."""
        best, where = [], []
        for table in self.tables:
            last = windows.shape[1] - len(table) + 1
            answers = table[0].take(windows[:, :last], 0)
            for place in range(1, len(table)):
                answers += table[place].take(windows[:, place : place + last], 0)
            best.append(answers.max(1))
            where += [answers.argmax(1)] if places else []
        return np.maximum(np.concatenate(best, 1) + self.offsets, 0), np.concatenate(where, 1) if places else None

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """The probability of each language for each window."""
        parts = [self.strongest(windows[i : i + TOGETHER])[0] for i in range(0, len(windows), TOGETHER)]
        return _softmax(np.concatenate(parts) @ self.dense + self.bias)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy; only the bytes below a filter's strongest answer have a part in it."""
        hidden, where = self.strongest(windows, places=True)
        error = _softmax(hidden @ self.dense + self.bias)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.dense.T) * (hidden > 0)
        tables = []
        for k, table in enumerate(self.tables):
            own, change = slice(k * FILTERS, (k + 1) * FILTERS), np.zeros_like(table)
            for place in range(len(table)):
                np.add.at(change[place], (np.take_along_axis(windows, where[:, own] + place, 1), np.arange(FILTERS)), back[:, own])
            tables.append(change)
        return [*tables, back.sum(0), hidden.T @ error, error.sum(0)]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(windows: np.ndarray, labels: list[str], passes: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 0) -> Network:
    """A network for the languages in ``labels``, one for each row of ``windows``; Adam steps with a falling rate."""
    languages = sorted(set(labels))
    network, y = Network.untrained(languages, seed), np.searchsorted(languages, labels)
    means, squares = ([np.zeros_like(w) for w in network.weights] for _ in range(2))
    draw, step, steps = np.random.default_rng(seed), 0, passes * -(-len(y) // batch)
    for _ in range(passes):
        for chosen in np.split(draw.permutation(len(y)), range(batch, len(y), batch)):
            step += 1
            for weight, gradient, mean, square in zip(network.weights, network.gradients(windows[chosen], y[chosen]), means, squares, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                weight -= rate * (1 - (step - 1) / steps) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return network


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some texts, the last of each filled up with zeros, and how many each text has (at least one)."""
    counts = np.array([max(1, -(-len(text) // WINDOW)) for text in texts])
    filled = b"".join(text.lower().ljust(n * WINDOW, b"\0") for text, n in zip(texts, counts.tolist(), strict=True))
    return np.frombuffer(filled, np.uint8).reshape(-1, WINDOW), counts


def learn(docs: DataFrame, examples: int = 6000) -> Network | None:
    """A network trained on one window of each of at most ``examples`` documents, about as many for each language.

    The documents are drawn by a hash of their ids. Rows without a text or a language teach nothing; without any other
    there is no network.
    """
    known = docs.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n")).collect()  # one row for each language
    if not sizes:
        return None
    draw = F.xxhash64(F.lit("example"), "doc_id")
    share = F.coalesce(*(F.when(F.col("lang") == r.lang, examples / len(sizes) / r.n) for r in sizes), F.lit(0.0))
    text = F.col("text").cast("binary")
    start = F.pmod(draw, F.greatest(F.octet_length("text") - WINDOW, F.lit(0)) + 1).cast("int")
    drawn = known.where(draw / 2.0**64 + 0.5 < share).orderBy(draw, "doc_id").limit(examples)
    rows = drawn.select("doc_id", "lang", F.substring(text, start + 1, F.lit(WINDOW)).alias("window")).collect()
    rows.sort(key=lambda r: (r.doc_id is None, r.doc_id, r.lang, r.window))
    return train(windows_of([bytes(r.window) for r in rows])[0], [r.lang for r in rows]) if rows else None


def identify(spark: SparkSession, docs: DataFrame, network: Network | None, into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: ``lang`` and its mean probability ``score``, over all windows of the text.

    Null texts, texts without a letter and, without a network, all texts are ``und`` with score 0. Whole texts are
    read, however long, and repeated rows each get their answer. No shuffle.
    """
    shared = spark.sparkContext.broadcast(network)  # 150 KB, whatever the number of documents
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf(returnType="lang string, score double")
    def answer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found, texts, size = [], [], 0
            for text in batch:
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size > TOGETHER * WINDOW * 8:
                    found += languages_of(texts, shared.value)
                    texts, size = [], 0
            yield pa.array(found + languages_of(texts, shared.value), type=kind)

    return docs.withColumn(into, answer(F.col("text").cast("binary")))


def languages_of(texts: list[bytes], network: Network | None) -> list[dict]:
    """Language and score of each text."""
    answers = [{"lang": "und", "score": 0.0} for _ in texts]
    chosen = [i for i, text in enumerate(texts) if text.lower() != text.upper() or any(c.isalpha() for c in text.decode(errors="replace"))]
    if network is None or not chosen:
        return answers
    windows, counts = windows_of([texts[i] for i in chosen])
    likely = np.add.reduceat(network.probabilities(windows), np.cumsum(counts) - counts) / counts[:, None]
    for i, best, score in zip(chosen, likely.argmax(1).tolist(), likely.max(1).tolist(), strict=True):
        answers[i] = {"lang": network.languages[best], "score": min(score, 1.0)}
    return answers


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a network that never saw the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify(spark, docs, learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
