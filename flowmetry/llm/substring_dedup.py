"""Repeated passages, found by hashing sentences and lines, and runs of words.

A text is cut into units of some words at its line and sentence ends; where no end is in sight, the wording itself
chooses the place, so that a passage is cut alike wherever it stands. A unit repeats if the same words occurred before:
in a document with a smaller id, or further up. Where repeated units follow each other for long enough to be a passage,
they are removed, and their place in the original text is kept. Each unit's first occurrence always stays.

A passage that begins or ends inside a sentence may hold too few whole units. So runs of as many words as a passage needs
are compared between documents too. Of ``RUN_CHOICES`` runs in a row the one with the least hash is taken, in every
document the same: ``least_words + RUN_CHOICES - 1`` shared words, 50 as a rule, hold a common run.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.llm.texts import ROW_KEY, per_text, row_key, written
from flowmetry.sources.tables import read_table

_PIECE_END = re.compile(r"""[.!?]+["')\]]*\s+|\n\s*|[。！？]+\s*""")
#: Runs of letters and digits; in scripts without spaces between words each character counts as a word.
_WORD = re.compile(r"[぀-ヿ㐀-鿿]|[^\W_぀-ヿ㐀-鿿]+")
#: The same for ASCII: small letters and digits, all other bytes become spaces.
_ASCII_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
#: Words of a unit. Shorter pieces go with the next one; longer ones are cut after a pair of words that one pair in
#: ``CUT_EVERY`` is like, or at the latest after ``LONGEST``.
SHORTEST, LONGEST, CUT_EVERY = 8, 32, 8
#: One of so many runs that follow each other is compared between documents.
RUN_CHOICES = 11
_FACTOR, _MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _located_words(text: str) -> tuple[list[bytes], list[int]]:
    """Words without case and punctuation, and where each starts."""
    if text.isascii():
        plain = text.encode().translate(_ASCII_WORDS)
        inside = np.frombuffer(b" " + plain, np.uint8) != 32
        return plain.split(), np.flatnonzero(inside[1:] & ~inside[:-1]).tolist()
    found = list(_WORD.finditer(text))
    return [m.group().lower().encode(errors="replace") for m in found], [m.start() for m in found]


def units(text: str, located: tuple[list[bytes], list[int]] | None = None) -> list[tuple[int, int, list[bytes]]]:
    """Start, end and words of each unit. Units follow each other without a gap; a text without words has none."""
    words, places = located or _located_words(text)
    found, first, start = [], 0, 0
    for end in (*(m.end() for m in _PIECE_END.finditer(text)), len(text)):
        last = bisect_left(places, end, first)
        if last - first > LONGEST:
            for i in range(first + SHORTEST, last):
                if i - first == LONGEST or i - first >= SHORTEST and crc32(words[i - 1] + b" " + words[i]) % CUT_EVERY == 0:
                    found.append((start, places[i], words[first:i]))
                    start, first = places[i], i
        if last - first >= SHORTEST or last > first and end == len(text):
            found.append((start, end, words[first:last]))
            start, first = end, last
    return found


def word_runs(text: str, length: int, located: tuple[list[bytes], list[int]] | None = None) -> list[tuple[int, int, int]]:
    """Hash, start and end of the chosen runs of ``length`` words. Equal runs that overlap, as in a word said over and
    over, make one entry."""
    words, places = located or _located_words(text)
    n = len(words) - length + 1
    if n < 1:
        return []
    codes, hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), np.zeros(n, np.uint64)
    for i in range(length):
        hashes = hashes * _FACTOR + codes[i : i + n]
    hashes = (hashes ^ hashes >> np.uint64(29)) * _MIXER
    choices = np.lib.stride_tricks.sliding_window_view(hashes, min(RUN_CHOICES, n))
    chosen = np.unique(choices.argmin(axis=1) + np.arange(len(choices)))
    ends, found, latest = [*places, len(text)], [], {}
    for i, code in zip(chosen.tolist(), hashes[chosen].view(np.int64).tolist(), strict=True):
        start, end = places[i], ends[i + length]
        if code in latest and start <= found[latest[code]][2]:
            found[latest[code]] = (code, found[latest[code]][1], end)
        else:
            latest[code] = len(found)
            found.append((code, start, end))
    return found


def hashed_pieces(text: bytes, least_words: int) -> list[tuple[int, int, int, int, bool]]:
    """Hash, start, end (exclusive, in characters) and number of words of each unit and each chosen run, and whether it is a run."""
    whole = text.decode(errors="replace")
    located = _located_words(whole)
    pieces = [(xxhash.xxh3_64_intdigest(b" ".join(words)) - 2**63, start, end, len(words), False) for start, end, words in units(whole, located)]
    return pieces + [(code, start, end, least_words, True) for code, start, end in word_runs(whole, least_words, located)]


def without_passages(text: str, repeated: list[tuple[int, int, int]], least_words: int) -> tuple[str, list[tuple[int, int]]]:
    """``text`` without its stretches of repeated pieces (start, end, words) of ``least_words`` or more, and their places."""
    runs: list[list[int]] = []
    for start, end, words in sorted(set(repeated)):
        if runs and start <= runs[-1][1]:
            runs[-1][1:] = max(end, runs[-1][1]), runs[-1][2] + words
        else:
            runs.append([start, end, words])
    removed = [(start, end) for start, end, words in runs if words >= least_words]
    kept = zip([0, *(end for _, end in removed)], [*(start for start, _ in removed), len(text)], strict=True)
    return "".join(text[a:b] for a, b in kept), removed


def remove_repeats(spark: SparkSession, docs: DataFrame, least_words: int = 40) -> DataFrame:
    """``docs`` with repeated passages of ``least_words`` or more cut out of ``text``, and ``removed``: their places in the
    original text (``start``, ``end`` exclusive, in characters). What is left and what was removed make up the original.

    Units rank by document id, then position; those of documents without an id come first. Null texts stay null. Rows
    that repeat both id and text are one document and lose the same passages. Only hashes, ids and positions are
    shuffled to find the repeats, counted before they meet; the texts are shuffled once.
    """
    piece = {"code": "bigint", "start": "int", "end": "int", "words": "int", "across": "boolean"}
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}
    measure = per_text(lambda: lambda text: tuple(zip(*hashed_pieces(text, least_words), strict=True)) or ((),) * len(piece),
                       {name: pa.list_(kinds[kind]) for name, kind in piece.items()}, ", ".join(f"{name} array<{kind}>" for name, kind in piece.items()))
    keyed = docs.withColumn(ROW_KEY, row_key())
    found = keyed.select("doc_id", ROW_KEY, measure("text").alias("p")).select("doc_id", ROW_KEY, F.inline(F.arrays_zip(*(F.col(f"p.{name}") for name in piece))))
    found = written(spark, found.select("code", F.struct("doc_id", ROW_KEY, "start").alias("place"), "end", "words", "across"), "pieces")
    firsts = found.groupBy("code").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    elsewhere = F.col(f"place.{ROW_KEY}") != F.col(f"first.{ROW_KEY}")
    repeats = found.join(written(spark, firsts, "pieces"), "code").where(F.when(F.col("across"), elsewhere).otherwise(F.expr("place != first")))
    repeats = repeats.groupBy(F.col(f"place.{ROW_KEY}").alias(ROW_KEY)).agg(F.sum("words").alias("words"), F.collect_list(F.struct("place.start", "end", "words")).alias("repeated__"))
    marked = written(spark, repeats.where(F.col("words") >= least_words).drop("words"), "pieces")

    @F.arrow_udf(returnType="text string, removed array<struct<start: int, end: int>>")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, repeated, strict=True):
            if found.is_valid:
                kept, removed = without_passages(text.as_py(), [tuple(u.values()) for u in found.as_py()], least_words)
                rows.append({"text": kept, "removed": [{"start": start, "end": end} for start, end in removed]})
            else:
                rows.append(None)
        return pa.array(rows, pa.struct([("text", pa.string()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    has = F.col("repeated__").isNotNull()
    shortened = keyed.join(marked.hint("merge"), ROW_KEY, "left").withColumn("cut__", cut(F.when(has, F.col("text")), "repeated__"))
    texts = {"text": F.when(has, F.col("cut__.text")).otherwise(F.col("text")).alias("text")}
    none = F.expr("cast(array() as array<struct<start: int, end: int>>)")
    return shortened.select(*(texts.get(c, F.col(c)) for c in docs.columns if c != "removed"), F.coalesce("cut__.removed", none).alias("removed"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    found = remove_repeats(spark, read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "text", F.size("removed").alias("n_removed"), "removed")
