"""Benchmark decontamination with suffix arrays over the training texts.

The training texts are cut into shards of a few megabytes, each a run of whole documents inside one task. A shard's
suffix array holds the start of every suffix that can match at all - one that begins with enough words of the
benchmark's vocabulary - in the order of its first ``window`` words. Every test window is looked up in it by binary
search; the range found gives all its occurrences, and overlapping occurrences join to the longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.llm.texts import written
from flowmetry.sources.tables import read_table

#: Lower-cases A-Z; all other ASCII characters but letters and digits part words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: A word that no text contains; it keeps matches from running from one document into the next.
_END = b" \x01 "
SHARD_BYTES = 2_000_000
#: A benchmark is searched in blocks of so many words, one pass over the documents for each block.
BLOCK_WORDS = 2_000_000

_MATCHES = pa.struct([("n_words", pa.int64()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())),
                      ("items", pa.list_(pa.string()))])
_MATCHES_DDL = "n_words bigint, starts array<int>, ends array<int>, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class TestWindows:
    """All distinct windows of some benchmark items, as fixed-width keys that sort like their words."""

    def __init__(self, items: list[tuple[str, bytes]], window: int) -> None:
        self.window, self.ids = window, [item for item, _ in items]
        texts = [words_of(text) for _, text in items]
        self.vocabulary = {word: i for i, word in enumerate(sorted({w for words in texts for w in words}), 1)}
        rows: dict[tuple[int, ...], set[int]] = {}
        for k, words in enumerate(texts):
            codes = [self.vocabulary[w] for w in words]
            for i in range(max(min(len(codes), 1), len(codes) - window + 1)):
                rows.setdefault(tuple(codes[i : i + window]), set()).add(k)
        self.owners = [np.array(sorted(x), np.int64) for x in rows.values()]
        self.lengths = np.array([len(x) for x in rows], np.int64)
        self.shortest = int(self.lengths.min(initial=window))
        table = np.zeros((len(rows), window), ">u4")
        for row, codes in zip(table, rows, strict=True):
            row[: len(codes)] = codes
        self.low = self._keys(table.copy())
        for row, n in zip(table, self.lengths, strict=True):
            row[n:] = 0xFFFFFFFF
        self.high = self._keys(table)

    def _keys(self, table: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(table, ">u4").view(f"S{4 * self.window}").ravel()

    def search(self, texts: list[bytes]) -> list[dict]:
        """For each text: its number of words, the merged word ranges of all matches, and the items that matched."""
        codes_of, window = self.vocabulary.get, self.window
        words = _END.join([x.translate(_WORD_BYTES) for x in texts]).split()
        codes = np.fromiter((codes_of(w, 0) for w in words), ">u4", len(words))
        ends = np.array([i for i, w in enumerate(words) if w == b"\x01"] + [len(words)], np.int64) if len(texts) > 1 else np.array([len(words)])
        starts = np.concatenate(([0], ends[:-1] + 1))
        # The suffixes that begin with at least as many known words as the shortest window has.
        unknown = np.flatnonzero(np.concatenate((codes, [0])) == 0)
        known_run = np.diff(np.concatenate(([-1], unknown))) - 1
        runs = known_run >= self.shortest
        at = np.concatenate([np.arange(end - n, end - self.shortest + 1) for end, n in zip(unknown[runs], known_run[runs], strict=True)] or [np.zeros(0, np.int64)])
        padded = np.concatenate((codes, np.zeros(window, ">u4")))
        keys = self._keys(padded[at[:, None] + np.arange(window)]) if len(at) else np.zeros(0, f"S{4 * window}")
        order = np.argsort(keys, kind="stable")
        suffixes, keys = at[order], keys[order]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        found = np.flatnonzero(last > first)
        depth = np.zeros(len(words) + 1, np.int64)
        owners: dict[int, set[int]] = {}
        for k in found:
            places = suffixes[first[k] : last[k]]
            np.add.at(depth, places, 1)
            np.add.at(depth, places + self.lengths[k], -1)
            for doc in np.unique(np.searchsorted(ends, places, "right")):
                owners.setdefault(int(doc), set()).update(self.owners[k].tolist())
        hit = np.concatenate(([0], (np.cumsum(depth[:-1]) > 0).astype(np.int8), [0]))
        edges = np.diff(hit)
        match_starts, match_ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        results = [{"n_words": int(n), "starts": [], "ends": [], "items": []} for n in ends - starts]
        for doc, items in owners.items():
            inside = slice(*np.searchsorted(match_starts, (starts[doc], ends[doc])))
            results[doc] |= {"starts": (match_starts[inside] - starts[doc]).tolist(), "ends": (match_ends[inside] - starts[doc]).tolist(),
                             "items": [self.ids[i] for i in sorted(items)]}
        return results


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark in blocks of bounded size; the driver holds one at a time."""
    block, size = [], 0
    for row in items.toLocalIterator():
        text = bytes(row.text or b"")
        if block and size + len(text) // 4 > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row.item_id, text))
        size += len(text) // 4
    yield block


def _searcher(shared: Broadcast[TestWindows]) -> Callable[[Column], Column]:
    @F.arrow_udf(returnType=_MATCHES_DDL)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tests = shared.value
        for batch in batches:
            results, shard, size = [], [], 0
            for text in batch:
                shard.append(text.as_py() or b"")
                size += len(shard[-1])
                if size > SHARD_BYTES:
                    results += tests.search(shard)
                    shard, size = [], 0
            yield pa.array(results + (tests.search(shard) if shard else []), type=_MATCHES)

    return search


def find_matches(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 13, into: str = "matches") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, ``n_hit``, the longest verbatim matches as word ranges
    (``starts``, ``ends``), and ``items``, the ids of the benchmark items with a window in the text.

    A window is ``window`` consecutive words of an item; a shorter item is one window. Null and empty texts have no
    words and match nothing, an item without words matches nothing, repeated items count once and items without an
    id are searched for but not listed. Repeated documents each get their own result. No shuffle.
    """
    columns, passes = docs.columns, []
    for items in _blocks(benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))):
        search = _searcher(spark.sparkContext.broadcast(TestWindows(items, window)))  # at most one block
        if passes:  # an earlier pass ends before the next one begins
            docs = written(spark, docs, "decontamination")
        passes.append(f"pass_{len(passes)}__")
        docs = docs.withColumn(passes[-1], search(F.col("text").cast("binary")))
    joined = {part: F.flatten(F.array(*(F.col(p)[part] for p in passes))) for part in ("starts", "ends", "items")}
    if len(passes) == 1:
        n_hit = F.aggregate(F.arrays_zip(F.col(passes[0])["starts"].alias("s"), F.col(passes[0])["ends"].alias("e")), F.lit(0), lambda n, m: n + m["e"] - m["s"])
    else:  # matches of different blocks can overlap
        ordered = F.array_sort(F.arrays_zip(joined["starts"].alias("s"), joined["ends"].alias("e")))
        n_hit = F.aggregate(ordered, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), lambda acc, m: F.struct(
            (acc["n"] + F.greatest(F.lit(0), m["e"] - F.greatest(acc["upto"], m["s"]))).alias("n"),
            F.greatest(acc["upto"], m["e"]).alias("upto")), lambda acc: acc["n"])
    result = F.struct(F.col(passes[0])["n_words"].alias("n_words"), n_hit.cast("bigint").alias("n_hit"), joined["starts"].alias("starts"),
                      joined["ends"].alias("ends"), F.array_sort(F.array_compact(F.array_distinct(joined["items"]))).alias("items"))
    return docs.select(*(c for c in columns if c != into), result.alias(into))


def contaminated(matches: str = "matches", percent: int = 5) -> Column:
    """Whether matches cover at least ``percent`` % of a document's words."""
    m = F.col(matches)
    return (m["n_hit"] > 0) & (m["n_hit"] * 100 >= m["n_words"] * percent)


def remove_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that benchmark items don't cover to 5 % or more, with their columns as they were."""
    found = find_matches(spark, docs, benchmark, into="matches__")
    return found.where(~contaminated("matches__")).select(*docs.columns)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document's wording comes from which benchmark items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_matches(spark, docs, read_table(spark, tables_dir, "benchmark"))
    items = F.col("matches.items")
    return found.select("doc_id", "matches.n_words", "matches.n_hit", F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))
