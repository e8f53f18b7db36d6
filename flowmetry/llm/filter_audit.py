"""How filters interact: what each of them removes, depending on those that run before it.

A document that passes or fails up to five filters survives some of the 32 sets of filters and not the others. These 32
answers are its survival word: one bit for each set, on if the document fails none of the set's filters. Counting each
bit over all words of a group says how many documents survive any choice of filters, and all orders of the filters
follow from these 32 counts without another look at a document.

The bits are counted with carry-save adders: three words become a word of sums and a word of carries at twice the
weight, so 32 counters advance with a few operations on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.llm.texts import per_text, written
from flowmetry.sources.tables import read_table

_SYMBOLS, _CAPITALS, _CONTINUED = b"#$%&*|", bytes(range(65, 91)), bytes(range(0x80, 0xC0))


def survival_words(failed: np.ndarray, n_filters: int) -> np.ndarray:
    """The survival word of each mask of failed filters (bit i: fails filter i)."""
    sets = np.arange(2**n_filters)
    words = [sum(1 << int(s) for s in sets[sets & mask == 0]) for mask in range(2**n_filters)]
    return np.array(words, np.uint32)[failed]


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the words have each of their 32 bits set."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            a, b, c, rest = np.split(words, np.arange(1, 4) * (len(words) // 3))
            either = a ^ b
            carries.append(a & b | either & c)
            words = np.concatenate((either ^ c, rest))
        for word in words:
            counts += weight * np.unpackbits(word.astype("<u4").reshape(1).view(np.uint8), bitorder="little").astype(np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], weight * 2
    return counts


def survivors(failures: DataFrame, n_filters: int, labels: tuple[str, ...] = ()) -> DataFrame:
    """For each ``part``, how many documents survive each set of filters: ``all``, and one more array for each label.

    ``failures`` has a row for each document: ``part``, ``failed`` (a mask of filters) and the label columns, booleans.
    Tasks send one row of counts for each part and batch, so a part may hold any share of all documents.
    """
    kinds = ("all", *labels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            codes = parts.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            ends = np.cumsum(np.bincount(codes, minlength=len(parts.dictionary)))
            words = survival_words(batch["failed"].to_numpy(), n_filters)[order]
            columns = [parts.dictionary]
            for kind in kinds:
                chosen = np.ones(len(words), bool) if kind == "all" else batch[kind].to_numpy(zero_copy_only=False)[order]
                groups = [positional_popcount(words[start:end][chosen[start:end]]) for start, end in zip([0, *ends[:-1]], ends, strict=True)]
                columns.append(pa.array(groups, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, names=["part", *kinds])

    counted = failures.select("part", F.col("failed").cast("int").alias("failed"), *labels).mapInArrow(
        count, ", ".join(["part string", *(f"`{kind}` array<bigint>" for kind in kinds)]))
    return counted.groupBy("part").agg(*(F.array(*(F.sum(F.col(kind)[i]) for i in range(2**n_filters))).alias(kind) for kind in kinds))


def _shapley(alive: Column, n_filters: int) -> Column:
    """For each filter, the documents it removes, summed over all orders: a set of others comes first in s! (n - 1 - s)! of them."""
    def of_filter(bit: int) -> Column:
        others = [s for s in range(2**n_filters) if not s & bit]
        return sum(((alive[s] - alive[s | bit]) * (factorial(s.bit_count()) * factorial(n_filters - 1 - s.bit_count())) for s in others), F.lit(0))

    return F.array(*(of_filter(1 << i) for i in range(n_filters)))


def interactions(alive: DataFrame, filters: str, lost: dict[str, str]) -> DataFrame:
    """One row for each part, order of the filters and step, from the counts of ``survivors``.

    ``filters`` has a letter for each filter, ``lost`` a result column for each label whose removed documents count.
    """
    n = len(filters)
    orders = F.lit(["".join(order) for order in permutations(filters)])
    steps = alive.select("*", _shapley(F.col("all"), n).alias("worth"), F.explode(orders).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))

    def mask(letters: Column) -> Column:
        return sum((F.when(F.contains(letters, F.lit(letter)), 1 << i).otherwise(0) for i, letter in enumerate(filters)), F.lit(0))

    own = F.instr(F.lit(filters), F.substr("filter_order", F.col("step"), F.lit(1)))
    steps = steps.select("*", mask(F.substr("filter_order", F.lit(1), F.col("step") - 1)).alias("earlier"), F.get(F.lit([1 << i for i in range(n)]), own - 1).alias("own"),
                         F.get("worth", own - 1).alias("shapley"))
    now, every = F.col("earlier") + F.col("own"), 2**n - 1
    removed = {kind: F.get(kind, F.col("earlier")) - F.get(kind, now) for kind in ("all", *lost)}
    failing = F.get("all", F.lit(0)) - F.get("all", F.col("own"))
    return steps.select("part", "filter_order", "step", F.get("all", now).alias("kept"), removed["all"].alias("removed"), (failing - removed["all"]).alias("redundant"),
                        (F.get("all", every - F.col("own")) - F.get("all", F.lit(every))).alias("unique_fails"),
                        *(removed[kind].alias(name) for kind, name in lost.items()), "shapley")


def text_failures(text: bytes) -> tuple[int, bytes]:
    """Which of the filters A to D a text fails, as a mask, and its digest for filter E.

    A: under 200 words. B: under half of the words are distinct. C: over 2 % capitals (A-Z). D: any of ``#$%&*|``.
    """
    words = text.split()
    n_capitals = len(text) - len(text.translate(None, _CAPITALS))
    failed = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * n_capitals > 2 * len(text.translate(None, _CONTINUED)),
              len(text.translate(None, _SYMBOLS)) < len(text))
    return sum(1 << i for i, fails in enumerate(failed) if fails), xxhash.xxh3_128_digest(text)


def audit(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What the filters A to D of ``text_failures`` and E, the text of a smaller id again, remove from each source's documents.

    A row for each source, order and step: documents ``kept``, ``removed`` here, ``redundant`` (removed earlier, but
    failing this filter too), ``unique_fails`` (failing no other filter), removed here with label ``quality`` 1
    (``good_lost``) or ``toxic`` 1 (``toxic_lost``), and ``shapley``, the filter's removals summed over all orders.

    Null texts are empty ones, null sources the source ''. Documents without an id rank last among equal texts; rows that
    repeat both id and text share their fate. Of several labels of a document any 1 counts; missing ones count as 0. No
    documents, no rows. Ids, digests and masks are shuffled, never texts, and no join has a text's digest alone as its key.
    """
    measure = per_text(lambda: text_failures, {"failed": pa.int32(), "digest": pa.binary()}, "failed int, digest binary")
    narrow = written(spark, docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), measure("text").alias("m")).select("doc_id", "part", "m.*"), "failures")
    firsts = narrow.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    first = F.col("digest").eqNullSafe(F.col("text_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    placed = narrow.join(firsts.withColumnRenamed("digest", "text_digest").hint("merge"), first, "left")
    failed = F.col("failed") + F.when(F.col("text_digest").isNull(), 16).otherwise(0)

    def marked(label: str) -> Column:
        return F.max(F.coalesce(F.col(label) == 1, F.lit(False))).alias(label)

    known = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(marked("quality"), marked("toxic"))
    labelled = placed.select("doc_id", "part", failed.alias("failed")).join(known.hint("merge"), F.col("doc_id") == F.col("labelled_id"), "left")
    labelled = labelled.select("part", "failed", *(F.coalesce(label, F.lit(False)).alias(label) for label in ("quality", "toxic")))
    alive = written(spark, survivors(labelled, 5, ("quality", "toxic")), "survivors")
    return interactions(alive, "ABCDE", {"quality": "good_lost", "toxic": "toxic_lost"})


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each filter removes from every source's documents in every order of the filters."""
    return audit(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
