"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Each text is reduced to 64 bits, the majority vote of the hashes of its word shingles. Two fingerprints link when
few bits differ, and linked documents form groups.

Links are found among the distinct fingerprints. Shards overlap: of the 64 bits, one group more than bits may differ is
set aside, so two linked fingerprints agree on at least one whole group, and every fingerprint belongs to the shard of
each of its groups. The groups are as wide as it takes for a shard to hold some 10,000 fingerprints. Inside a shard a
vantage-point tree parts the fingerprints by their Hamming distance from a chosen one, and the triangle inequality
rules out the branches that cannot hold a partner.

(Parting the shards themselves by distance from a vantage point does not work at scale: distances between unrelated
fingerprints crowd around 32, so almost half of all fingerprints lie on each boundary and would have to be copied at
each level.)
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.llm.components import connected
from flowmetry.llm.texts import ROW_KEY, per_text, row_key, without, written
from flowmetry.sources.tables import read_table

#: Fingerprints in a tree's leaf, which are compared with each other directly.
LEAF = 128
#: Distinct fingerprints that a shard should hold.
SHARD = 10_000
#: A shard with more distinct fingerprints is linked by shared neighbours instead of one task's tree.
MAX_SHARD = 20_000


def fingerprint(text: bytes, width: int = 3) -> int:
    """64 bits; a bit is set where more than half of the shingles' XXH64 hashes (seed 42) have it. No words: zero."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False)) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(65_535, n, 65_535)):
        ones += np.add.reduce(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"), axis=0, dtype=np.uint16)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits. Counted unsigned, as NumPy counts the bits of a negative number's absolute value."""
    return np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64))


def within(points: np.ndarray, queries: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of a point and a larger query within ``most`` bits, by descent through a vantage-point tree."""
    if not len(points) or not len(queries):
        return
    if len(points) <= LEAF:
        for part in np.split(queries, range(LEAF * LEAF, len(queries), LEAF * LEAF)):
            i, j = np.nonzero((_distance(points[:, None], part) <= most) & (points[:, None] < part))
            yield points[i], part[j]
        return
    vantage = points[len(points) // 2]
    distance, asked = (_distance(x, vantage).astype(np.int16) for x in (points, queries))
    radius = min(int(np.median(distance)), int(distance.max()) - 1)  # both sides get points: the vantage point is at 0
    yield from within(points[distance <= radius], queries[asked <= radius + most], most)
    yield from within(points[distance > radius], queries[asked > radius - most], most)


def grouped(points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from fingerprints (sorted) to the smallest one that each reaches over steps of at most ``most`` bits."""
    pairs = [np.stack(pair) for pair in within(points, points, most)]
    a, b = np.searchsorted(points, np.concatenate(pairs, 1)) if pairs else np.zeros((2, 0), np.int64)
    roots = np.arange(len(points))
    while (roots[a] != roots[b]).any():
        least = np.minimum(roots[a], roots[b])
        np.minimum.at(roots, roots[a], least)
        np.minimum.at(roots, roots[b], least)
        roots = roots[roots]
    linked = np.flatnonzero(roots != np.arange(len(points)))
    return points[roots[linked]], points[linked]


def _links(spark: SparkSession, fingerprints: DataFrame, most: int, max_shard: int, shard_size: int = SHARD) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``fp``) that connect all those within ``most`` bits of each other."""
    width = min(64 // (most + 1), max(0, ceil(log2(max(1, fingerprints.count()) / shard_size))))
    masks = [((1 << width) - 1) << (64 // (most + 1) * i) for i in range(most + 1 if width else 1)]

    def signed(bits: int) -> int:
        return bits - (1 << 64) if bits >> 63 else bits

    keys = [F.struct(F.lit(i).alias("group"), F.col("fp").bitwiseAND(F.lit(signed(mask))).alias("bits")) for i, mask in enumerate(masks)]
    sharded = fingerprints.select("fp", F.explode(F.array(*keys)).alias("shard"))
    shared = written(spark, sharded.groupBy("shard").count().where("count > 1"), "shards")
    members = sharded.join(shared, "shard")

    pairs = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))

    @F.arrow_udf(returnType="array<struct<a: bigint, b: bigint>>")
    def search(shards: pa.Array) -> pa.Array:
        found = []
        for shard in shards:
            a, b = grouped(np.sort(shard.values.to_numpy(zero_copy_only=False)), most)
            found.append([{"a": x, "b": y} for x, y in zip(a.tolist(), b.tolist(), strict=True)])
        return pa.array(found, type=pairs)

    trees = members.where(F.col("count") <= max_shard).groupBy("shard").agg(F.collect_list("fp").alias("fps"))
    links = trees.select(F.explode(search("fps")).alias("link")).select("link.*")
    # Two fingerprints are within 2 r bits exactly if some 64-bit value is within r bits of both. In a crowded
    # shard each fingerprint names the values around it, and those that name the same value are linked.
    crowded = members.where(F.col("count") > max_shard).select("fp").distinct()
    around = crowded.select("fp", F.explode(F.array(F.lit(0), *(F.lit(signed(1 << i)) for i in range(64)))).alias("flip"))
    named = around.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
    first = named.groupBy("value").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1")
    return links.unionByName(named.join(first, "value").where("a != fp").select("a", F.col("fp").alias("b")))


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 3, most: int = 2, max_shard: int = MAX_SHARD) -> DataFrame:
    """For each row its id, row key, fingerprint and ``component_id``, the smallest id among the texts it reaches over
    links of at most ``most`` (2) differing bits.

    Null, empty and wordless texts have fingerprint zero and link like any other. Rows that repeat an id form one
    document and stay with it; rows without an id take part, and a group of nothing else has no ``component_id``.
    """
    if most != 2:
        raise ValueError("crowded shards are linked over values one bit away, which is exact for 2 bits")
    vote = per_text(lambda: lambda text: (fingerprint(text, width),), {"fp": pa.int64()}, "fp bigint")
    prints = written(spark, docs.select("doc_id", row_key().alias(ROW_KEY), vote("text")["fp"].alias("fp")), "fingerprints")
    firsts = written(spark, prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = connected(spark, _links(spark, firsts, most, max_shard))
    members = firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = members.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(members.join(groups, "root").select("fp", "component_id"), "fp")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with its columns as they were.

    Rows without an id can't stand for others; they are dropped where a group has a document with an id.
    """
    copies = near_duplicates(spark, docs).where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    return without(docs, written(spark, copies.select(ROW_KEY), "copies"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near copies."""
    found = near_duplicates(spark, read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
