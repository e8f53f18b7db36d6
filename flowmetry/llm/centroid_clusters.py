"""K-means clusters of vectors, with bounds that spare most distances.

After its assignment each vector keeps a lower bound on its distance to all other centroids. Once the centroids have
moved, only the distance to its own is computed; while that is below the bound, no other centroid can be nearer. The
bound must first be loosened by what the others may have come closer. Instead of their full drift, that is how much
closer a centroid can have come to any point of the sphere around the cluster:

    In the plane through the sphere's centre and the centroid's old and new place, let m be the middle of the two
    places. A point at angle a from the direction of the move, seen from m, has the centroid at most drift * cos(a)
    closer than before. Over the sphere, a is at least the centre's angle less the angle that the radius covers.

Each cluster has a few such spheres, one inside the other, and a vector counts as a point of the smallest that holds it.

Vectors are integers, so distances, sums and new centroids are exact. Vectors never move between tasks: a round reads
the vectors, writes them with their new assignment, and adds up one row of sums for each centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.llm.texts import written
from flowmetry.sources.tables import read_table

#: Components are cut off here, so that a squared distance of up to 1,000 components fits a long.
MOST = 2**25
#: Spheres around each centroid, at even steps up to its furthest vector.
SPHERES = 16
#: What rounding can take from a bound.
ROUNDING = 1e-6


def tightened_drift(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """For each centroid that moved from ``old`` to ``new``, how much closer it can have come to a point of the sphere."""
    move = new - old
    drift = np.linalg.norm(move, axis=1)
    towards = centre - (old + new) / 2
    away = np.linalg.norm(towards, axis=1)
    outside = (away > radius) & (drift > 0)
    scale = np.where(outside, away, 1)
    angle = np.arccos(np.clip((towards * move).sum(1) / (scale * np.where(drift > 0, drift, 1)), -1, 1)) - np.arcsin(np.minimum(radius / scale, 1))
    return drift * np.where(outside, np.cos(np.clip(angle, 0, np.pi / 2)), 1)


@dataclass
class Move:
    """Moved centroids, and how far the lower bounds of a cluster's vectors are loosened, by cluster and sphere."""

    centroids: np.ndarray
    radii: np.ndarray
    loosening: np.ndarray

    @classmethod
    def between(cls, old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> Move:
        """From the old centroids to the new ones, with the distance of each old one's furthest vector."""
        others = ~np.eye(len(old), dtype=bool)
        return cls(new, radii, np.array([[tightened_drift(old[i], radii[i] * step / SPHERES, old[others[i]], new[others[i]]).max(initial=0)
                                          for step in range(SPHERES + 1)] for i in range(len(old))]))

    def assign(self, vectors: np.ndarray, clusters: np.ndarray, distances: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """New clusters, squared distances and bounds of some vectors from their old ones, and how many of them had to
        be compared with all centroids."""
        spheres = np.ceil(np.sqrt(distances) / self.radii[clusters] * SPHERES).astype(np.int64)
        bounds = bounds - self.loosening[clusters, np.minimum(spheres, SPHERES)]
        distances = ((vectors - self.centroids[clusters]) ** 2).sum(1)
        unclear = np.flatnonzero(np.sqrt(distances) + ROUNDING >= bounds - ROUNDING)
        nearest, least, second = nearest_two(vectors[unclear], self.centroids)
        clusters = clusters.copy()
        clusters[unclear], distances[unclear], bounds[unclear] = nearest, least, second
        return clusters, distances, bounds, len(unclear)


def nearest_two(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid (the smaller number among equals), its squared distance, and the distance of the next one."""
    all_distances = np.stack([((vectors - centroid) ** 2).sum(1) for centroid in centroids], 1)
    nearest, rows = all_distances.argmin(1), np.arange(len(vectors))
    least = all_distances[rows, nearest]
    all_distances[rows, nearest] = np.iinfo(np.int64).max
    return nearest, least, np.sqrt(all_distances.min(1))


def _assigned(vectors: DataFrame, move: Move) -> DataFrame:
    """``vectors`` (``vec_id``, ``v``, ``cluster``, ``bound``, ``distance``) with the last three by the moved centroids."""
    size = move.centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch["v"].flatten().to_numpy().reshape(-1, size).astype(np.int64)
            clusters, distances, bounds, _ = move.assign(v, batch["cluster"].to_numpy(), batch["distance"].to_numpy(), batch["bound"].to_numpy())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], pa.array(clusters, pa.int32()), pa.array(bounds), pa.array(distances)],
                                             names=["vec_id", "v", "cluster", "bound", "distance"])

    return vectors.mapInArrow(assign, "vec_id bigint, v array<int>, cluster int, bound double, distance bigint")


def _rounded(size: int, scale: int) -> Column:
    """``embedding`` as integers, null unless it has ``size`` finite components."""
    whole = F.transform("embedding", lambda x: F.floor(F.least(F.greatest(x.cast("double") * scale, F.lit(-float(MOST))), F.lit(float(MOST)))).cast("int"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size("embedding") == size) & finite, whole)


def cluster(spark: SparkSession, vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """K-means of ``vectors`` (``vec_id``, ``embedding``): assignments (``vec_id``, ``cluster``, ``distance``, squared), and for each
    cluster its ``centroid``, number of vectors ``n`` and ``inertia``, the sum of their distances (null beyond a long).

    A component x counts as floor(scale * x), cut off at +-2**25. Vectors of another size or with a null, NaN or infinite
    component are left out. The first centroids are the ``k`` vectors (or all, if there are fewer) whose seeded ids have the
    smallest SHA-256; each of ``rounds`` rounds assigns all vectors and moves each centroid to the floor of its vectors'
    mean, empty ones staying; then vectors are assigned once more. Repeated rows each count.
    """
    kept = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), _rounded(size, scale).alias("v")).where("v is not null")
    place = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    centroids = np.array([r.v for r in kept.orderBy(place, "v").limit(k).collect()], np.int64).reshape(-1, size)
    # No bound yet, so that the first assignment compares everything.
    state = kept.select("vec_id", "v", F.lit(0).alias("cluster"), F.lit(0.0).alias("bound"), F.lit(0).cast("bigint").alias("distance"))
    move = Move(centroids, np.ones(len(centroids)), np.zeros((len(centroids), SPHERES + 1)))
    for turn in range(rounds + 1 if len(centroids) else 0):
        state = written(spark, _assigned(state, move), "clusters")
        sums = [F.sum(F.col("v")[i].cast("bigint")) for i in range(size)] if turn < rounds else []
        found = state.groupBy("cluster").agg(F.count("*").alias("n"), F.max("distance").alias("furthest"), F.try_sum("distance").alias("inertia"), F.array(*sums).alias("sums")).collect()
        if turn < rounds:
            moved, radii = centroids.copy(), np.ones(len(centroids))
            for r in found:
                moved[r.cluster], radii[r.cluster] = [total // r.n for total in r.sums], r.furthest**0.5 + ROUNDING
            move, centroids = Move.between(centroids, moved, radii), moved
    summary = [(r.cluster, centroids[r.cluster].tolist(), r.n, r.inertia) for r in found] if len(centroids) else []
    return state.select("vec_id", "cluster", "distance"), spark.createDataFrame(summary, "cluster int, centroid array<bigint>, n bigint, inertia bigint")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, how tight the clusters are, and a digest of each centroid."""
    assignments, clusters = cluster(spark, read_table(spark, tables_dir, "embeddings"))
    total = clusters.agg(F.try_sum("inertia")).first()[0]
    digests = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), F.lit(total).cast("bigint").alias("inertia"),
                              F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return assignments.join(F.broadcast(digests), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")  # 16 rows
