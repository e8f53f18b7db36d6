"""Clusters with bounds, against comparing every vector with every centroid."""

import math
from hashlib import sha256

import numpy as np
import pytest

from flowmetry.llm import centroid_clusters

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def all_distances(vectors, k, rounds):
    """Cluster and squared distance of each vector by its number, without bounds."""
    points = np.array([[math.floor(64 * x) for x in v] for _, v in vectors])
    order = sorted(range(len(vectors)), key=lambda i: sha256(f"1:{vectors[i][0]}".encode()).hexdigest())
    centroids = points[order[:k]]
    for _ in range(rounds):
        nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        centroids = np.array([points[nearest == j].sum(0) // (nearest == j).sum() if (nearest == j).any() else c for j, c in enumerate(centroids)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    return {i: (int(d.argmin()), int(d.min())) for (i, _), d in zip(vectors, distances, strict=True)}


@pytest.mark.parametrize("n", [3, 400])
def test_equals_all_distances(spark, n):
    draw = np.random.default_rng(n)
    centres = draw.normal(0, 1, (8, 4))
    vectors = [(i, np.float32(centres[i % 8] + draw.normal(0, 0.2, 4)).tolist()) for i in range(n)]
    odd = [(-1, None), (-2, []), (-3, [1.0] * 3), (-4, [1.0, None, 1.0, 1.0]), (-5, [1.0, float("nan"), 1.0, 1.0]), (-6, [1.0, float("inf"), 1.0, 1.0])]
    table = spark.createDataFrame([(*row, "c") for row in vectors + odd], SCHEMA)
    assignments, clusters = centroid_clusters.cluster(spark, table, k=8, size=4)
    found = {r.vec_id: (r.cluster, r.distance) for r in assignments.collect()}
    assert found == all_distances(vectors, 8, 3)
    assert {r.cluster: (r.n, r.inertia) for r in clusters.collect()} == {
        j: (sum(c == j for c, _ in found.values()), sum(d for c, d in found.values() if c == j)) for j, _ in found.values()}


def test_equal_repeated_huge_and_no_vectors(spark):
    table = spark.createDataFrame([(i % 5, [1.0, 0.0], "c") for i in range(10)] + [(9, [3e38, -3e38], "c")], SCHEMA)
    assignments, clusters = centroid_clusters.cluster(spark, table, k=3, size=2)
    assert assignments.count() == 11 and sum(r.n for r in clusters.collect()) == 11
    assignments, clusters = centroid_clusters.cluster(spark, table.limit(0), k=3, size=2)
    assert assignments.count() == clusters.count() == 0


def test_no_point_of_a_sphere_sees_a_centroid_come_closer_than_the_bound():
    draw = np.random.default_rng(0)
    tighter = 0
    for _ in range(300):
        centre, old, move = draw.normal(0, 3, 5), draw.normal(0, 6, (1, 5)), draw.normal(0, 1, (1, 5))
        radius = draw.uniform(0, 4)
        bound = centroid_clusters.tightened_drift(centre, radius, old, old + move)[0]
        points = draw.normal(0, 1, (500, 5))
        points = centre + radius * points / np.linalg.norm(points, axis=1, keepdims=True)
        closer = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - old - move, axis=1)
        assert closer.max() <= bound + 1e-9 and bound <= np.linalg.norm(move) + 1e-9
        tighter += bound < 0.9 * np.linalg.norm(move)
    assert tighter > 100


def test_bounds_spare_most_comparisons_of_separate_clusters():
    draw = np.random.default_rng(1)
    centres = draw.integers(-1000, 1000, (10, 8))
    vectors = (centres[:, None] + draw.integers(-60, 60, (10, 200, 8))).reshape(-1, 8)
    clusters, distances, bounds = centroid_clusters.nearest_two(vectors, centres)
    radii = np.sqrt([distances[clusters == j].max() for j in range(10)]) + 1e-6
    moved = centres + draw.integers(-20, 20, centres.shape)
    found = centroid_clusters.Move.between(centres, moved, radii).assign(vectors, clusters, distances, bounds)
    expected = centroid_clusters.nearest_two(vectors, moved)
    assert (found[0] == expected[0]).all() and (found[1] == expected[1]).all() and (found[2] <= expected[2] + 1e-6).all()
    assert found[3] < 0.05 * len(vectors)
