"""Clusters of vectors, compared with plain k-means in whole numbers.  All vectors are made up."""

import hashlib
import math
import random

import numpy as np

from marketlake.llm.centroids import LARGEST, assigned, cluster_points, first_by_hash, grid_points, loosening

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def vectors(n, size, seed=4):
    rng = random.Random(seed)
    middles = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(middles)], "x") for i in range(n)]
    odd = [None, [], [0.5] * (size - 1), [None] + [0.5] * (size - 1), [math.nan] * size, [math.inf] * size, [float(LARGEST)] * size]
    return rows + [(1000 + i, v, None) for i, v in enumerate(odd)] + rows[:3] + [(None, [0.25] * size, "x")]


def plain(points, starts, rounds):
    centroids = [list(c) for c in starts]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        found = [nearest(p)[1] for p in points]
        for i in set(found):
            own = [p for p, f in zip(points, found) if f == i]
            centroids[i] = [sum(c) // len(own) for c in zip(*own)]
    return sorted((tuple(p), nearest(p)[1], nearest(p)[0]) for p in points), centroids


def test_clusters_equal_plain_k_means(spark):
    rows = vectors(400, 6)
    points = grid_points(spark.createDataFrame(rows, SCHEMA), dimensions=6)
    kept = [(i, [math.floor(x * 64) for x in v]) for i, v, _ in rows if i is None or i < 1000]
    assert sorted(map(str, kept)) == sorted(str((r.vec_id, r.point)) for r in points.collect())
    starts = first_by_hash(points, 7)
    order = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), p) for i, p in kept if i is not None)
    assert starts.tolist() == [p for _, p in order[:7]]
    for rounds in (0, 1, 6):
        found = cluster_points(points, starts, rounds)
        expected, centroids = plain([p for _, p in kept], starts.tolist(), rounds)
        members = found.members.collect()
        assert sorted((tuple(r.point), r.cluster, r.distance) for r in members) == expected
        assert found.centroids.tolist() == centroids
    # In the last round most vectors are told apart by their bounds alone.
    assert sum(r.compared for r in members) < len(members) / 2


def test_the_bound_holds_and_is_tighter_than_the_drift():
    rng = np.random.default_rng(2)
    tighter = 0
    for _ in range(200):
        old = rng.integers(-50, 50, (4, 3))
        new = old + rng.integers(-6, 7, old.shape)
        radii = rng.uniform(0, 25, 4)
        bound = loosening(old, new, radii)
        tighter += (bound < np.sqrt(((new - old) ** 2).sum(axis=1)).max() - 0.1).sum()
        for cluster in range(4):
            spread = rng.normal(size=(300, 3))
            x = old[cluster] + radii[cluster] * spread / np.linalg.norm(spread, axis=1)[:, None]
            for other in set(range(4)) - {cluster}:
                nearer = np.linalg.norm(x - old[other], axis=1) - np.linalg.norm(x - new[other], axis=1)
                assert nearer.max() <= bound[cluster]
    assert tighter > 200


def test_equally_near_centroids_and_large_components():
    centroids = np.array([[LARGEST - 1, 0], [-3, 0], [3, 0], [3, 0]])
    cluster, distance, others, compared = assigned(np.array([[0, 0], [3, 0]]), centroids, np.array([3, 3]), np.zeros(2))
    assert cluster.tolist() == [1, 2] and distance.tolist() == [9, 0] and compared.all() and others[1] == 0


def test_one_centroid_and_no_vectors(spark):
    points = grid_points(spark.createDataFrame(vectors(20, 3), SCHEMA), dimensions=3)
    assert {r.cluster for r in cluster_points(points, first_by_hash(points, 1)).members.collect()} == {0}
    assert len(first_by_hash(points.filter("false"))) == 0
