"""Clustering vectors around centroids, with bounds that follow how the centroids move.

Every vector keeps the distance below which no other centroid lies.  When the
centroids have moved, that bound has to be loosened, but by less than the whole
drift: a cluster is a sphere, and in the plane through its centre and the path
of another centroid one can see how much nearer that centroid can have come to
any point of the sphere.  Vectors that are nearer to their own centroid than the
loosened bound stay where they are; only the others are compared with all
centroids, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import stored

DIMENSIONS = 64
# Components are whole multiples of 1 / SCALE.
SCALE = 64
CENTROIDS = 16
ROUNDS = 3
# Squared distances of points with larger components would not fit 64 bits.
LARGEST = 1 << 27
# Up to here, products of components add up exactly in floating point.
EXACT = 1 << 22
# What rounding may add to a distance, relative to it.
SLACK = 1e-9


def grid_points(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", dimensions: int = DIMENSIONS) -> DataFrame:
    """(vec_id, point): each component as the whole number floor(SCALE * x).

    Vectors with another number of components, or with one that is NULL, not
    finite or beyond LARGEST / SCALE, are left out.
    """
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / SCALE, F.lit(False)))
    points = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return vectors.filter(F.size(vector) == dimensions).filter(usable).select(F.col(key).cast("long").alias("vec_id"), points.alias("point"))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances (points x centroids) of whole-number vectors."""
    if max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) < EXACT:
        x, c = points.astype(np.float64), centroids.astype(np.float64)
        return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster how much nearer any other centroid can have come to one of its points.

    ``radii`` are those of the spheres around the old centroids.  The points to
    which a centroid came nearer by more than d lie within a hyperbola, and so
    within the cone of its asymptotes, whose angle has the cosine d / drift.
    The greatest d whose cone still touches the sphere is the bound.
    """
    old, new = old.astype(np.float64), new.astype(np.float64)
    path, middle = new - old, (new + old) / 2
    drift = np.sqrt((path**2).sum(axis=1))
    bound = np.zeros(len(old))
    for cluster, (centre, radius) in enumerate(zip(old, radii)):
        away = centre - middle
        distance = np.sqrt((away**2).sum(axis=1))
        with np.errstate(divide="ignore", invalid="ignore"):
            angle = np.arccos(np.clip((away * path).sum(axis=1) / (distance * drift), -1, 1))
            width = np.arcsin(np.clip(radius / distance, 0, 1))
        nearer = np.where(distance > radius, drift * np.cos(np.clip(angle - width, 0, np.pi / 2)), drift)
        nearer[drift == 0] = 0
        nearer[cluster] = 0
        bound[cluster] = nearer.max() * (1 + SLACK) + SLACK
    return bound


def assigned(points: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, others: np.ndarray):
    """(cluster, squared distance, bound of the distance to any other centroid, whether compared with all) of each point.

    ``cluster`` and ``others`` are the former cluster and its loosened bound.
    Of equally near centroids the first one counts.
    """
    cluster, others = cluster.copy(), others.copy()
    distance = np.zeros(len(points), np.int64)
    for c in np.unique(cluster):
        own = np.flatnonzero(cluster == c)
        distance[own] = squared_distances(points[own], centroids[c : c + 1])[:, 0]
    unclear = np.sqrt(distance) * (1 + SLACK) + SLACK >= others
    at = np.flatnonzero(unclear)
    if len(at):
        every = squared_distances(points[at], centroids)
        nearest = every.argmin(axis=1)
        rows = np.arange(len(at))
        cluster[at], distance[at] = nearest, every[rows, nearest]
        if len(centroids) > 1:
            every[rows, nearest] = np.iinfo(np.int64).max
            others[at] = np.sqrt(every.min(axis=1)) * (1 - SLACK)
        else:
            others[at] = np.inf
    return cluster, distance, others, unclear


STATE = "vec_id long, point array<int>, cluster int, distance long, others double, compared boolean"


def _assign(centroids: np.ndarray, loosened: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            column = batch.column("point")
            points = column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64)
            cluster = batch.column("cluster").to_numpy()
            others = batch.column("others").to_numpy() - loosened[cluster]
            cluster, distance, others, unclear = assigned(points, centroids, cluster, others)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id"),
                    "point": column,
                    "cluster": cluster.astype(np.int32),
                    "distance": distance,
                    "others": others,
                    "compared": unclear,
                }
            )

    return run


@dataclass(frozen=True)
class Clustering:
    """``members`` has a row for every vector: (vec_id, point, cluster, distance, others, compared).

    ``distance`` is the squared distance to the own centroid; no other centroid
    is nearer than ``others``; ``compared`` tells whether the last round had to
    compare the vector with all centroids.
    """

    members: DataFrame
    centroids: np.ndarray


def cluster_points(points: DataFrame, starts: np.ndarray, rounds: int = ROUNDS) -> Clustering:
    """Assigns (vec_id, point) to the nearest centroid and moves the centroids, ``rounds`` times, then assigns once more.

    A centroid moves to the mean of its points, rounded down in every
    component; one without points stays.  Only sums of each cluster come to the
    driver.  Repeated rows count as often as they occur.
    """
    centroids, size = starts, starts.shape[1]
    loosened = np.zeros(len(starts))
    state = points.select("vec_id", "point", F.lit(0).alias("cluster"), F.lit(0.0).alias("others"))
    for done in range(rounds + 1):
        columns = state.select("vec_id", "point", "cluster", "others")
        state = stored(columns.mapInArrow(_assign(centroids, loosened), STATE), "clusters")
        if done == rounds:
            break
        sums = state.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n"), F.max("distance").alias("far"), F.array(*(F.sum(F.get("point", F.lit(i))) for i in range(size))).alias("total")
        )
        moved, radii = centroids.copy(), np.zeros(len(centroids))
        for row in sums.collect():
            moved[row.cluster] = [total // row.n for total in row.total]
            radii[row.cluster] = np.sqrt(row.far) * (1 + SLACK)
        loosened, centroids = loosening(centroids, moved, radii), moved
    return Clustering(state, centroids)


def first_by_hash(points: DataFrame, k: int = CENTROIDS, seed: int = 1) -> np.ndarray:
    """The points whose ids have the smallest hashes, in that order: k of them, or all if there are fewer."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(order.asc_nulls_last(), "point").limit(k).select("point").collect()
    return np.array([r.point for r in rows], np.int64)
