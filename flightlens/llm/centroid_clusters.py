"""Clusters of vectors around centroids, assigned by a tournament of bisectors.

Whether a vector is nearer to one centroid than to another is a linear test: on which side of
the plane between the two it lies. The planes of all pairs are computed beforehand, in integers.
A vector keeps the best centroid so far and tests it against the next, so k - 1 tests leave the
nearest one. A vector on a plane stays with the centroid of the smaller number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import integer_vectors, matrix, stored

#: Vectors tested at a time, so that their planes fit into the processor's cache.
ROWS = 1024


class Bisectors:
    """The planes between all pairs of centroids, given as integer rows."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.float64)
        square = (self.centroids ** 2).sum(axis=1)
        self.normals = 2 * (self.centroids[None] - self.centroids[:, None])
        self.thresholds = square[None] - square[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of the nearest centroid of each vector."""
        best = np.zeros(len(vectors), np.int32)
        for start in range(0, len(vectors), ROWS):
            rows, own = vectors[start:start + ROWS], best[start:start + ROWS]
            for other in range(1, len(self.centroids)):
                side = np.einsum("ij,ij->i", rows, self.normals[own, other])
                own[side > self.thresholds[own, other]] = other
        return best


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the mean, rounded down, of the vectors nearest to them. Each task
    adds up its own vectors; a centroid without vectors stays."""
    number, width = centroids.shape
    planes = points.sparkSession.sparkContext.broadcast(Bisectors(centroids))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((number, width + 1), np.int64)  # the last column counts
        for batch in batches:
            vectors = matrix(batch.column(0), width)
            cluster = planes.value.nearest(vectors)
            np.add.at(sums, cluster, np.column_stack([vectors, np.ones(len(vectors))]).astype(np.int64))
        cluster, place = np.indices(sums.shape, np.int32)
        yield pa.record_batch([pa.array(cluster.ravel()), pa.array(place.ravel()), pa.array(sums.ravel())], ["cluster", "place", "total"])

    totals = points.select("vector").mapInArrow(add_up, "cluster int, place int, total long")
    moved = centroids.copy()
    sums = np.zeros((number, width + 1), np.int64)
    for cluster, place, total in totals.groupBy("cluster", "place").agg(F.sum("total")).collect():
        sums[cluster, place] = total
    busy = sums[:, -1] > 0
    moved[busy] = sums[busy, :-1] // sums[busy, -1:]
    return moved


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", width: int = 64,
                    clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """``(key, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every row whose
    vector has ``width`` components, none of them null or not finite.

    Vectors are scaled by 256 and rounded down to integers; rows with a component beyond 2**20
    then are left out as well. The first centroids are the vectors with the smallest hash of
    ``seed:key``, fewer if there are fewer rows. They move ``rounds`` times. ``distance`` is the
    squared distance to the row's final centroid, ``centroid_sha256`` names that centroid.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    points = stored(integer_vectors(rows.where(F.size("vector") == width), "vector"), "points")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    start = points.orderBy(drawn.asc_nulls_last(), "key", "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in start], np.int64).reshape(-1, width)
    for _ in range(rounds if len(start) else 0):
        centroids = _moved(points, centroids)
    planes = vectors.sparkSession.sparkContext.broadcast(Bisectors(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = matrix(batch.column(1), width)
            cluster = planes.value.nearest(found)
            distance = ((found - planes.value.centroids[cluster]) ** 2).sum(axis=1).astype(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(cluster), pa.array(distance)], ["key", "cluster", "distance"])

    kind = points.schema["key"].dataType.simpleString()
    assigned = stored(points.mapInArrow(assign, f"key {kind}, cluster int, distance long"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    summary = [(i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
               for i, c in enumerate(centroids.tolist()) if i in inertia]
    summary = vectors.sparkSession.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(summary), "cluster")
            .select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
