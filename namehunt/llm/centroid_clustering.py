"""Centroid clustering in whole numbers, with most distances ruled out by a few rotated coordinates.

The vectors are rotated to their principal axes once.  Each is stored with its
leading coordinates and the length of what is left.  The distance over the leading
coordinates plus the squared difference of these lengths is never more than the
true distance, so a centroid whose bound exceeds the distance to a likelier one
needs no closer look.  The others are compared in integers, which decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from namehunt.llm.inputs import written
from namehunt.llm.whole_vectors import matrix, partial_totals, total_by_place, whole_vectors
from namehunt.session import ship_package
from namehunt.sources.tables import table_path

#: How many rotated coordinates are stored.
LEADING = 16
#: Room for rounding in the bounds, as a share of the squared lengths.
ROUNDING = 1e-9


class Rotation:
    """Leading coordinates along the principal axes, and the length of the rest."""

    def __init__(self, count: float, sums: np.ndarray, products: np.ndarray):
        self.mean = sums / max(1, count)
        _, axes = np.linalg.eigh(products / max(1, count) - np.outer(self.mean, self.mean))
        self.axes = axes[:, ::-1]

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """One row for each vector: its leading coordinates, then the length of the rest."""
        turned = (vectors - self.mean) @ self.axes
        return np.column_stack([turned[:, :LEADING], np.linalg.norm(turned[:, LEADING:], axis=1)])


def fit_rotation(whole: DataFrame, size: int) -> Rotation:
    """The principal axes of all vectors."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            vectors = matrix(batch["whole"], np.float64)
            vectors = np.column_stack([np.ones(len(vectors)), vectors])
            total += vectors.T @ vectors
        yield partial_totals(total)

    total = total_by_place(whole.select("whole").mapInArrow(moments, "place int, value double"),
                           (size + 1, size + 1), np.float64)
    return Rotation(total[0, 0], total[0, 1:], total[1:, 1:])


def nearest_centroids(vectors: np.ndarray, turned: np.ndarray, centroids: np.ndarray,
                      turned_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    squares, centroid_squares = (turned ** 2).sum(1), (turned_centroids ** 2).sum(1)
    bounds = squares[:, None] - 2 * turned @ turned_centroids.T + centroid_squares
    likeliest = bounds.argmin(1)
    known = ((vectors - centroids[likeliest]) ** 2).sum(1)
    room = ROUNDING * (squares[:, None] + centroid_squares) + ROUNDING
    rows, columns = np.nonzero(bounds <= known[:, None] + room)
    distances = np.full(bounds.shape, np.iinfo(np.int64).max)
    distances[rows, columns] = ((vectors[rows] - centroids[columns]) ** 2).sum(1)
    distances[np.arange(len(vectors)), likeliest] = known
    nearest = distances.argmin(1)
    return nearest, distances[np.arange(len(vectors)), nearest]


def cluster_vectors(vectors: DataFrame, size: int = 64, count: int = 8, rounds: int = 10, seed: int = 3,
                    vec_id: str = "vec_id", embedding: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The ``cluster`` and squared ``distance`` of each vector with ``size`` components, and the centroids.

    Other vectors are left out, as are those with null or non-finite components.
    Centroids start as the vectors whose seeded id has the smallest hash; where ids
    are missing or repeated, the vectors themselves decide.  With fewer vectors
    than ``count`` there are fewer centroids, and without any there are none.
    Equal vectors are in the same cluster.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = whole_vectors(vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"))
                          .where(F.size("embedding") == size)).select("vec_id", "whole")
    first = whole.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(),
                          "whole").limit(count)
    centroids = np.array([row["whole"] for row in first.collect()], np.int64).reshape(-1, size)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    rotation = fit_rotation(whole, size)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = rotation(matrix(batch["whole"]))
            lists = pa.ListArray.from_arrays(np.arange(len(turned) + 1, dtype=np.int32) * turned.shape[1], turned.ravel())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["whole"], lists], ["vec_id", "whole", "turned"])

    stored = written(whole.mapInArrow(turn, "vec_id long, whole array<int>, turned array<double>"), "turned-vectors")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
        turned_centroids = rotation(centroids)
        for batch in batches:
            vectors = matrix(batch["whole"])
            yield batch, vectors, *nearest_centroids(vectors, matrix(batch["turned"], np.float64), centroids,
                                                     turned_centroids)

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), size + 1), np.int64)
            for _, vectors, nearest, _ in assigned(batches, centroids):
                np.add.at(total, nearest, np.column_stack([vectors, np.ones(len(vectors), np.int64)]))
            yield partial_totals(total)

        total = total_by_place(stored.select("whole", "turned").mapInArrow(sums, "place int, value long"),
                               (len(centroids), size + 1), np.int64)
        members = total[:, -1:]
        moved = np.where(members > 0, total[:, :-1] // np.maximum(1, members), centroids)
        if (moved == centroids).all():
            break  # They would stay where they are in all further rounds.
        centroids = moved

    def clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, nearest, distances in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(nearest.astype(np.int32)), pa.array(distances)],
                                             ["vec_id", "cluster", "distance"])

    return written(stored.mapInArrow(clusters, "vec_id long, cluster int, distance long"), "clusters"), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector with 64 components, with the distances summed over each cluster and over all."""
    clusters, centroids = cluster_vectors(spark.read.parquet(table_path(folder, "embeddings")))
    inertia = dict(clusters.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(number, own, sum(inertia.values()),
              hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
             for number, own in inertia.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clusters.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])
