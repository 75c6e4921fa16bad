"""Group integer vectors around centroids, finding the nearest centroid by the threshold algorithm.

Every dimension has a list of the centroids in order of their value there.  From a
vector's own value the lists are walked outward, nearest entries first, and each centroid
that is met has its exact distance taken.  A centroid not met yet lies beyond the frontier
in every dimension, so the search ends once the frontier's distances add up to more than
the best exact one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.storage import stored

VECTORS_AT_ONCE = 1024
FAR = 1 << 30  # beyond any difference between components


class Clusters(NamedTuple):
    """``assigned``: vec_id, cluster, distance.  ``centroids``: cluster, centroid, vectors, cluster_inertia."""

    assigned: DataFrame
    centroids: DataFrame


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smaller of equals) and the squared distance."""
    count, dimensions = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    bound = np.full((1, dimensions), FAR)
    lists = np.concatenate([-bound, np.take_along_axis(centroids, order, 0), bound])  # an end on either side
    order = np.pad(order, ((1, 1), (0, 0)))
    above = np.stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in range(dimensions)], 1)
    below, column = above - 1, np.arange(dimensions)
    exact = np.full((len(vectors), count), np.iinfo(np.int64).max)
    live = np.arange(len(vectors))
    while len(live):
        own, up, down = vectors[live], above[live], below[live]
        rise, fall = lists[up, column] - own, own - lists[down, column]
        upward = rise < fall
        met = np.zeros((len(live), count), bool)
        met[np.arange(len(live))[:, None], order[np.where(upward, up, down), column]] = True
        row, centroid = np.nonzero(met & (exact[live] == np.iinfo(np.int64).max))
        exact[live[row], centroid] = ((own[row] - centroids[centroid]) ** 2).sum(1)
        above[live], below[live] = up + upward, down - ~upward
        frontier = (np.minimum(rise, fall) ** 2).sum(1)
        best = exact[live].min(1)
        live = live[(frontier <= best) & (exact[live] == np.iinfo(np.int64).max).any(1)]
    return exact.argmin(1), exact.min(1)


def _blocks(column: pa.Array, dimensions: int) -> Iterator[tuple[int, np.ndarray]]:
    for start in range(0, len(column), VECTORS_AT_ONCE):
        yield start, column.slice(start, VECTORS_AT_ONCE).flatten().to_numpy().reshape(-1, dimensions)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floored mean of their vectors; one without vectors stays."""
    count, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, dimensions + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            for _, block in _blocks(batch["vector"], dimensions):
                which, _ = nearest(block, centroids)
                np.add.at(sums, which, np.pad(block, ((0, 0), (0, 1)), constant_values=1))
        cluster, place = np.nonzero(sums)
        yield pa.record_batch({"cluster": cluster, "place": place, "total": sums[cluster, place]})

    totals = (vectors.select("vector").mapInArrow(add_up, "cluster long, place long, total long")
              .groupBy("cluster", "place").agg(F.sum("total").alias("total")).toArrow())
    sums = np.zeros((count, dimensions + 1), np.int64)
    sums[totals["cluster"].to_numpy(), totals["place"].to_numpy()] = totals["total"].to_numpy()
    size = sums[:, -1:]
    return np.where(size > 0, sums[:, :-1] // np.maximum(size, 1), centroids)


def cluster_vectors(vectors: DataFrame, dimensions: int, clusters: int = 40, rounds: int = 5, seed: int = 2) -> Clusters:
    """Assign vectors to centroids that move for ``rounds`` rounds, then once more.

    ``vectors`` has vec_id and vector (array<long>). Vectors that are null, hold nulls or
    have another number of components take no part. The first centroids are the vectors
    with the smallest SHA-256 of ``seed:vec_id``; with fewer vectors than ``clusters``
    there are fewer centroids, and without any both results are empty. Repeated rows count
    as vectors of their own. Rows without an id are assigned, but come last as first
    centroids. Distances are squared and exact while components stay below 2^28 in size.
    """
    spark = vectors.sparkSession
    kept = stored(vectors.select(F.col("vec_id").cast("long"), "vector").where(
        F.col("vector").isNotNull() & (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull())),
        "cluster-vectors")
    chosen = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(),
                          "vector").limit(clusters).select("vector").toArrow()
    centroids = np.array(chosen["vector"].to_pylist(), np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(kept, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in _blocks(batch["vector"], dimensions):
                which, distance = nearest(block, centroids)
                yield pa.record_batch({"vec_id": batch["vec_id"].slice(start, len(block)),
                                       "cluster": which.astype(np.int32), "distance": distance})

    assigned = stored(kept.mapInArrow(assign, "vec_id long, cluster int, distance long"), "cluster-assigned")
    final = spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
    totals = assigned.groupBy("cluster").agg(F.count("*").alias("vectors"), F.sum("distance").alias("cluster_inertia"))
    return Clusters(assigned, final.join(totals, "cluster", "left").na.fill(0, ["vectors", "cluster_inertia"]))
