"""Clustering of vectors around centroids, the nearest centroid found by the threshold algorithm.

For every dimension the centroids are kept in a list sorted by their value there. A vector walks
each list outward from its own value, so that it meets the centroids in the order of their distance
in that dimension. A centroid met for the first time gets its exact distance. One not met yet is, in
every dimension, at least as far away as the centroid met last, so the sum of those squared distances
is a bound for all that are left. The walk stops when this sum strictly exceeds the best exact
distance; strictly, because a centroid with an equal distance and a smaller number would win.

Each round is one pass over the vectors. Tasks add up their vectors per cluster before anything is
shuffled, and only the sums, one per cluster and dimension, reach the driver.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.vectors import matrix, whole_vectors
from prepkit.operators.ordered import work_table
from prepkit.sources.tables import read_table

# Vectors that walk the lists together.
TOGETHER = 1000


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``vectors`` the number of its nearest centroid (of equally near ones the
    smallest) and the squared distance. Both arguments hold whole numbers (int64)."""
    n, size = vectors.shape
    k = len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    ends = np.full((1, size), np.iinfo(np.int64).max // 4)
    lists = np.concatenate([-ends, np.take_along_axis(centroids, order, axis=0), ends])  # a far value at both ends
    order = np.concatenate([order[:1], order, order[-1:]])
    dims = np.arange(size)

    above = 1 + (centroids[None] < vectors[:, None]).sum(axis=1)  # the first value not below the vector's
    below = above - 1
    met = np.zeros((n, k), bool)
    best = np.full(n, np.iinfo(np.int64).max)
    cluster = np.zeros(n, np.int64)
    walking = np.arange(n)
    for _ in range(k):
        x, low, high = vectors[walking], below[walking], above[walking]
        down, up = x - lists[low, dims], lists[high, dims] - x
        goes_up = up <= down
        new = np.zeros((len(walking), k), bool)
        new[np.arange(len(walking))[:, None], order[np.where(goes_up, high, low), dims]] = True
        new &= ~met[walking]
        met[walking] |= new
        row, centroid = np.nonzero(new)  # in order of rows, then of centroids
        far = np.full((len(walking), k), np.iinfo(np.int64).max)
        far[row, centroid] = ((x[row] - centroids[centroid]) ** 2).sum(axis=1)
        at = far.argmin(axis=1)
        found = far[np.arange(len(walking)), at]
        better = (found < best[walking]) | ((found == best[walking]) & (at < cluster[walking]))
        best[walking[better]], cluster[walking[better]] = found[better], at[better]
        frontier = (np.where(goes_up, up, down).astype(np.float64) ** 2).sum(axis=1)
        below[walking], above[walking] = low - ~goes_up, high + goes_up
        # The float sum may be rounded up a little; the margin keeps it a bound.
        walking = walking[frontier * (1 - 1e-12) <= best[walking]]
        if not len(walking):
            break
    return cluster, best


def _assigned(batches, centroids: np.ndarray):
    """Each slice of the batches' rows with its vectors, clusters and distances."""
    for batch in batches:
        for start in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(start, TOGETHER)
            vectors = matrix(part.column("vector"), np.int64)
            yield part, vectors, *nearest(vectors, centroids)


def _sums(centroids: np.ndarray):
    """One row per cluster that has vectors in this task: their number and componentwise sum."""

    def run(batches):
        count, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for _, vectors, cluster, _ in _assigned(batches, centroids):
            count += np.bincount(cluster, minlength=len(centroids))
            np.add.at(total, cluster, vectors)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))], names=["cluster", "n", "total"])

    return run


def _labels(centroids: np.ndarray):
    def run(batches):
        for part, _, cluster, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return run


def centroid_clusters(rows: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, size: int = 64, scale: float = 1024) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` for ``rows (vec_id, embedding)``, and the final centroids.

    Components are turned into whole numbers first (:func:`~prepkit.llm.vectors.whole_vectors`); rows without a
    usable vector of ``size`` components are left out. The vectors whose ids hash lowest with ``seed`` begin
    as centroids. In each round every vector joins the nearest centroid, and each centroid moves to the
    rounded-down mean of its vectors; one without vectors stays. ``distance`` is squared. With fewer
    vectors than ``clusters`` there are fewer centroids; an empty table gives no rows. Repeated rows each
    count; a row without an id is clustered but begins no centroid. Other columns are ignored.

    ``clusters`` and ``size`` are settings, so the centroids sent to the tasks don't grow with the table.
    """
    picked = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    vectors = work_table(whole_vectors(picked, "vector", scale, size), "whole-vectors")
    first = vectors.where("vec_id is not null").orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector")
    centroids = np.array([r.vector for r in first.limit(clusters).collect()], np.int64).reshape(-1, size)
    if not len(centroids):
        return vectors.where("false").select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        sums = vectors.mapInArrow(_sums(centroids), "cluster int, n long, total array<long>")
        means = sums.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(size)]).alias("total"))
        moved = centroids.copy()
        for r in means.collect():
            moved[r.cluster] = np.array(r.total, np.int64) // r.n
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved
    return vectors.mapInArrow(_labels(centroids), "vec_id long, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in eight clusters, with each cluster's and the whole table's sum of squared distances."""
    found, centroids = centroid_clusters(read_table(spark, data_dir, "embeddings"))
    found = work_table(found, "clusters")
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    prints = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    summary = spark.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), p) for c, p in enumerate(prints)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
