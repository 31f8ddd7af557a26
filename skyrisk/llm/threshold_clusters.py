"""Centroid clustering that finds each vector's nearest centroid by the threshold algorithm.

Every dimension has its centroid values in sorted order. From a vector's own value the
search walks outward in all of them at once, one centroid a step, and works out the exact
distance of each centroid it meets for the first time. A centroid not met yet lies at least
as far away as the frontiers together, so the search stops once the sum of the squared
frontier distances is greater than the best distance found.

All arithmetic is on whole numbers, so results do not depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrisk.llm.common import stored

#: Vectors that a task compares at once, which bounds its memory.
BLOCK = 1024


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each vector's nearest centroid; ties go to the smaller index."""
    n, dims = vectors.shape
    k = len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, order, axis=0)
    # ``above`` is the next sorted place at or over a vector's value, ``below`` the one under it.
    above = np.column_stack([np.searchsorted(values[:, d], vectors[:, d]) for d in range(dims)])
    below = above - 1
    far = np.iinfo(np.int64).max
    best, cluster = np.full(n, far), np.zeros(n, np.int64)
    met = np.zeros((n, k), bool)
    active, every = np.arange(n), np.arange(dims)
    for _ in range(k):
        x, up, down = vectors[active], above[active], below[active]
        over = np.where(up < k, np.abs(values[np.minimum(up, k - 1), every] - x), far)
        under = np.where(down >= 0, np.abs(x - values[np.maximum(down, 0), every]), far)
        upward = over <= under
        found = order[np.where(upward, np.minimum(up, k - 1), np.maximum(down, 0)), every]
        frontier = np.minimum(over, under)
        above[active], below[active] = up + upward, down - ~upward

        new = np.zeros((len(active), k), bool)
        np.put_along_axis(new, found, True, axis=1)
        new &= ~met[active]
        met[active] |= new
        for c in np.flatnonzero(new.any(axis=0)):
            rows = active[new[:, c]]
            distance = np.square(vectors[rows] - centroids[c]).sum(axis=1)
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (c < cluster[rows]))
            best[rows[nearer]], cluster[rows[nearer]] = distance[nearer], c
        active = active[np.square(frontier).sum(axis=1) <= best[active]]
        if not len(active):
            break
    return cluster, best


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            yield part, vectors, *nearest(vectors, centroids)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and squared ``distance`` of each row of ``id`` and ``vector``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(run, f"id {id_type}, cluster int, distance bigint")


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean; one without vectors stays.

    Each task adds up its own vectors, so a cluster that holds most rows is no burden: the
    driver gets one number per centroid and dimension.
    """
    k, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dims + 1), np.int64)
        for _, rows, cluster, _ in _assigned(batches, centroids):
            np.add.at(sums, cluster, np.column_stack([rows, np.ones(len(rows), np.int64)]))
        place = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel())], ["place", "value"])

    added = vectors.select("vector").mapInArrow(run, "place bigint, value bigint").groupBy("place").agg(F.sum("value").alias("value"))
    sums = np.zeros(k * (dims + 1), np.int64)
    for r in added.collect():
        sums[r["place"]] = r["value"]
    sums = sums.reshape(k, dims + 1)
    filled = sums[:, -1:] > 0
    return np.where(filled, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)


def whole_vectors(df: DataFrame, id_column: str, vector: str, dims: int, scale: int) -> DataFrame:
    """``id`` and ``vector`` of whole numbers floor(scale * x), of vectors with ``dims`` finite components.

    Results are exact while the scaled components stay below 2 ** 28.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = df.filter((F.size(vector) == dims) & finite)
    return kept.select(F.col(id_column).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def cluster(df: DataFrame, id_column: str, vector: str, dims: int, scale: int = 64, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Cluster vectors around ``k`` centroids in ``rounds`` rounds.

    Vectors with a NULL, infinite or missing component, or of another length, are left out;
    all other columns are ignored. The first centroids are the vectors whose seeded id hashes
    are smallest; fewer vectors make fewer centroids, and none give an empty result. Returns
    ``id``, ``cluster``, ``distance`` (squared), the sums of distances over the cluster
    (``cluster_inertia``) and over all (``inertia``), and the cluster's ``centroid``.
    """
    vectors = stored(whole_vectors(df, id_column, vector, dims, scale), "vectors")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(by_hash.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(len(first), dims)
    for _ in range(rounds if first else 0):
        centroids = moved_centroids(vectors, centroids)
    if first:
        assigned = stored(assign(vectors, centroids), "clusters")
    else:
        assigned = vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"))
    # One row per cluster, k at most.
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, i, sum(inertia.values()), centroids[c].tolist()) for c, i in inertia.items()]
    about = df.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(about), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
