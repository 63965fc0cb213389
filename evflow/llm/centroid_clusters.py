"""Clusters of vectors around centroids, in exact integer arithmetic.

Centroids i < j are separated by a plane. With the integer normal 2 (cj - ci)
and the threshold |cj|^2 - |ci|^2, a vector on or below the plane is nearer to
i, or as near. A vector finds its centroid in a tournament: the winner so far
meets the next centroid in one such sign test, and k - 1 tests leave the
nearest one. Of equally near centroids the smaller number stays.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.llm.storage import stored

CLUSTERS = 8
ROUNDS = 10
SIZE = 64
SCALE = 1024
SEED = 3
LARGEST = 1 << 17  # squared distances of scaled vectors below it fit into a long
EXACT = 1 << 22  # products of components below it add up exactly in doubles


def scaled_vectors(vectors: DataFrame, vector: str = "embedding", size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """Rows with a usable vector, and its components as ``scaled``: floor(scale * x)."""
    x = F.col(vector)
    usable = (F.size(x) == size) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < LARGEST))
    return vectors.where(usable).withColumn("scaled", F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int")))


def planes(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normal and threshold of every pair (i, j)."""
    squares = (centroids * centroids).sum(1)
    return 2 * (centroids[None, :, :] - centroids[:, None, :]), squares[None, :] - squares[:, None]


def nearest(points: np.ndarray, normals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Number of the nearest centroid of each row of integers."""
    if len(points) and max(np.abs(points).max(), np.abs(normals).max() // 4) < EXACT:
        points, normals = points.astype(float), normals.astype(float)
    winner = np.zeros(len(points), np.int64)
    for j in range(1, len(thresholds)):
        side = np.einsum("nd,nd->n", points, normals[winner, j])
        winner[side > thresholds[winner, j]] = j
    return winner


def _points(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, size)


def _distances(points: np.ndarray, centroids: np.ndarray, winner: np.ndarray) -> np.ndarray:
    return ((points - centroids[winner]) ** 2).sum(1)


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of vectors, componentwise sum and summed distance of each cluster.

    Tasks send one row for each cluster and component, whatever their size.
    """
    k, size = centroids.shape
    normals, thresholds = planes(centroids)

    def run(batches):
        total = np.zeros((k, size + 2), np.int64)
        for batch in batches:
            points = _points(batch.column(0), size)
            winner = nearest(points, normals, thresholds)
            distances = _distances(points, centroids, winner)
            for c in range(k):
                mine = winner == c
                total[c] += [*points[mine].sum(0), mine.sum(), distances[mine].sum()]
        cluster, part = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, part, total)], names=["cluster", "part", "total"])

    table = np.zeros((k, size + 2), object)
    for cluster, part, total in (vectors.select("scaled").mapInArrow(run, "cluster long, part long, total long")
                                 .groupBy("cluster", "part").agg(F.sum("total")).collect()):
        table[cluster, part] = total
    return table[:, size].astype(np.int64), table[:, :size], table[:, size + 1]


def cluster_vectors(vectors: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> DataFrame:
    """Assign rows with ``scaled`` vectors to clusters, starting from the centroids ``first``.

    Each round moves a centroid to the rounded-down mean of its vectors; one
    without vectors stays. Adds cluster, distance (squared), cluster_inertia
    and inertia (distances summed over the cluster and over all rows) and
    centroid_sha256. Input columns with these names are replaced.
    """
    centroids = first
    for _ in range(rounds):
        counts, sums, _ = cluster_sums(vectors, centroids)
        moved = [s // n if n else c for c, s, n in zip(centroids, sums, counts.tolist())]
        centroids = np.array([list(map(int, c)) for c in moved], np.int64)
    _, _, inertia = cluster_sums(vectors, centroids)
    normals, thresholds = planes(centroids)
    digests = pa.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])
    of_cluster, of_all = np.array(inertia, np.int64), int(sum(inertia))
    new = ["cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    kept = [c for c in vectors.columns if c.lower() not in new]
    at = kept.index("scaled")

    def run(batches):
        for batch in batches:
            points = _points(batch.column(at), centroids.shape[1])
            winner = nearest(points, normals, thresholds)
            made = [winner.astype(np.int32), _distances(points, centroids, winner), of_cluster[winner], np.full(len(points), of_all)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, made), digests.take(pa.array(winner))], names=kept + new)

    schema = vectors.select(kept).schema
    for name, kind in zip(new, ["integer", "long", "long", "long", "string"]):
        schema = schema.add(name, kind)
    return vectors.select(kept).mapInArrow(run, schema)


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE, seed: int = SEED) -> DataFrame:
    """vec_id, cluster, distance and the sums and digest of ``cluster_vectors``
    for a table of (vec_id, embedding).

    The first centroids are the vectors whose ids have the smallest SHA-256
    behind the seed; fewer vectors than ``clusters`` give fewer clusters.
    Vectors of another size, and those with a null, non-finite or very large
    component (``LARGEST``), take no part. Repeated rows count each time. Rows
    without an id come last as first centroids. Other columns are ignored, and
    an empty table gives an empty result.
    """
    points = stored(scaled_vectors(vectors.select("vec_id", "embedding"), size=size).select("vec_id", "scaled"), "cluster-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(draw.asc_nulls_last(), "scaled").limit(clusters).collect()
    centroids = np.array([r.scaled for r in first], np.int64).reshape(-1, size)
    if not len(centroids):
        centroids, rounds = np.zeros((1, size), np.int64), 0
    return cluster_vectors(points, centroids, rounds).drop("scaled")


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every vector of the table ``embeddings``."""
    return clustered(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
