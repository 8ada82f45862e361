"""Clusters of vectors around centroids, with distances kept up to date instead of worked out anew.

Every vector keeps its inner product with every centroid. When a centroid moves,
only the components that changed add to these products, which are exact whole
numbers, so nothing drifts over the rounds. A round maps each vector on its own and
adds up the vectors of each cluster before any shuffle; the driver sees one sum per
cluster. A lost executor costs a replay of the rounds for its own vectors only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.llm.common import read, staged
from spendflow.llm.vectors import matrix, products, whole_vectors

STATE = "id long, vector array<int>, products array<long>, cluster int, distance long"


def starting_points(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors of the ``k`` ids whose SHA-256, taken after ``seed:``, is smallest, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.where("id is not null").orderBy(order, "vector").limit(k).collect()
    return np.array([row["vector"] for row in first], dtype=np.int64)


def moved(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """The vectors with products, nearest centroid and squared distance after centroids moved.

    Of centroids at the same distance the one with the smaller number is nearest.
    """
    change = after - before
    squares = (after * after).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, kept = matrix(batch.column("vector")), matrix(batch.column("products"))
            if not len(vectors):
                continue
            for number, steps in enumerate(change):
                places = np.flatnonzero(steps)
                if len(places):
                    kept[:, number] += products(vectors[:, places], steps[None, places])[:, 0]
            distances = (vectors * vectors).sum(axis=1)[:, None] - 2 * kept + squares
            nearest = distances.argmin(axis=1)
            ends = np.arange(len(kept) + 1, dtype=np.int32) * kept.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.ListArray.from_arrays(ends, kept.ravel()),
                 pa.array(nearest, pa.int32()), pa.array(distances[np.arange(len(kept)), nearest])],
                names=["id", "vector", "products", "cluster", "distance"],
            )

    return state.select("id", "vector", "products").mapInArrow(update, STATE)


def means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's sum divided by its size, rounded down; an empty cluster keeps its centroid."""
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"sum_{i}") for i in range(centroids.shape[1])]
    out = centroids.copy()
    for row in state.groupBy("cluster").agg(F.count("*").alias("size"), *sums).collect():
        out[row["cluster"]] = [total // row["size"] for total in row[2:]]
    return out


def clustered(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """``id, cluster, distance`` of every vector after ``rounds`` rounds, and the centroids.

    ``vectors`` is a stored table with a whole-number ``id`` and a ``vector`` of whole
    numbers, all of one length. Rows with equal ids or vectors each count. A row with
    a null id belongs to a cluster but never starts one. With fewer than ``k`` vectors
    there are fewer clusters, and without any the result is empty.
    """
    centroids = starting_points(vectors, k, seed)
    if not len(centroids):
        empty = vectors.sparkSession.createDataFrame([], "id long, cluster int, distance long")
        return empty, centroids
    state = vectors.select("id", "vector", F.array_repeat(F.lit(0).cast("long"), len(centroids)).alias("products"))
    state = moved(state, np.zeros_like(centroids), centroids).persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(rounds):
        after = means(state, centroids)
        if (after == centroids).all():  # no later round would change anything
            break
        before, state = state, moved(state, centroids, after).persist(StorageLevel.MEMORY_AND_DISK)
        state.count()
        before.unpersist()
        centroids = after
    result = staged(state.select("id", "cluster", "distance"), "clusters")
    state.unpersist()
    return result, centroids


def embedding_clusters(spark: SparkSession, data_root: str, length: int = 64, scale: int = 1024) -> DataFrame:
    """Cluster, squared distance and quality figures of every embedding with ``length`` sound components."""
    rows = read(spark, data_root, "embeddings").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    result, centroids = clustered(staged(whole_vectors(rows, "vector", scale, length), "cluster-vectors"))
    spread = {row["cluster"]: row["inertia"] for row in result.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    figures = spark.createDataFrame(
        [(number, spread[number], sum(spread.values()), digests[number]) for number in spread],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return result.withColumnRenamed("id", "vec_id").join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
