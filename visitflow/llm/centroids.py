"""k-means clusters of vectors in exact integer arithmetic, with few distances computed.

Components become integers and centroids are rounded down after every round,
so the result does not depend on how the rows are spread over tasks. Each
vector keeps its nearest centroid, the second nearest and bounds of both
distances. After the centroids have moved, most vectors are settled by their
bounds. For each of the others the search starts from the closer of its two
remembered centroids, the hub, and goes through the other centroids by their
distance from the hub. A centroid can only be among the two nearest if it lies
within the ball of radius (distance to the hub + distance to the second nearest
so far) around the hub; the ball shrinks as better ones are found and the
search stops at its edge. Bounds are doubles with a margin for rounding; what
they leave open is compared in integers, and ties go to the smaller number.

Spark holds the vectors and their bounds as a written table from round to
round. Only the centroids and their sums pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.staging import staged
from visitflow.sources.tables import read_table

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
# Scaled components beyond this have squared distances that no long holds.
LARGEST = 1 << 27
# Relative margin of the bounds for rounding in doubles.
MARGIN = 1e-9

STATE = "vec_id long, vector array<int>, cluster int, second int, upper double, lower double, distance long"


def scaled(vector: Column) -> Column:
    """Each component times ``SCALE``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has the right length and only components that can be scaled."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) == dimensions) & fits, F.lit(False))


def squared_distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    difference = vectors - centroid
    return np.einsum("ij,ij->i", difference, difference)


class Neighbours:
    """Distances between centroids, and each centroid's neighbours from near to far."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.between = np.sqrt(np.array([squared_distances(centroids, c) for c in centroids]).astype(float))
        self.order = np.argsort(self.between, axis=1, kind="stable")


def _keep_two(state: dict[str, np.ndarray], rows: np.ndarray, candidate: int, distance: np.ndarray) -> None:
    """Let a centroid take first or second place where it is nearer, or as near and smaller."""
    first, second, d1, d2 = (state[n][rows] for n in ("first", "second", "d1", "d2"))
    new = (candidate != first) & (candidate != second)
    wins = new & ((distance < d1) | ((distance == d1) & (candidate < first)))
    follows = new & ~wins & ((distance < d2) | ((distance == d2) & (candidate < second)))
    state["second"][rows] = np.where(wins, first, np.where(follows, candidate, second))
    state["d2"][rows] = np.where(wins, d1, np.where(follows, distance, d2))
    state["first"][rows] = np.where(wins, candidate, first)
    state["d1"][rows] = np.where(wins, distance, d1)


def search(vectors: np.ndarray, first: np.ndarray, second: np.ndarray, near: Neighbours) -> dict[str, np.ndarray]:
    """The two nearest centroids of each vector and their squared distances, from two guesses."""
    d1 = np.empty(len(vectors), np.int64)
    d2 = np.empty(len(vectors), np.int64)
    for c in range(len(near.centroids)):
        d1[first == c] = squared_distances(vectors[first == c], near.centroids[c])
        d2[second == c] = squared_distances(vectors[second == c], near.centroids[c])
    swap = (d2 < d1) | ((d2 == d1) & (second < first))
    state = {
        "first": np.where(swap, second, first), "second": np.where(swap, first, second),
        "d1": np.where(swap, d2, d1), "d2": np.where(swap, d1, d2),
    }
    hubs = state["first"].copy()
    from_hub = np.sqrt(state["d1"].astype(float))
    for hub in np.unique(hubs):
        rows = np.flatnonzero(hubs == hub)
        for c in near.order[hub]:
            ball = (from_hub[rows] + np.sqrt(state["d2"][rows].astype(float))) * (1 + MARGIN)
            rows = rows[near.between[hub, c] <= ball]
            if not len(rows):
                break
            if c != hub:
                _keep_two(state, rows, int(c), squared_distances(vectors[rows], near.centroids[c]))
    return state


def _assign(centroids: list[list[int]], moves: list[float] | None):
    """Task function: give every vector its nearest centroid.

    ``moves`` are the distances by which the centroids have moved since the
    bounds were taken; None for the first assignment.
    """

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = Neighbours(np.array(centroids, np.int64))
        k = len(centroids)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(n, -1)
            if moves is None:
                first, second = np.zeros(n, np.int64), np.full(n, min(1, k - 1))
                upper, lower, open_rows = np.zeros(n), np.zeros(n), np.arange(n)
            else:
                first, second, upper, lower = (batch.column(c).to_numpy().copy() for c in ("cluster", "second", "upper", "lower"))
                moved = np.array(moves)
                furthest = np.array([np.delete(moved, c).max(initial=0.0) for c in range(k)])
                upper, lower = upper + moved[first], lower - furthest[first]
                open_rows = np.flatnonzero(upper * (1 + MARGIN) >= lower * (1 - MARGIN))
            distance = np.empty(n, np.int64)
            if k > 1 and len(open_rows):
                found = search(vectors[open_rows], first[open_rows], second[open_rows], near)
                first[open_rows], second[open_rows] = found["first"], found["second"]
                lower[open_rows] = np.sqrt(found["d2"].astype(float))
            for c in range(k):
                distance[first == c] = squared_distances(vectors[first == c], near.centroids[c])
            upper[open_rows] = np.sqrt(distance[open_rows].astype(float))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(first, pa.int32()), pa.array(second, pa.int32()),
                 pa.array(upper), pa.array(lower), pa.array(distance)],
                names=["vec_id", "vector", "cluster", "second", "upper", "lower", "distance"],
            )

    return assign


def _next_centroids(state: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Componentwise mean of each cluster, rounded down; a centroid without vectors stays."""
    sums = [F.sum(F.col("vector")[i].cast("decimal(20,0)")).alias(f"s{i}") for i in range(len(centroids[0]))]
    moved = list(centroids)
    for row in state.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        moved[row.cluster] = [int(s) // row.n for s in row[2:]]
    return moved


def cluster_vectors(
    vectors: DataFrame, *, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, salt: str = "2"
) -> DataFrame:
    """Cluster the rows ``(vec_id, embedding)`` of ``vectors``.

    Returns per vector ``vec_id, cluster, distance`` (squared), with the sums of
    distances over its cluster and over all vectors and a hash of its centroid.
    Vectors that are missing, of another length or with a component that is
    missing, not finite or beyond what a squared distance in 64 bits allows take
    no part. Repeated rows count each time. The first centroids are the vectors
    whose ids have the smallest hashes, ties by components; with fewer vectors
    there are fewer clusters, and none for an empty table.
    """
    kept = vectors.where(usable(F.col("embedding"), dimensions)).select(
        F.col("vec_id").cast("long"), scaled(F.col("embedding")).alias("vector")
    )
    name = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256)
    centroids = [list(r.vector) for r in kept.orderBy(name.asc_nulls_last(), "vector").limit(clusters).collect()]
    names = F.lit(None).cast("string")
    if not centroids:
        return kept.select("vec_id", F.lit(0).alias("cluster"), *[F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")], names.alias("centroid_sha256"))
    state = staged(kept.mapInArrow(_assign(centroids, None), STATE), "clusters")
    for _ in range(rounds):
        following = _next_centroids(state, centroids)
        moves = [float(np.sqrt(sum((a - b) ** 2 for a, b in zip(old, new)))) for old, new in zip(centroids, following)]
        centroids = following
        state = staged(state.mapInArrow(_assign(centroids, moves), STATE), "clusters")

    inertia = {r.cluster: r.total for r in state.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    per_cluster = state.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), hashes[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """40 clusters of all embeddings, after 5 rounds."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
