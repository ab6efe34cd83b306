"""Approximate nearest neighbours with cross-polytope hashing.

A table of the index rotates unit vectors twice by cheap random rotations
(sign flips and Hadamard transforms) and takes the nearest signed axis of each
as the bucket. A query also looks into the next-likeliest buckets. Found
candidates are ranked by their exact distance.

Vectors and queries are dealt into blocks of bounded size, and each pair of
blocks is searched by itself, so no task holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.sources.tables import read_table

# Rows in a block of vectors and in a block of queries, on average.
VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 1_024
# Neighbouring axes of either rotation that a query considers.
_AXES = 32


def hadamard(x: np.ndarray) -> np.ndarray:
    """Orthonormal Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(n, width // (2 * half), 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(n, width) / np.sqrt(width)


class CrossPolytopeHash:
    """The buckets of unit vectors in one table."""

    def __init__(self, dimension: int, table: int, seed: int) -> None:
        self.width = 1 << max(0, dimension - 1).bit_length()
        rng = np.random.default_rng([seed, dimension, table])
        self.flips = rng.choice([-1.0, 1.0], (2, 3, self.width))

    def _rotated(self, unit: np.ndarray) -> list[np.ndarray]:
        padded = np.zeros((len(unit), self.width))
        padded[:, : unit.shape[1]] = unit
        out = []
        for flips in self.flips:
            x = padded
            for flip in flips:
                x = hadamard(x * flip)
            out.append(x)
        return out

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """The bucket of each vector: the nearest signed axis after either rotation."""
        first, second = (np.abs(x).argmax(axis=1) + self.width * (x[np.arange(len(x)), np.abs(x).argmax(axis=1)] < 0) for x in self._rotated(unit))
        return first * 2 * self.width + second

    def probes(self, unit: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` likeliest buckets of the neighbours of each vector."""
        axes, lack = [], []
        for x in self._rotated(unit):
            signed = np.hstack([x, -x])
            order = np.argsort(-signed, axis=1)[:, :_AXES]
            height = np.take_along_axis(signed, order, axis=1)
            axes.append(order)
            lack.append((height[:, :1] - height) ** 2)
        total = (lack[0][:, :, None] + lack[1][:, None, :]).reshape(len(unit), -1)
        both = (axes[0][:, :, None] * 2 * self.width + axes[1][:, None, :]).reshape(len(unit), -1)
        return np.take_along_axis(both, np.argsort(total, axis=1)[:, :count], axis=1)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def search_block(ids, vectors, query_ids, queries, *, k: int, tables: int, probes: int, seed: int):
    """The nearest ``k`` candidates of each query among the block's vectors.

    A query whose buckets hold fewer than ``k`` vectors sees the whole block.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    seen_by = np.zeros((len(queries), len(ids)), dtype=bool)
    for table in range(tables):
        hashing = CrossPolytopeHash(vectors.shape[1], table, seed)
        used, bucket = np.unique(hashing.buckets(unit), return_inverse=True)
        wanted = hashing.probes(query_unit, probes)
        place = np.searchsorted(used, wanted)
        place[used[np.minimum(place, len(used) - 1)] != wanted] = len(used)
        asked = np.zeros((len(queries), len(used) + 1), dtype=bool)
        np.put_along_axis(asked, place, True, axis=1)
        seen_by |= asked[:, bucket]
    found = []
    for query_id, query, seen in zip(query_ids, queries, seen_by):
        seen &= ids != query_id
        if np.count_nonzero(seen) < k:
            seen = ids != query_id
        near = np.flatnonzero(seen)
        distance = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], distance))[:k]
        found.append((np.full(len(best), query_id), ids[near[best]], distance[best]))
    return [np.concatenate(x) for x in zip(*found)]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    tables: int = 32,
    probes: int = 256,
    seed: int = 7,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` with the ``k`` nearest vectors found of each query.

    ``score`` is the Euclidean distance between the original vectors in double
    precision; equal ones rank by id. A row is never its own query's
    neighbour. Vectors and ids that are null, and vectors that are empty, zero
    or hold a null or non-finite component, take no part, nor do vectors of
    another length than the query's. A repeated row counts once. Other columns
    are ignored.
    """

    def usable(df: DataFrame) -> DataFrame:
        cells = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return cells.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0)).distinct().withColumn("n", F.size("v"))

    def blocks(df: DataFrame, size: int) -> int:
        return max(1, -(-df.count() // size))

    vectors, queries = usable(vectors), usable(queries)
    n_vectors, n_queries = blocks(vectors, VECTORS_PER_BLOCK), blocks(queries, QUERIES_PER_BLOCK)
    own = F.xxhash64("id", "v")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = vectors.select("id", "v", "n", F.pmod(own, F.lit(n_vectors)).cast("int").alias("x"), every(n_queries).alias("y"))
    right = queries.select("id", "v", "n", F.pmod(own, F.lit(n_queries)).cast("int").alias("y"), every(n_vectors).alias("x"))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not block.num_rows or not asked.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        found = search_block(
            block["id"].to_numpy(), _matrix(block["v"]), asked["id"].to_numpy(), _matrix(asked["v"]),
            k=k, tables=tables, probes=probes, seed=seed,
        )
        return pa.table([pa.array(x) for x in found], names)

    found = left.groupBy("n", "x", "y").cogroup(right.groupBy("n", "x", "y")).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, searched among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
