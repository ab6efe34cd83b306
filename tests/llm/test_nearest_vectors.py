"""Found neighbours against a search through all vectors."""

import os

import numpy as np

from visitflow.llm.nearest_vectors import hadamard, nearest_neighbours, search_embeddings
from visitflow.sources.tables import read_table


def exact(ids, vectors, query_id, k=10):
    at = int(np.flatnonzero(ids == query_id)[0])
    distance = np.sqrt(((vectors - vectors[at]) ** 2).sum(axis=1))
    order = [i for i in np.lexsort((ids, distance)) if ids[i] != query_id][:k]
    return [(int(ids[i]), float(distance[i])) for i in order]


def test_transform_keeps_lengths():
    x = np.random.default_rng(1).normal(size=(5, 64))
    assert np.allclose(np.linalg.norm(hadamard(x), axis=1), np.linalg.norm(x, axis=1))
    assert np.allclose(hadamard(hadamard(x)), x)


def test_recall_on_embeddings(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table = read_table(spark, data_dir, "embeddings").toPandas()
    ids, vectors = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(np.float64)
    found = search_embeddings(spark, data_dir).toPandas()
    hits = total = 0
    for query_id in ids[ids % 100 == 0]:
        got = found[found["query_id"] == query_id].sort_values("rank")
        want = exact(ids, vectors, query_id)
        assert list(got["rank"]) == list(range(1, 11))
        assert got["score"].is_monotonic_increasing
        near = dict(want)
        assert all(abs(near[v] - s) < 1e-12 for v, s in zip(got["vec_id"], got["score"]) if v in near)
        hits += len(set(got["vec_id"]) & set(near))
        total += len(want)
    assert hits >= 0.95 * total


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0, 0.0]), (2, [2.0, 0.0, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [2.0, 0.0, 0.0]), (4, [2.0, 0.0, 0.0])]
    rows += [(5, None), (6, [0.0, 0.0, 0.0]), (7, [nan, 1.0, 0.0]), (8, [inf, 1.0, 0.0]), (9, [None, 1.0, 0.0]), (10, [1.0, 0.0]), (None, [1.0, 1.0, 0.0]), (11, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as id", "2 as rank")
    got = [tuple(r) for r in nearest_neighbours(df, df.where("vec_id in (1, 5, 10)")).orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, 2, 1.0), (1, 2, 4, 1.0), (1, 3, 3, 2.0**0.5)]
    assert nearest_neighbours(df.limit(0), df).count() == 0
