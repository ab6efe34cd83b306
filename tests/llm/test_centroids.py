"""Clusters against a search of all centroids in plain Python."""

import hashlib
import math
import os
import random

import pytest

from visitflow.llm import centroids as C
from visitflow.sources.tables import read_table


def brute(rows, clusters, rounds, dimensions):
    """Every distance computed, in Python integers."""
    kept = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    starts = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in starts[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centres)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in found)
    own = {n: sum(d for _, d, m in found if m == n) for _, _, n in found}
    name = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, n, d, own[n], total, name[n]) for i, d, n in found)


def test_small_grid_with_ties_and_odd_rows(spark):
    """Points on a coarse grid tie all the time; further columns and repeated rows do no harm."""
    rng = random.Random(3)
    rows = [(i, [rng.randint(-4, 4) / 128 for _ in range(3)]) for i in range(400)]
    rows += rows[:20] + [(900, None), (901, []), (902, [1.0, 2.0]), (903, [None, 1.0, 1.0]), (904, [math.nan] * 3), (905, [math.inf, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(5)
    for k, rounds in [(9, 4), (1, 2), (60, 3)]:
        got = C.cluster_vectors(table, clusters=k, rounds=rounds, dimensions=3)
        assert sorted(map(tuple, got.collect())) == brute(rows, k, rounds, 3)


def test_no_vectors(spark):
    got = C.cluster_vectors(spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>"))
    assert got.count() == 0 and len(got.columns) == 6


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_embeddings(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, data, "embeddings").collect()]
    assert sorted(map(tuple, C.cluster_embeddings(spark, data).collect())) == brute(rows, 40, 5, 64)
