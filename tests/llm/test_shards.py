"""Balance, gapless slots and movement of the shard assignment."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from visitflow.llm import shards
from visitflow.llm.shards import assign_shards, even_topology, shard_documents, shard_of
from visitflow.sources.tables import read_table


def test_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}
    got = shard_documents(spark, sf001).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        body = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(body) + 8, zlib.crc32(body), "key")
        assert r.grown_shard in (r.shard, 24)
    for shard in range(24):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and slots


def test_runs_keep_slots_gapless(spark, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_RUN", 50)
    rows = [(i % 400, "x") for i in range(1000)] + [(None, None)] * 30
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("slot", F.lit("old"))
    got = assign_shards(df, even_topology(5)).collect()
    assert len(got) == 1030 and {r.grown_shard for r in got} == {None}
    for shard, n in Counter(r.shard for r in got).items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    assert assign_shards(df.limit(0), even_topology(5)).count() == 0


def test_weights_and_movement(spark):
    """Odds follow weights, and a changed rack trades rows only with the rest."""
    old = {"a": {"r": {"s0": (0, 1.0), "s1": (1, 3.0)}, "q": {"s2": (2, 2.0)}}, "b": {"r": {"s3": (3, 2.0), "s4": (4, 0.0)}}}
    new = {"a": old["a"], "b": {"r": {"s3": (3, 2.0), "s4": (4, 4.0)}}}
    rows = spark.range(40000).select(shard_of(F.col("id"), old).alias("old"), shard_of(F.col("id"), new).alias("new"))
    moves = {(r.old, r.new): r["count"] for r in rows.groupBy("old", "new").count().collect()}
    shares = Counter()
    for (a, _), n in moves.items():
        shares[a] += n
    for shard, share in enumerate((1, 3, 2, 2, 0)):
        assert abs(shares[shard] - 40000 * share / 8) < 600
    assert all(a == b or b in (3, 4) for a, b in moves)


def test_no_weight(spark):
    with pytest.raises(ValueError):
        shard_of(F.lit(1), {"a": {"s": (0, 0.0)}})
    with pytest.raises(ValueError):
        even_topology(0)
