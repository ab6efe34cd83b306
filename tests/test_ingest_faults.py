"""Broken-off merges, far-off times, strict JSON and folder tables; all records are made up for the test."""

import json

from pyspark.sql import functions as F

from visitflow.functions.json_fields import json_map
from visitflow.operators import posts as P
from visitflow.plans import facts
from visitflow.schemas import ARRIVED_AT, ARRIVED_POST, SESSION_COLUMNS
from visitflow.sources.tables import read_table

MADE_UP = {f.name: {"string": "x", "int": 1, "epoch": 1700000000, "bool": True, "number": 2.5}[f.kind] for f in P.SESSION_CONTRACT}


def posts(spark, bodies):
    rows = [(i, b if isinstance(b, str) else json.dumps(MADE_UP | b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "post_id long, body string").withColumn("received_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))


def test_one_object_and_plain_numbers_only(spark):
    good = json.dumps(MADE_UP)
    bodies = [good, f" {good}\n", good + " junk", good + good, f"{good},{good}", good + "]", good + "}", good.replace('"', "'"), f"[{good}]", "7", ""]
    bodies += [{"session_revenue": v} for v in ("12.5", " 1e3 ", "12.5f", "NaN", "Infinity", "0x1p3", "1d", "")]
    valid = [r.valid for r in P.validate_sessions(posts(spark, bodies)).orderBy("post_id").collect()]
    assert valid == [True, True] + [False] * 9 + [True, True] + [False] * 6


def test_export_objects_are_strict(spark):
    texts = ['{"a":"x","b":null}', "{'a':'x'}", '{"a":"x"} junk', '{"a":"x"}{"a":"y"}', "[1]", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(json_map(F.col("t")).alias("m")).collect()
    assert [r.m for r in got] == [{"a": "x", "b": None}, None, None, None, None, None]


def test_far_off_start_times(spark, tmp_path):
    """Milliseconds are stored as the far day they name; what no timestamp holds is rejected."""
    checked = P.validate_sessions(posts(spark, [{"session_id": "a", "session_start_time": 1700000000000}, {"session_id": "b", "session_start_time": 10**13}, {"session_id": "c"}]))
    assert [(r.valid, r.reason) for r in checked.orderBy("post_id").select("valid", "reason").collect()] == [
        (True, None), (False, "session_start_time: wrong type"), (True, None),
    ]
    table = str(tmp_path / "sessions")
    facts.create_sessions_table(spark, table, checked.where("false").select(*SESSION_COLUMNS))
    facts.upsert_sessions(spark, table, checked.where("valid").select(*SESSION_COLUMNS), str(tmp_path), by_arrival=True)
    assert sorted(r.session_id for r in facts.read_sessions(spark, table).select("session_id").collect()) == ["a", "c"]


def test_merge_again_after_breaking_off(spark, tmp_path):
    """The new row is already stored and the old day not yet cleared when the merge runs again."""
    checked = P.validate_sessions(posts(spark, [{"session_start_time": 1700000000}, {"session_start_time": 1700100000, "session_city": "new"}]))
    rows = checked.select(*SESSION_COLUMNS, F.col("received_at").alias(ARRIVED_AT), F.col("post_id").alias(ARRIVED_POST))
    table = str(tmp_path / "sessions")
    facts.create_sessions_table(spark, table, rows)
    assert facts.read_sessions(spark, table).count() == 2
    facts.upsert_sessions(spark, table, rows.where(f"{ARRIVED_POST} = 1"), str(tmp_path), by_arrival=True)
    assert [r.session_city for r in facts.read_sessions(spark, table).collect()] == ["new"]
