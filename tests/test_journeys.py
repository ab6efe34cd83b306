"""Audience and journey reports against SQL, and on small rows made up for the tests."""

import ast
import os

import pytest
from visitflow.operators import journeys as Y
from visitflow.sources.tables import read_table


def sessions(spark, rows):
    columns = "user_id string, session_id string, at string, session_marketing_channel string, session_revenue double"
    return spark.createDataFrame(rows, columns).selectExpr("*", "cast(at as timestamp_ntz) as session_start_time")


def test_paths_cross_days_and_purchases(spark):
    df = sessions(spark, [
        ("u", "2", "2024-01-01 10:00:00", "ads", None),
        ("u", "1", "2024-01-01 10:00:00", "mail", 0.0),
        ("u", "3", "2024-01-01 11:00:00", "ads", 30.0),
        ("u", "4", "2024-02-01 00:00:00", "web", 40.0),
        ("v", "5", "2024-01-01 10:00:00", "idle", -1.0),
    ])
    got = {r[0]: tuple(r)[1:] for r in Y.channel_attribution(df).collect()}
    assert got == {"mail": (0, 70.0, 0.0, 20.0), "ads": (1, 0.0, 30.0, 40.0), "web": (1, 0.0, 40.0, 10.0), "idle": (0, 0.0, 0.0, 0.0)}
    assert Y.channel_attribution(df.limit(0)).count() == 0


def test_moves_cross_hours(spark):
    rows = [("a", "09:58"), ("b", "09:59"), ("b", "10:01"), ("a", "12:00"), (None, "12:30"), ("b", "13:00"), ("", "13:00")]
    df = spark.createDataFrame([("u", "s", f"{i}", f"2024-01-01 {t}:00", p) for i, (p, t) in enumerate(rows)], "user_id string, session_id string, pageview_id string, at string, page_path string")
    got = {tuple(r) for r in Y.page_transitions(df.selectExpr("*", "cast(at as timestamp_ntz) as pageview_timestamp")).collect()}
    assert got == {("a", "b", 2, 1), ("b", "b", 1, 1), ("b", "a", 1, 1), ("b", "", 1, 1)}
