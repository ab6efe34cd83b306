"""Properties: results do not depend on the session time zone or on the partition count."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from visitflow.functions.times import epoch_to_wall, parse_clock_text
from visitflow.plans import load_jobs as LJ
from visitflow.plans import user_models as M


def _with_conf(spark, key, value, fn):
    old = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        return fn()
    finally:
        spark.conf.set(key, old)


def test_times_ignore_session_zone(spark):
    def run():
        return spark.range(1).select(
            epoch_to_wall(F.lit(1600000000)).alias("a"),
            parse_clock_text(F.lit("2024-03-10 2:30:00")).alias("b"),
            parse_clock_text(F.lit("2024-02-30 1:00:00")).alias("c"),
        ).collect()[0]

    for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
        r = _with_conf(spark, "spark.sql.session.timeZone", zone, run)
        assert r["a"] == dt.datetime(2020, 9, 13, 12, 26, 40)
        assert r["b"] == dt.datetime(2024, 3, 10, 2, 30)
        assert r["c"] is None


def test_dimension_independent_of_partitions(spark, sf0001):
    base = rows_of_spark(M.build_users_dim(spark, sf0001))
    other = _with_conf(spark, "spark.sql.shuffle.partitions", "3", lambda: rows_of_spark(M.build_users_dim(spark, sf0001)))
    assert base == other


def test_reload_leaves_business_columns_unchanged(spark, sf0001):
    from visitflow import store
    from visitflow.operators import loads as L
    from visitflow.plans import facts
    from visitflow.sources.tables import read_table

    work = store.scratch_dir(spark, "reload")
    path = LJ.load_sessions_into_table(spark, sf0001, work)
    first = rows_of_spark(facts.read_sessions(spark, path))
    facts.upsert_sessions(spark, path, L.session_files_batch(read_table(spark, sf0001, "session_loads")), work)
    assert rows_of_spark(facts.read_sessions(spark, path)) == first
