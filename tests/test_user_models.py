import pytest

from tests.compare import assert_same, duck
from visitflow.plans import user_models as M
from visitflow.operators import users as U


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_conversion_flags(spark, sf001, con):
    assert_same(M.conversion_flags(spark, sf001), con, M.CONVERSION_FLAGS_SQL)


def test_user_session_features(spark, sf001, con):
    assert_same(M.user_session_features(spark, sf001), con, M.USER_SESSION_FEATURES_SQL)


def test_user_revenue_windows(spark, sf001, con):
    assert_same(M.user_revenue_windows(spark, sf001), con, M.USER_REVENUE_WINDOWS_SQL)


def test_daily_snapshots(spark, sf001, con):
    assert_same(M.user_revenue_daily_snapshots(spark, sf001), con, M.revenue_snapshots_sql())


def test_value_counts(spark, sf001, con):
    assert_same(M.user_value_counts(spark, sf001), con, M.USER_VALUE_COUNTS_SQL)


@pytest.mark.parametrize("attr", list(U.PREFERENCE_ATTRIBUTES))
def test_most_used(spark, sf001, con, attr):
    assert_same(getattr(M, f"most_used_{attr}")(spark, sf001), con, M.most_used_sql(attr))


def test_user_preferences(spark, sf001, con):
    assert_same(M.user_preferences(spark, sf001), con, M.USER_PREFERENCES_SQL)


def test_preference_modes(spark, sf001, con):
    assert_same(M.preference_modes(spark, sf001), con, M.PREFERENCE_MODES_SQL)


def test_build_users_dim(spark, sf001, con):
    assert_same(M.build_users_dim(spark, sf001), con, M.users_dim_sql())


def test_users_dim_mode(spark, sf001, con):
    assert_same(M.users_dim_mode(spark, sf001), con, M.users_dim_sql("mode"))


def test_approx_median_bounds(spark, sf001):
    df = M.approx_median_session_hour(spark, sf001)
    exact = {r["user_id"]: r for r in M.user_session_features(spark, sf001).collect()}
    rows = df.collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert 0 <= r["median_hour"] <= 23
        assert r["sessions"] == exact[r["user_id"]]["user_total_sessions"]


def test_lower_median_small_case(spark):
    import datetime as dt

    # Made-up sessions of one user at hours 1, 2, 10 and 20.
    rows = [(f"s{h}", "u", dt.datetime(2024, 1, 1, h)) for h in (1, 2, 10, 20)]
    df = spark.createDataFrame(rows, "session_id string, user_id string, session_start_time timestamp_ntz")
    for c, t in [("session_revenue", "double"), ("session_sequence_number", "long"), ("session_duration", "long"),
                 ("session_is_mobile", "boolean"), ("session_is_first_visit", "boolean"),
                 ("session_marketing_channel", "string")]:
        from pyspark.sql import functions as F
        df = df.withColumn(c, F.lit(None).cast(t))
    out = U.user_session_features(df).collect()[0]
    assert out["user_median_session_hour"] == 2
