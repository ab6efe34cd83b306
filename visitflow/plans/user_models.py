"""User model jobs over the stored sessions table.

Each job reads the stored sessions (``session_store``) from a data folder
and returns one DataFrame. ``session_id`` is the key of that table, so the
models count sessions without a distinct stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import users as U
from visitflow.schemas import USERS_DIM_COLUMNS
from visitflow.sources.tables import read_table
from visitflow import store

# Default as-of date of the revenue windows for the stored test data.
AS_OF = dt.date(2024, 6, 30)
# As-of dates of the daily snapshot backfill: every day of June 2024.
SNAPSHOT_DATES = [dt.date(2024, 6, d) for d in range(1, 31)]


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_store")


def conversion_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.conversion_flags(_sessions(spark, data_dir))


def user_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_session_features(_sessions(spark, data_dir), unique_sessions=True)


def user_revenue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_revenue_windows(_sessions(spark, data_dir), AS_OF)


def approx_median_session_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.approx_median_session_hour(_sessions(spark, data_dir))


def user_revenue_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_revenue_daily_snapshots(_sessions(spark, data_dir), SNAPSHOT_DATES)


def user_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_value_counts(_sessions(spark, data_dir), unique_sessions=True)


def _most_used(attribute: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return U.most_used(_sessions(spark, data_dir), attribute, unique_sessions=True)

    job.__name__ = f"most_used_{attribute}"
    job.__doc__ = f"Per user, the {attribute} preference as the model writes it."
    return job


most_used_browser = _most_used("browser")
most_used_os = _most_used("os")
most_used_device_category = _most_used("device_category")
most_used_marketing_channel = _most_used("marketing_channel")
most_used_city = _most_used("city")
most_used_country = _most_used("country")


def user_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_preferences(_sessions(spark, data_dir), unique_sessions=True)


def preference_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.preference_modes(_sessions(spark, data_dir), unique_sessions=True)


# Name under which the latest build of the dimension is stored.
USERS_DIM = "users_dim"


def publish_users_dim(spark: SparkSession, dim: DataFrame, name: str = USERS_DIM, buckets: int = 5) -> DataFrame:
    """Full refresh of the stored dimension, a Parquet table bucketed by user_id.

    Each build has its own folder; once it is complete, the table ``name`` is
    pointed to it in one step. The size of the dimension decides how many tasks
    write it; a large bucket has several files.
    """
    table = f"{store.ensure_database(spark)}.{name}"
    build = store.table_name(spark, f"{name}_build")
    folder = store.scratch_dir(spark, name)
    dim.hint("rebalance").write.format("parquet").option("path", folder).bucketBy(buckets, "user_id").saveAsTable(build)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in dim.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (user_id) INTO {buckets} BUCKETS LOCATION '{folder}'")
    spark.sql(f"DROP TABLE {build}")  # the name only; the files stay
    return spark.table(table).select(*dim.columns)


def build_users_dim_from(
    spark: SparkSession, sessions: DataFrame, *, semantics: str = "as_written", name: str = USERS_DIM
) -> DataFrame:
    dim = U.users_dim(sessions, AS_OF, semantics=semantics, unique_sessions=True)
    return publish_users_dim(spark, dim, name)


def build_users_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28-column users dimension over the stored sessions, stored bucketed."""
    return build_users_dim_from(spark, _sessions(spark, data_dir))


def users_dim_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users dimension with true most-used preferences."""
    return build_users_dim_from(spark, _sessions(spark, data_dir), semantics="mode", name="users_dim_mode")


# DuckDB reference SQL: revenue and orders since midnight 1, 7 and 30 days
# before 2024-06-30, and over all time, per user.
USER_REVENUE_WINDOWS_SQL = """
SELECT user_id,
  SUM(session_revenue) AS user_total_revenue,
  SUM(CASE WHEN session_start_time >= TIMESTAMP '2024-06-29 00:00:00' THEN session_revenue ELSE 0 END) AS user_24h_revenue,
  SUM(CASE WHEN session_start_time >= TIMESTAMP '2024-06-23 00:00:00' THEN session_revenue ELSE 0 END) AS user_7d_revenue,
  SUM(CASE WHEN session_start_time >= TIMESTAMP '2024-05-31 00:00:00' THEN session_revenue ELSE 0 END) AS user_30d_revenue,
  CAST(SUM(session_order_cnt) AS BIGINT) AS user_total_orders,
  CAST(SUM(CASE WHEN session_start_time >= TIMESTAMP '2024-06-29 00:00:00' THEN session_order_cnt ELSE 0 END) AS BIGINT) AS user_24h_orders,
  CAST(SUM(CASE WHEN session_start_time >= TIMESTAMP '2024-06-23 00:00:00' THEN session_order_cnt ELSE 0 END) AS BIGINT) AS user_7d_orders,
  CAST(SUM(CASE WHEN session_start_time >= TIMESTAMP '2024-05-31 00:00:00' THEN session_order_cnt ELSE 0 END) AS BIGINT) AS user_30d_orders
FROM session_store GROUP BY user_id
"""

# DuckDB reference SQL: per-user features with the lower median start hour.
USER_SESSION_FEATURES_SQL = """
SELECT user_id,
  COUNT(DISTINCT session_id) AS user_total_sessions,
  MIN(CASE WHEN session_revenue > 0 THEN session_sequence_number END) AS user_first_conversion_session_number,
  CAST(quantile_disc(hour(session_start_time), 0.5) AS BIGINT) AS user_median_session_hour,
  AVG(session_duration) AS user_avg_session_duration,
  COUNT(*) FILTER (WHERE session_is_mobile) AS user_mobile_sessions,
  COUNT(*) FILTER (WHERE NOT session_is_mobile) AS user_non_mobile_sessions,
  MIN(CASE WHEN session_is_first_visit THEN session_marketing_channel END) AS user_first_marketing_channel
FROM session_store GROUP BY user_id
"""

# DuckDB reference SQL: the conversion flag of every stored session.
CONVERSION_FLAGS_SQL = """
SELECT session_id, user_id, session_sequence_number, session_start_time, session_revenue,
  CAST(CASE WHEN session_revenue > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_conversion
FROM session_store
"""

_ATTRS = list(U.PREFERENCE_ATTRIBUTES.items())

# DuckDB reference SQL: distinct sessions per user, attribute and value.
USER_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT user_id, '{a}' AS attribute, {c} AS value, COUNT(DISTINCT session_id) AS sessions "
    f"FROM session_store GROUP BY user_id, {c}"
    for a, c in _ATTRS
)


def most_used_sql(attribute: str) -> str:
    """DuckDB reference SQL for one preference: the greatest value, and the
    largest session count of any one value."""
    c = U.PREFERENCE_ATTRIBUTES[attribute]
    return f"""
WITH counts AS (
  SELECT user_id, {c} AS v, COUNT(DISTINCT session_id) AS n
  FROM session_store GROUP BY user_id, {c}
)
SELECT user_id, MAX(v) AS most_used_{attribute}, MAX(n) AS most_used_{attribute}_count
FROM counts
WHERE v IS NOT NULL
GROUP BY user_id
"""


def _preferences_sql() -> str:
    parts = [f"p_{a} AS ({most_used_sql(a)})" for a, _ in _ATTRS]
    cols = ", ".join(f"p_{a}.most_used_{a}, p_{a}.most_used_{a}_count" for a, _ in _ATTRS)
    joins = " ".join(f"LEFT JOIN p_{a} ON p_{a}.user_id = p_browser.user_id" for a, _ in _ATTRS[1:])
    return f"WITH {', '.join(parts)} SELECT p_browser.user_id, {cols} FROM p_browser {joins}"


# DuckDB reference SQL: the six preferences joined from the browser preference.
USER_PREFERENCES_SQL = _preferences_sql()

# DuckDB reference SQL: per user and attribute, the value with most sessions.
PREFERENCE_MODES_SQL = f"""
WITH counts AS ({USER_VALUE_COUNTS_SQL})
SELECT user_id, attribute, arg_max(value, (sessions, value)) AS value, MAX(sessions) AS sessions
FROM counts WHERE value IS NOT NULL GROUP BY user_id, attribute
"""


def users_dim_sql(semantics: str = "as_written", source: str | None = None) -> str:
    """DuckDB reference SQL for the 28-column dimension, over ``session_store``
    or over the given sessions relation."""
    sql = _users_dim_sql(semantics)
    if source is not None:
        sql = sql.replace("FROM session_store", f"FROM {source} AS session_src")
    return sql


def _users_dim_sql(semantics: str) -> str:
    if semantics == "as_written":
        prefs = f"prefs AS ({USER_PREFERENCES_SQL})"
    else:
        pieces = ", ".join(
            f"MAX(CASE WHEN attribute = '{a}' THEN value END) AS most_used_{a}, "
            f"MAX(CASE WHEN attribute = '{a}' THEN sessions END) AS most_used_{a}_count"
            for a, _ in _ATTRS
        )
        prefs = f"modes AS ({PREFERENCE_MODES_SQL}), prefs AS (SELECT user_id, {pieces} FROM modes GROUP BY user_id)"
    pref_cols = ", ".join(f"p.most_used_{a} AS user_most_used_{a}, p.most_used_{a}_count AS user_most_used_{a}_count" for a, _ in _ATTRS)
    return f"""
WITH f AS ({USER_SESSION_FEATURES_SQL}), r AS ({USER_REVENUE_WINDOWS_SQL}), {prefs}
SELECT f.user_id, f.user_total_sessions, {pref_cols},
  f.user_first_conversion_session_number, f.user_median_session_hour, f.user_avg_session_duration,
  f.user_mobile_sessions, f.user_non_mobile_sessions, f.user_first_marketing_channel,
  r.user_total_revenue, r.user_24h_revenue, r.user_7d_revenue, r.user_30d_revenue,
  r.user_total_orders, r.user_24h_orders, r.user_7d_orders, r.user_30d_orders
FROM f LEFT JOIN r ON f.user_id = r.user_id LEFT JOIN prefs p ON p.user_id = f.user_id
"""


def revenue_snapshots_sql(dates: list[dt.date] = SNAPSHOT_DATES) -> str:
    """DuckDB reference SQL for the daily snapshot backfill."""
    values = ", ".join(f"(DATE '{d.isoformat()}')" for d in dates)
    return f"""
SELECT d.as_of, s.user_id,
  SUM(session_revenue) AS user_total_revenue,
  SUM(CASE WHEN session_start_time >= CAST(d.as_of - INTERVAL 1 DAY AS TIMESTAMP) THEN session_revenue ELSE 0 END) AS user_24h_revenue,
  SUM(CASE WHEN session_start_time >= CAST(d.as_of - INTERVAL 7 DAY AS TIMESTAMP) THEN session_revenue ELSE 0 END) AS user_7d_revenue,
  SUM(CASE WHEN session_start_time >= CAST(d.as_of - INTERVAL 30 DAY AS TIMESTAMP) THEN session_revenue ELSE 0 END) AS user_30d_revenue,
  CAST(SUM(session_order_cnt) AS BIGINT) AS user_total_orders,
  CAST(SUM(CASE WHEN session_start_time >= CAST(d.as_of - INTERVAL 1 DAY AS TIMESTAMP) THEN session_order_cnt ELSE 0 END) AS BIGINT) AS user_24h_orders,
  CAST(SUM(CASE WHEN session_start_time >= CAST(d.as_of - INTERVAL 7 DAY AS TIMESTAMP) THEN session_order_cnt ELSE 0 END) AS BIGINT) AS user_7d_orders,
  CAST(SUM(CASE WHEN session_start_time >= CAST(d.as_of - INTERVAL 30 DAY AS TIMESTAMP) THEN session_order_cnt ELSE 0 END) AS BIGINT) AS user_30d_orders
FROM session_store s, (VALUES {values}) AS d(as_of)
GROUP BY d.as_of, s.user_id
"""
