"""Corrections of the stored tables: undoing file loads and erasing users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow import store
from visitflow.functions.times import file_date, wall_literal
from visitflow.operators import loads as L
from visitflow.plans import facts
from visitflow.plans.ingest_jobs import current_sessions_table, ingest_pageviews_into
from visitflow.plans.load_jobs import LOAD_PAGEVIEW_FILES_SQL, LOAD_SESSION_FILES_SQL, load_pageviews_into_table
from visitflow.plans.post_jobs import INGEST_PAGEVIEW_POSTS_SQL, current_sessions_sql
from visitflow.plans.user_models import build_users_dim_from
from visitflow.schemas import SESSION_COLUMNS
from visitflow.sources.tables import read_table

# Column of the sessions table that names the file a row came from; NULL for all other rows.
FILE = "file_name"
# First and last file date that the undo job takes back.
FAULTY = (dt.date(2023, 12, 1), dt.date(2023, 12, 31))
# Users last seen before this time are erased.
CUTOFF = dt.datetime(2023, 6, 30)


def load_traced_sessions(spark: SparkSession, path: str, loads: DataFrame, work: str) -> int:
    """Apply session files so that each written row names its file.

    Returns the number of the version before the load, which an undo starts from.
    """
    before = store.live_version(spark, path).number
    facts.upsert_sessions(spark, path, L.session_files_batch(loads, [*SESSION_COLUMNS, FILE]), work, further=(FILE,))
    return before


def undo_session_files(spark: SparkSession, path: str, loads: DataFrame, first: dt.date, last: dt.date, before: int, work: str) -> set[str]:
    """Take back the session files dated from ``first`` to ``last``, as if they had never been loaded.

    ``loads`` are the rows of all files and ``before`` is the version that they
    were applied to. A session whose row came from one of the undone files gets
    the row of its last other file, else its row in that version, with its
    lineage; if it has neither, it is removed. All other rows stay, and one
    new version shows the whole undo. Doing it again changes nothing.
    """
    undone = file_date(F.col(FILE)).between(first, last)
    staged = f"{work}/undone-{store.new_load_id()}"
    store.read_day_table(spark, path).where(undone).select("session_id").write.parquet(staged)
    gone = spark.read.schema("session_id string").parquet(staged)
    others = loads.where(~undone).join(gone, "session_id", "left_semi")
    others = facts.as_stored(L.session_files_batch(others, [*SESSION_COLUMNS, FILE]), [*SESSION_COLUMNS, FILE], facts.SESSION_KEY, store.new_load_id())
    earlier = store.read_day_table(spark, path, before).drop(store.DAY).join(gone, "session_id", "left_semi")
    rows = others.unionByName(earlier.join(others, "session_id", "left_anti"), allowMissingColumns=True)
    return store.replace_rows(spark, path, gone, facts.SESSION_KEY, rows=rows, day=facts.session_day())


def undo_session_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sessions after loading all session files and undoing those of a faulty month."""
    work = store.scratch_dir(spark, "undo-load")
    path, loads = f"{work}/sessions", read_table(spark, data_dir, "session_loads")
    facts.create_sessions_table(spark, path, read_table(spark, data_dir, "session_store"))
    before = load_traced_sessions(spark, path, loads, work)
    undo_session_files(spark, path, loads, *FAULTY, before, work)
    return facts.read_sessions(spark, path)


def erase_users(spark: SparkSession, sessions: str, pageviews: str, cutoff: dt.datetime, work: str) -> DataFrame:
    """Erase users last seen before ``cutoff`` from both stored tables and rebuild the users dimension.

    A user is last seen at the latest session start in either table; users
    without any stay. Returns the erased users with the rows removed.

    The newest versions hold none of their rows. Files of earlier versions do
    until a clean-up job removes what ``store.superseded_folders`` lists.
    """
    rows = [
        store.read_day_table(spark, path).groupBy("user_id").agg(
            F.max("session_start_time").alias("last_seen"),
            *[(F.count("*") if own == path else F.lit(0).cast("long")).alias(name) for own, name in ((sessions, "sessions"), (pageviews, "pageviews"))],
        )
        for path in (sessions, pageviews)
    ]
    seen = rows[0].unionByName(rows[1]).groupBy("user_id")
    seen = seen.agg(F.max("last_seen").alias("last_seen"), F.sum("sessions").alias("sessions"), F.sum("pageviews").alias("pageviews"))
    # Written first, as the rows that it is computed from are about to go.
    report = f"{work}/erased-{store.new_load_id()}"
    seen.where(F.col("last_seen") < wall_literal(cutoff)).write.parquet(report)
    erased = spark.read.schema(seen.schema).parquet(report)
    store.replace_rows(spark, sessions, erased.select("user_id"), facts.SESSION_KEY)
    store.replace_rows(spark, pageviews, erased.select("user_id"), facts.PAGEVIEW_KEY)
    build_users_dim_from(spark, facts.read_sessions(spark, sessions))
    return erased


def erase_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users not seen for a year, erased from the up-to-date tables and the users dimension."""
    work = store.scratch_dir(spark, "erase-users")
    sessions, pageviews = current_sessions_table(spark, data_dir, work), load_pageviews_into_table(spark, data_dir, work)
    ingest_pageviews_into(spark, data_dir, pageviews, work, "append")
    return erase_users(spark, sessions, pageviews, CUTOFF, work)


# DuckDB reference SQL: the stored sessions after all files but the undone ones.
UNDO_SESSION_LOAD_SQL = """
WITH net AS (
  SELECT * EXCLUDE (file_name, line_no) REPLACE (make_timestamp(session_start_time * 1000000) AS session_start_time), NULL AS session_month
  FROM session_loads WHERE file_name NOT LIKE '%2023-12-%'
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY regexp_extract(file_name, '\\d{4}-\\d{2}-\\d{2}') DESC, file_name DESC, line_no) = 1)
SELECT * EXCLUDE (_load_id, _row_id) FROM session_store WHERE session_id NOT IN (SELECT session_id FROM net)
UNION ALL BY NAME SELECT * FROM net
"""

# DuckDB reference SQL: users last seen before the cutoff, with their rows in both tables.
ERASE_INACTIVE_USERS_SQL = f"""
WITH s AS ({current_sessions_sql(LOAD_SESSION_FILES_SQL)}), p AS ({LOAD_PAGEVIEW_FILES_SQL} UNION ALL {INGEST_PAGEVIEW_POSTS_SQL}),
seen AS (SELECT user_id, session_start_time, 1 AS s, 0 AS p FROM s UNION ALL SELECT user_id, session_start_time, 0, 1 FROM p)
SELECT user_id, MAX(session_start_time) AS last_seen, CAST(SUM(s) AS BIGINT) AS sessions, CAST(SUM(p) AS BIGINT) AS pageviews
FROM seen GROUP BY user_id HAVING MAX(session_start_time) < TIMESTAMP '2023-06-30 00:00:00'
"""
