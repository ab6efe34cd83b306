"""Batch loads of the session and pageview files, and the reports around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitflow import store
from visitflow.operators import loads as L
from visitflow.plans import facts
from visitflow.schemas import SESSION_COLUMNS
from visitflow.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def dedupe_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.first_line_per_file(_t(spark, data_dir, "session_loads"), "session_id")


def dedupe_pageview_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.first_line_per_file(_t(spark, data_dir, "pageview_loads"), "pageview_id")


def pageview_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.pageview_times(_t(spark, data_dir, "pageview_loads"))


def load_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.load_file_summary(_t(spark, data_dir, "session_loads"), _t(spark, data_dir, "session_store"))


def late_session_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.late_session_rows(_t(spark, data_dir, "session_loads"))


def session_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.session_id_collisions(_t(spark, data_dir, "session_store"), _t(spark, data_dir, "session_loads"))


def repeated_pageview_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.repeated_pageview_ids(_t(spark, data_dir, "pageview_loads"))


def load_sessions_into_table(spark: SparkSession, data_dir: str, work: str) -> str:
    """Create the sessions table from the store, apply every session file, return its folder."""
    path = f"{work}/sessions"
    facts.create_sessions_table(spark, path, _t(spark, data_dir, "session_store"))
    batch = L.session_files_batch(_t(spark, data_dir, "session_loads"))
    facts.upsert_sessions(spark, path, batch, work)
    return path


def load_pageviews_into_table(spark: SparkSession, data_dir: str, work: str) -> str:
    """Create the pageviews table from the net rows of every pageview file, return its folder."""
    path = f"{work}/pageviews"
    batch = L.pageview_files_batch(_t(spark, data_dir, "pageview_loads"))
    facts.create_pageviews_table(spark, path, batch)
    return path


def load_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sessions after a batch load of all session files."""
    work = store.scratch_dir(spark, "load-sessions")
    return facts.read_sessions(spark, load_sessions_into_table(spark, data_dir, work))


def load_pageview_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored pageviews after a batch load of all pageview files."""
    work = store.scratch_dir(spark, "load-pageviews")
    return facts.read_pageviews(spark, load_pageviews_into_table(spark, data_dir, work))


def _loaded_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.apply_session_files(_t(spark, data_dir, "session_store"), _t(spark, data_dir, "session_loads"))


def _loaded_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.pageview_files_batch(_t(spark, data_dir, "pageview_loads"))


def session_day_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.session_day_moves(_t(spark, data_dir, "session_store"), _loaded_sessions(spark, data_dir))


def session_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.session_day_counts(_loaded_sessions(spark, data_dir))


def pageview_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.pageview_day_counts(_loaded_pageviews(spark, data_dir))


def session_pageview_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.session_pageview_reconciliation(_loaded_sessions(spark, data_dir), _loaded_pageviews(spark, data_dir))


def orphan_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.orphan_pageviews(_loaded_sessions(spark, data_dir), _loaded_pageviews(spark, data_dir))


_SESSION_CONVERTED = ", ".join(
    "make_timestamp(session_start_time * 1000000) AS session_start_time" if c == "session_start_time"
    else "CAST(NULL AS VARCHAR) AS session_month" if c == "session_month"
    else c
    for c in SESSION_COLUMNS
)
_FILE_DATE = r"CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE)"

# DuckDB reference SQL: the net row per session_id of all session files.
SESSION_FILES_NET_SQL = f"""
SELECT {_SESSION_CONVERTED} FROM session_loads
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY {_FILE_DATE} DESC, file_name DESC, line_no ASC) = 1
"""

# DuckDB reference SQL: stored sessions after applying all session files.
LOAD_SESSION_FILES_SQL = f"""
WITH net AS ({SESSION_FILES_NET_SQL})
SELECT {', '.join(SESSION_COLUMNS)} FROM session_store WHERE session_id NOT IN (SELECT session_id FROM net)
UNION ALL SELECT * FROM net
"""

_PAGEVIEW_CONVERTED = """pageview_id, user_id, session_id,
  make_timestamp(session_start_time * 1000000) AS session_start_time,
  strptime(pageview_timestamp, '%Y-%m-%d %-H:%-M:%-S') AS pageview_timestamp,
  hostname, pagePath AS page_path, pageTitle AS page_title,
  pagePathLevel1 AS page_path_level1, pagePathLevel2 AS page_path_level2,
  pagePathLevel3 AS page_path_level3, pagePathLevel4 AS page_path_level4,
  total_product_impressions, CAST(NULL AS VARCHAR) AS pageview_month"""

# DuckDB reference SQL: stored pageviews after loading all pageview files.
LOAD_PAGEVIEW_FILES_SQL = f"""
SELECT {_PAGEVIEW_CONVERTED} FROM pageview_loads
QUALIFY row_number() OVER (PARTITION BY pageview_id ORDER BY {_FILE_DATE} DESC, file_name DESC, line_no ASC) = 1
"""

# DuckDB reference SQL: first line of each session in each session file.
DEDUPE_SESSION_FILES_SQL = """
SELECT * FROM session_loads QUALIFY row_number() OVER (PARTITION BY file_name, session_id ORDER BY line_no) = 1
"""

# DuckDB reference SQL: first line of each pageview in each pageview file.
DEDUPE_PAGEVIEW_FILES_SQL = """
SELECT * FROM pageview_loads QUALIFY row_number() OVER (PARTITION BY file_name, pageview_id ORDER BY line_no) = 1
"""

# DuckDB reference SQL: converted times of the pageview files.
PAGEVIEW_TIMES_SQL = """
SELECT file_name, line_no, pageview_id, make_timestamp(session_start_time * 1000000) AS session_start_time,
  try_strptime(pageview_timestamp, '%Y-%m-%d %-H:%-M:%-S') AS pageview_timestamp,
  CAST(try_strptime(pageview_timestamp, '%Y-%m-%d %-H:%-M:%-S') AS DATE) AS pageview_day
FROM pageview_loads
"""

# DuckDB reference SQL: per-file summary before loading.
LOAD_FILE_SUMMARY_SQL = f"""
SELECT file_name, {_FILE_DATE} AS file_date, COUNT(*) AS rows, COUNT(DISTINCT session_id) AS distinct_sessions,
  COUNT(*) - COUNT(DISTINCT session_id) AS repeated_lines,
  COUNT(DISTINCT CASE WHEN session_id IN (SELECT session_id FROM session_store) THEN session_id END) AS stored_sessions
FROM session_loads GROUP BY file_name
"""

# DuckDB reference SQL: session file rows more than 31 days late.
LATE_SESSION_ROWS_SQL = f"""
SELECT file_name, line_no, session_id, session_date, {_FILE_DATE} AS file_date,
  CAST(date_diff('day', CAST(session_date AS DATE), {_FILE_DATE}) AS BIGINT) AS days_late
FROM session_loads WHERE date_diff('day', CAST(session_date AS DATE), {_FILE_DATE}) > 31
"""

# DuckDB reference SQL: session ids used by several users.
SESSION_ID_COLLISIONS_SQL = """
WITH p AS (SELECT DISTINCT session_id, user_id FROM (
  SELECT session_id, user_id FROM session_store UNION ALL SELECT session_id, user_id FROM session_loads) WHERE user_id IS NOT NULL)
SELECT session_id, COUNT(*) AS user_count, list_sort(list(user_id)) AS user_ids FROM p GROUP BY session_id HAVING COUNT(*) >= 2
"""

# DuckDB reference SQL: pageview ids on several lines and whether copies differ.
REPEATED_PAGEVIEW_IDS_SQL = """
SELECT pageview_id, COUNT(*) AS copies, COUNT(DISTINCT file_name) AS files,
  COUNT(DISTINCT (user_id, session_id, session_start_time, pageview_timestamp, hostname, pagePath, pageTitle,
    pagePathLevel1, pagePathLevel2, pagePathLevel3, pagePathLevel4, total_product_impressions)) > 1 AS conflicting
FROM pageview_loads GROUP BY pageview_id HAVING COUNT(*) >= 2
"""

# DuckDB reference SQL: sessions whose day moves in the load.
SESSION_DAY_MOVES_SQL = f"""
WITH after AS ({LOAD_SESSION_FILES_SQL})
SELECT s.session_id, CAST(s.session_start_time AS DATE) AS old_day, CAST(a.session_start_time AS DATE) AS new_day
FROM session_store s JOIN after a USING (session_id)
WHERE CAST(s.session_start_time AS DATE) <> CAST(a.session_start_time AS DATE)
"""

# DuckDB reference SQL: sessions, users and revenue per day after the load.
SESSION_DAY_COUNTS_SQL = f"""
WITH after AS ({LOAD_SESSION_FILES_SQL})
SELECT CAST(session_start_time AS DATE) AS day, COUNT(*) AS sessions, COUNT(DISTINCT user_id) AS users,
  COALESCE(SUM(session_revenue), 0.0) AS revenue
FROM after GROUP BY 1
"""

# DuckDB reference SQL: pageviews, sessions and hosts per day after the load.
PAGEVIEW_DAY_COUNTS_SQL = f"""
WITH pv AS ({LOAD_PAGEVIEW_FILES_SQL})
SELECT CAST(pageview_timestamp AS DATE) AS day, COUNT(*) AS pageviews,
  COUNT(DISTINCT (user_id, session_id)) AS sessions, COUNT(DISTINCT hostname) AS hosts
FROM pv GROUP BY 1
"""

# DuckDB reference SQL: reported against loaded pageviews per session.
SESSION_PAGEVIEW_RECONCILIATION_SQL = f"""
WITH s AS ({LOAD_SESSION_FILES_SQL}), pv AS ({LOAD_PAGEVIEW_FILES_SQL}),
c AS (SELECT session_id, user_id, COUNT(*) AS loaded FROM pv GROUP BY ALL)
SELECT s.session_id, s.user_id, s.session_pageview_cnt AS reported, c.loaded,
  s.session_pageview_cnt = c.loaded AS matches
FROM s JOIN c ON s.session_id = c.session_id AND s.user_id = c.user_id
"""

# DuckDB reference SQL: loaded pageviews without a session row.
ORPHAN_PAGEVIEWS_SQL = f"""
WITH s AS ({LOAD_SESSION_FILES_SQL}), pv AS ({LOAD_PAGEVIEW_FILES_SQL})
SELECT user_id, session_id, COUNT(*) AS pageviews, MIN(pageview_timestamp) AS first_seen, MAX(pageview_timestamp) AS last_seen
FROM pv WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.session_id = pv.session_id AND s.user_id = pv.user_id)
GROUP BY user_id, session_id
"""
