import pytest

from tests.compare import assert_same, duck
from visitflow.plans import load_jobs as J


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "job,sql",
    [
        ("dedupe_session_files", "DEDUPE_SESSION_FILES_SQL"),
        ("dedupe_pageview_files", "DEDUPE_PAGEVIEW_FILES_SQL"),
        ("pageview_times", "PAGEVIEW_TIMES_SQL"),
        ("load_file_summary", "LOAD_FILE_SUMMARY_SQL"),
        ("late_session_rows", "LATE_SESSION_ROWS_SQL"),
        ("session_id_collisions", "SESSION_ID_COLLISIONS_SQL"),
        ("repeated_pageview_ids", "REPEATED_PAGEVIEW_IDS_SQL"),
        ("load_session_files", "LOAD_SESSION_FILES_SQL"),
        ("load_pageview_files", "LOAD_PAGEVIEW_FILES_SQL"),
        ("session_day_moves", "SESSION_DAY_MOVES_SQL"),
        ("session_day_counts", "SESSION_DAY_COUNTS_SQL"),
        ("pageview_day_counts", "PAGEVIEW_DAY_COUNTS_SQL"),
        ("session_pageview_reconciliation", "SESSION_PAGEVIEW_RECONCILIATION_SQL"),
        ("orphan_pageviews", "ORPHAN_PAGEVIEWS_SQL"),
    ],
)
def test_load_jobs(spark, sf001, con, job, sql):
    assert_same(getattr(J, job)(spark, sf001), con, getattr(J, sql))


def test_session_load_moves_days(spark, sf001):
    from pyspark.sql import functions as F
    from visitflow import store

    work = store.scratch_dir(spark, "test-load")
    path = J.load_sessions_into_table(spark, sf001, work)
    table = store.read_day_table(spark, path)
    # Each session sits only in the day partition of its start time.
    bad = table.where(F.col("event_day") != F.to_date("session_start_time")).count()
    assert bad == 0
    assert table.groupBy("session_id").count().where("count > 1").count() == 0
    assert table.where(F.col("_load_id").isNull() | F.col("_row_id").isNull()).count() == 0
    # Days that the load emptied are in no version, and no row sits outside the live days.
    live = {d.split("=")[1] for d in store.live_version(spark, path).days}
    assert live == {str(r[0]) for r in table.select("event_day").distinct().collect()}
    moved = J.session_day_moves(spark, sf001).select("old_day").distinct().collect()
    assert moved
