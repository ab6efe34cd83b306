"""Undone loads and erased users."""

import datetime as dt

from tests.compare import assert_same, duck, rows_of_spark
from visitflow import store
from visitflow.plans import corrections as C
from visitflow.plans import facts
from visitflow.schemas import PAGEVIEW_COLUMNS, PAGEVIEW_FIELDS, SESSION_COLUMNS, SESSION_FIELDS, struct_of
from visitflow.sources.tables import read_table


def test_undo(spark, sf001, tmp_path):
    con = duck(sf001)
    path, work, loads = str(tmp_path / "sessions"), str(tmp_path), read_table(spark, sf001, "session_loads")
    facts.create_sessions_table(spark, path, read_table(spark, sf001, "session_store"))
    before = C.load_traced_sessions(spark, path, loads, work)
    assert con.sql("SELECT COUNT(*) FROM session_loads WHERE file_name LIKE '%2023-12-%'").fetchall()[0][0] > 0
    assert C.undo_session_files(spark, path, loads, *C.FAULTY, before, work)
    table = store.read_day_table(spark, path)
    assert_same(table.select(*SESSION_COLUMNS), con, C.UNDO_SESSION_LOAD_SQL)
    assert table.where("event_day != to_date(session_start_time) or _load_id is null").count() == 0
    number = store.live_version(spark, path).number
    assert not C.undo_session_files(spark, path, loads, *C.FAULTY, before, work)
    assert store.live_version(spark, path).number == number


def test_erase(spark, tmp_path):
    """Small tables made up for the test: one user is old in both, one in the sessions only."""
    time = lambda text: dt.datetime.fromisoformat(text)

    def session(i, user, at):
        return tuple({"session_id": i, "user_id": user, "session_start_time": time(at)}.get(c) for c in SESSION_COLUMNS)

    def pageview(i, user, at):
        values = {"pageview_id": i, "session_id": "s1", "user_id": user, "session_start_time": time(at), "pageview_timestamp": time(at)}
        return tuple(values.get(c) for c in PAGEVIEW_COLUMNS)

    sessions, pageviews = str(tmp_path / "s"), str(tmp_path / "p")
    rows = [session("s1", "old", "2022-01-01"), session("s2", "back", "2022-01-01"), session("s3", "new", "2024-01-01"), session("s4", "edge", "2023-06-30")]
    facts.create_sessions_table(spark, sessions, spark.createDataFrame(rows, struct_of(SESSION_FIELDS)))
    rows = [pageview("p1", "old", "2022-01-02"), pageview("p1", "old", "2022-01-02"), pageview("p2", "back", "2024-01-01"), pageview("p3", "gone", "2022-01-01")]
    facts.create_pageviews_table(spark, pageviews, spark.createDataFrame(rows, struct_of(PAGEVIEW_FIELDS)))

    erased = C.erase_users(spark, sessions, pageviews, C.CUTOFF, str(tmp_path))
    assert rows_of_spark(erased) == [("gone", "2022-01-01T00:00:00", 0, 1), ("old", "2022-01-02T00:00:00", 1, 2)]
    assert {r.user_id for r in facts.read_sessions(spark, sessions).collect()} == {"back", "new", "edge"}
    assert [r.pageview_id for r in facts.read_pageviews(spark, pageviews).collect()] == ["p2"]
    assert set(store.live_version(spark, pageviews).days) == {"event_day=2024-01-01"}
    assert {r[0] for r in spark.table("visitflow.users_dim").select("user_id").collect()} == {"back", "new", "edge"}
    assert C.erase_users(spark, sessions, pageviews, C.CUTOFF, str(tmp_path)).count() == 0


def test_erase_from_current_tables(spark, sf0001):
    assert_same(C.erase_inactive_users(spark, sf0001), duck(sf0001), C.ERASE_INACTIVE_USERS_SQL)
