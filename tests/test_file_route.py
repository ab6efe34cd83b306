"""The CSV route keeps every value and can be repeated. All visits are made up for the test."""

import json
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from visitflow.plans import facts, file_route as R
from visitflow.schemas import EXPORT_COLUMNS, PAGEVIEW_FIELDS, SESSION_FIELDS
from visitflow.sources.export import EXPORT_SCHEMA, read_export_csv
from visitflow.sources.files import CSV_WRITE_OPTIONS

ODD_TEXTS = ["", None, " a ", "a\r\nb", "a\rb", "\n", '"', '""', 'a"b', "\\", '\\"', "NA", " x ", ",", "null", "\t", "é", "0012", "'"]


def visit(i, text="x", *, session=None, date="20240131", start="1706745600", hits=1, **other):
    """An export row with ``text`` wherever the stored tables keep text."""
    hit = {"hour": "7", "minute": "5", "type": "PAGE", "page": {"pagePath": text, "pageTitle": text, "hostname": text, "pagePathLevel1": text}}
    row = {
        "fullVisitorId": f"0{i}", "visitId": session or str(i), "visitNumber": "1", "visitStartTime": start, "date": date,
        "channelGrouping": text, "socialEngagementType": text, "customDimensions": text,
        "device": json.dumps({"browser": text, "operatingSystem": text, "isMobile": False, "deviceCategory": text}),
        "geoNetwork": json.dumps({"country": text, "city": text, "region": text}),
        "trafficSource": json.dumps({"source": text, "medium": text}), "totals": json.dumps({"pageviews": str(hits)}), "hits": repr([hit] * hits),
    }
    return tuple((row | other)[c] for c in EXPORT_COLUMNS)


@pytest.fixture
def run(spark, tmp_path):
    """Carry export rows through the files into empty tables; returns both tables' folders and the files."""

    def go(rows, name="run", files=1, further=None):
        work = str(tmp_path / name)
        spark.createDataFrame(rows, EXPORT_SCHEMA).repartition(files).write.options(**CSV_WRITE_OPTIONS).csv(f"{work}/raw")
        R.flatten_months(spark, R.split_export(spark, f"{work}/raw", work), work, further)
        facts.create_sessions_table(spark, f"{work}/s", facts.empty_like(spark, SESSION_FIELDS))
        facts.create_pageviews_table(spark, f"{work}/p", facts.empty_like(spark, PAGEVIEW_FIELDS))
        load(work, further)
        return work

    def load(work, further=None):
        R.load_session_months(spark, work, f"{work}/s", work, tuple(further or ()))
        R.load_pageview_months(spark, work, f"{work}/p", work)

    go.load = load
    return go


def test_odd_texts_survive_and_a_second_load_changes_nothing(spark, run):
    rows = [visit(i, t) for i, t in enumerate(ODD_TEXTS)]
    work = run(rows, further=R.FURTHER_COLUMNS)
    assert sorted(map(repr, read_export_csv(spark, f"{work}/exports", monthly=True).select(*EXPORT_COLUMNS).collect())) == sorted(
        repr(r) for r in spark.createDataFrame(rows, EXPORT_SCHEMA).collect()
    )
    sessions = facts.read_sessions(spark, f"{work}/s", tuple(R.FURTHER_COLUMNS))
    same = ["session_marketing_channel", "session_browser", "session_os", "session_country", "session_region", "session_source", *R.FURTHER_COLUMNS]
    got = {r.session_id: r for r in sessions.collect()}
    assert {i: {got[str(i)][c] for c in same} for i in range(len(rows))} == {i: {t} for i, t in enumerate(ODD_TEXTS)}
    assert got["1"].user_id == "01"
    pages = {r.session_id: (r.page_path, r.page_title, r.hostname, r.page_path_level1) for r in facts.read_pageviews(spark, f"{work}/p").collect()}
    assert pages == {str(i): (t,) * 4 for i, t in enumerate(ODD_TEXTS)}
    before = rows_of_spark(sessions), rows_of_spark(facts.read_pageviews(spark, f"{work}/p"))
    run.load(work, R.FURTHER_COLUMNS)
    after = facts.read_sessions(spark, f"{work}/s", tuple(R.FURTHER_COLUMNS)), facts.read_pageviews(spark, f"{work}/p")
    assert before == tuple(map(rows_of_spark, after))


def test_later_months_and_starts_win(spark, run):
    rows = [
        visit(1, "january", session="s", start="1709999999"), visit(1, "february", session="s", date="20240201", start="1706745600"),
        visit(2, "early", session="t", start="1706745600"), visit(2, "late", session="t", start="1706745601"), visit(3, "user", session="t", start="1706745601"),
        visit(4, "broken", device="{"),
    ]
    work = run([*rows, rows[0]])
    assert {r.session_id: r.session_browser for r in facts.read_sessions(spark, f"{work}/s").collect()} == {"s": "february", "t": "user"}
    assert [(r.fullVisitorId, r.field, str(r.file_date)) for r in spark.read.parquet(f"{work}/rejects").collect()] == [("04", "device", "2024-01-01")]


def test_pageview_keys_do_not_depend_on_files(spark, run):
    """Copies of a row have keys of their own, which stay equal however the export is split."""
    rows = [visit(i % 3, hits=4) for i in range(9)] + [visit(7, None, hits=2), visit(8, hits=0)]
    keys = []
    for files in (1, 4):
        table = facts.read_pageviews(spark, f"{run(rows, f'run{files}', files)}/p")
        keys.append(sorted(r.pageview_id for r in table.collect()))
    assert keys[0] == keys[1] and len(set(keys[0])) == 9 * 4 + 2
    assert all(re.fullmatch("[0-9a-f]{32}", k) for k in keys[0])
