"""JSON array files of session records. All records are made up for the test."""

import json

from tests.test_ingest_faults import MADE_UP
from visitflow.plans import archive_jobs, facts
from visitflow.schemas import SESSION_FIELDS
from visitflow.sources.posts import array_elements


def test_elements_are_cut_out_as_they_stand():
    assert array_elements(' [ {"a": 1.0,"a":2} ,"]",\n[1, 2], null ]\n') == ['{"a": 1.0,"a":2}', '"]"', "[1, 2]", "null"]
    assert array_elements("[]") == array_elements(" [ ] ") == []
    damaged = ["", " ", "[", "]", "[1", "[1,]", "[,1]", "[1 2]", "[1]]", "[1] x", '{"a": [1]}', '"[1]"', "[{]}", "[" * 100000]
    assert [array_elements(t) for t in damaged] == [None] * len(damaged)


def test_archives_apply_in_order(spark, tmp_path):
    """The last element wins over all files; everything else is reported with its place."""

    def record(**changes):
        return json.dumps(MADE_UP | changes)

    nested = json.dumps(record(session_id="text"))  # a text that holds a record is not one
    files = {
        "a-2024-01-02.json": f'[{record(session_city="second")}, {record(session_id="b")}, {nested}]',
        "a-2024-01-01.json": f'[{record(session_city="first")}, {record(session_id="c", session_revenue="abc")}]',
        "a-2024-01-03.json": f'[{record(session_city="third")}',
        "a-2024-01-04.json": "[]",
    }
    (tmp_path / "files").mkdir()
    for name, text in files.items():
        (tmp_path / "files" / name).write_text(text)
    table, rejects = str(tmp_path / "t"), str(tmp_path / "rejects")
    facts.create_sessions_table(spark, table, facts.empty_like(spark, SESSION_FIELDS))
    archive_jobs.replay_session_archives(spark, str(tmp_path / "files"), table, rejects, str(tmp_path))
    assert {(r.session_id, r.session_city) for r in facts.read_sessions(spark, table).collect()} == {("x", "second"), ("b", "x")}
    got = {(r.file[-7:-5], r.position, r.record is None, r.reason) for r in spark.read.parquet(rejects).collect()}
    assert got == {
        ("01", 1, False, "session_revenue: wrong type"),
        ("02", 2, False, "body is not a JSON object"),
        ("03", None, True, "file is not a JSON array"),
    }
