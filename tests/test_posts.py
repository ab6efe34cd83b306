import pytest

from tests.compare import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_lenient_coercion(spark):
    from visitflow.operators import posts as P

    # Made-up session bodies: lenient numbers and booleans, a string where text
    # is required, a cut-off body and an unknown field.
    base = {c: "x" for c in [f.name for f in P.SESSION_CONTRACT if f.kind == "string"]}
    import json

    def body(**kw):
        d = dict(base, session_sequence_number=3, session_start_time=1700000000, session_is_mobile=True,
                 session_is_first_visit=False)
        d.update(kw)
        return json.dumps(d)

    rows = [
        (1, body(session_sequence_number="12", session_is_mobile="YES", session_duration=12.0, extra=1), True),
        (2, body(session_sequence_number=12.5), False),
        (3, body(session_city=5), False),
        (4, body()[:40], False),
        (5, body(session_revenue="14.5", session_order_cnt=None), True),
        (6, body(session_is_first_visit="maybe"), False),
        (7, body(session_city=""), True),
    ]
    import datetime as dt

    df = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), b) for i, b, _ in rows], "post_id long, received_at timestamp_ntz, body string")
    got = {r["post_id"]: r for r in P.validate_sessions(df).collect()}
    for i, _, ok in rows:
        assert got[i]["valid"] == ok, (i, got[i]["reason"])
    assert got[1]["session_sequence_number"] == 12 and got[1]["session_is_mobile"] is True
    assert got[1]["session_duration"] == 12
    assert got[5]["session_revenue"] == 14.5 and got[5]["session_order_cnt"] is None
    assert got[7]["session_city"] == ""
