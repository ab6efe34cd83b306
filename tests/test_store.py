"""Tables by day: versions, merges, appends, further columns."""

import pytest
from pyspark.sql import functions as F

from visitflow import store

def day():
    return F.to_date("at")

KEY = ["id"]


def rows(spark, data, columns="id string, at string, v long"):
    return spark.createDataFrame(data, columns).withColumn("at", F.col("at").cast("timestamp_ntz"))


def values(table):
    return sorted((tuple(r) for r in table.drop("event_day", "at").collect()), key=repr)


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "t")
    store.create_day_table(spark, path, rows(spark, [("a", "2024-01-01", 1), ("b", "2024-01-01", 1), ("c", "2024-01-02", 1), ("d", None, 1)]), day(), KEY)
    return path


def merge(spark, path, batch, **options):
    return store.upsert_days(spark, path, batch, KEY, day(), stage_root=f"{path}-stage", **options)


def test_merge_reads_and_writes_its_days_only(spark, table):
    before = set(store.read_day_table(spark, table).inputFiles())
    assert merge(spark, table, rows(spark, [("a", "2024-01-03", 2)])) == {"event_day=2024-01-01", "event_day=2024-01-03"}
    after = store.read_day_table(spark, table)
    assert values(after) == [("a", 2), ("b", 1), ("c", 1), ("d", 1)]
    kept = {f for f in before if "2024-01-02" in f or store.NO_DAY in f}
    assert kept and {f for f in after.inputFiles() if f in before} == kept


def test_rows_without_a_day_stay(spark, table):
    """Rows whose time no timestamp can hold have no day and are merged like all others."""
    merge(spark, table, rows(spark, [("e", None, 2)]))
    merge(spark, table, rows(spark, [("f", None, 3), ("a", None, 3)]))
    assert values(store.read_day_table(spark, table)) == [("a", 3), ("b", 1), ("c", 1), ("d", 1), ("e", 2), ("f", 3)]


def test_missing_keys_are_one_value(spark, table):
    for v in (2, 3):
        merge(spark, table, rows(spark, [(None, "2024-01-05", v)]))
    assert (None, 3) in values(store.read_day_table(spark, table)) and len(values(store.read_day_table(spark, table))) == 5


def test_emptied_days_vanish_and_readers_keep_their_version(spark, table):
    earlier = store.read_day_table(spark, table)
    merge(spark, table, rows(spark, [("c", "2024-01-01", 2)]))
    assert "event_day=2024-01-02" not in store.live_version(spark, table).days
    assert values(earlier) == [("a", 1), ("b", 1), ("c", 1), ("d", 1)]
    gone = store.superseded_folders(spark, table)
    assert sorted(f.rsplit("/", 1)[1] for f in gone) == ["event_day=2024-01-01", "event_day=2024-01-02"]


def test_a_write_that_breaks_off_changes_nothing(spark, table):
    bad = rows(spark, [("a", "2024-01-01", 2)]).withColumn("v", F.raise_error(F.lit("made to fail")).cast("long"))
    with pytest.raises(Exception, match="made to fail"):
        merge(spark, table, bad)
    assert values(store.read_day_table(spark, table)) == [("a", 1), ("b", 1), ("c", 1), ("d", 1)]


def test_order_keeps_the_later_row(spark, table):
    merge(spark, table, rows(spark, [("a", "2024-02-01", 0), ("b", "2024-02-01", 5)]), order=["v"])
    assert values(store.read_day_table(spark, table)) == [("a", 1), ("b", 5), ("c", 1), ("d", 1)]


def test_appends_leave_files_alone_and_replays_add_nothing(spark, table):
    before = set(store.read_day_table(spark, table).inputFiles())
    more = rows(spark, [("a", "2024-01-01", 7)])
    added = [store.append_days(spark, table, more, KEY, day(), stream="s", batch_id=b) for b in (0, 0, 1)]
    assert added == [True, False, True]
    assert before < set(store.read_day_table(spark, table).inputFiles())
    assert store.compact_days(spark, table, KEY) == {"event_day=2024-01-01"}
    assert values(store.read_day_table(spark, table)) == [("a", 1), ("a", 7), ("a", 7), ("b", 1), ("c", 1), ("d", 1)]


def test_further_columns(spark, table):
    wide = rows(spark, [("a", "2024-01-01", 2, "x"), ("e", "2024-01-09", 2, "y")], "id string, at string, v long, w string")
    merge(spark, table, wide)
    assert values(store.read_day_table(spark, table)) == [("a", 2, "x"), ("b", 1, None), ("c", 1, None), ("d", 1, None), ("e", 2, "y")]
    merge(spark, table, rows(spark, [("e", "2024-01-09", 3)]))
    assert values(store.read_day_table(spark, table))[-1] == ("e", 3, None)
    with pytest.raises(TypeError, match="column v"):
        merge(spark, table, rows(spark, [("a", "2024-01-01", "2")], "id string, at string, v string"))


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "empty")
    store.create_day_table(spark, path, rows(spark, []), day(), KEY)
    assert store.read_day_table(spark, path).count() == 0
    assert merge(spark, path, rows(spark, [])) == set()
    merge(spark, path, rows(spark, [("a", "2024-01-01", 1)]))
    assert values(store.read_day_table(spark, path)) == [("a", 1)]
