"""Round trip: session and pageview file rows written as CSV files read back exactly."""

import os
import uuid

from pyspark.sql import functions as F

from visitflow import store
from visitflow.sources.files import read_pageview_files, read_session_files
from visitflow.sources.tables import read_table


def _write_files(df, folder):
    # One CSV file per original file name, rows in line order.
    for (name,) in df.select("file_name").distinct().collect():
        part = df.where(F.col("file_name") == name).orderBy("line_no").drop("file_name", "line_no")
        out = f"{folder}/tmp-{uuid.uuid4().hex[:6]}"
        part.coalesce(1).write.option("header", True).option("escape", '"').csv(out)
        written = [f for f in os.listdir(out) if f.endswith(".csv")][0]
        os.rename(os.path.join(out, written), os.path.join(folder, name))


def test_session_files_round_trip(spark, sf0001):
    src = read_table(spark, sf0001, "session_loads")
    folder = store.scratch_dir(spark, "csv-sessions")
    os.makedirs(folder)
    _write_files(src, folder)
    back = read_session_files(spark, folder)
    cols = src.columns
    assert sorted(map(tuple, back.select(*cols).collect())) == sorted(map(tuple, src.collect()))


def test_pageview_files_round_trip(spark, sf0001):
    src = read_table(spark, sf0001, "pageview_loads")
    folder = store.scratch_dir(spark, "csv-pageviews")
    os.makedirs(folder)
    _write_files(src, folder)
    back = read_pageview_files(spark, folder)
    cols = src.columns
    a = sorted(map(repr, back.select(*cols).collect()))
    b = sorted(map(repr, src.collect()))
    assert a == b


def test_export_csv_round_trip(spark, sf0001):
    from visitflow.schemas import EXPORT_COLUMNS
    from visitflow.sources.export import read_export_csv

    src = read_table(spark, sf0001, "visit_export").select(*EXPORT_COLUMNS)
    folder = store.scratch_dir(spark, "csv-export")
    src.write.option("header", True).option("escape", '"').csv(folder)
    back = read_export_csv(spark, folder).select(*EXPORT_COLUMNS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))
