import ast
import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from tests.compare import duck
from visitflow.operators import export as E
from visitflow.operators import journeys as J
from visitflow.sources.export import read_export


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def _export_rows(data_dir):
    return pq.read_table(os.path.join(data_dir, "visit_export.parquet")).to_pylist()


def _obj(text):
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _hits(text):
    try:
        v = ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return None
    return v if isinstance(v, list) else None


def _reject(r):
    need = {"device": ["browser", "operatingSystem", "isMobile", "deviceCategory"],
            "geoNetwork": ["country", "city", "region"], "trafficSource": ["source", "medium"], "totals": []}
    for col, keys in need.items():
        o = _obj(r[col])
        if o is None or any(k not in o for k in keys):
            return col
    if _hits(r["hits"]) is None:
        return "hits"
    return None


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_minute_offsets_match_running_sum(spark):
    from pyspark.sql import functions as F

    from visitflow.operators.export import STEP_CYCLE, minute_offset

    # A made-up visit with a long hit list, to check the closed form against a running sum.
    df = spark.range(0, 200).select(
        F.col("id").alias("pos"), F.lit("u1").alias("fullVisitorId"), F.lit("v1").alias("visitId"),
        F.lit("1700000000").alias("visitStartTime"),
    )
    rows = df.select("pos", minute_offset(F.col("pos"), 7).alias("off")).orderBy("pos").collect()
    offs = [r["off"] for r in rows]
    assert offs[0] == 0
    steps = [b - a for a, b in zip(offs, offs[1:])]
    assert all(1 <= s <= STEP_CYCLE for s in steps)
    assert len(set(steps[:STEP_CYCLE])) == STEP_CYCLE


@pytest.mark.parametrize("report", [J.product_reach, E.flatten_with_rejects, E.landing_exit_screens, E.malformed_export_rows])
def test_hit_lists_are_decoded_a_few_at_a_time(spark, sf0001, report):
    """Arrow batches would hold thousands of hit lists, each of which may be very long."""
    plan = report(read_export(spark, f"{sf0001}/visit_export.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
