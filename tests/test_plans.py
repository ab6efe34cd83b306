"""Physical plan checks: Python only where hit lists are decoded, few exchanges in the dimension."""

import datetime as dt

from visitflow.operators import export as E
from visitflow.operators import users as U
from visitflow.sources.export import read_export
from visitflow.sources.tables import read_table, table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_users_dim_plan(spark, sf001):
    dim = U.users_dim(read_table(spark, sf001, "session_store"), dt.date(2024, 6, 30), unique_sessions=True)
    plan = _plan(dim)
    assert "EvalPython" not in plan
    # One shuffle for features and revenue, two for the preferences, at most one more for the join.
    assert plan.count("Exchange hashpartitioning") <= 4
    assert plan.count("FileScan parquet") <= 2


def test_flatten_plan_has_one_python_stage(spark, sf001):
    raw = read_export(spark, table_path(sf001, "visit_export"))
    plan = _plan(E.flatten_with_rejects(raw))
    # Without Arrow, whose batches hold thousands of hit lists at once.
    assert plan.count("BatchEvalPython") == 1
    assert "ArrowEvalPython" not in plan


def test_month_slice_pushes_date_filter(spark, sf001):
    from visitflow.operators.months import export_month_slice

    raw = read_export(spark, table_path(sf001, "visit_export"))
    plan = _plan(export_month_slice(raw, dt.date(2024, 2, 1)))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,20240201), LessThan(date,20240301)" in plan
