"""The stored sessions and pageviews tables.

Both are tables by day with versions (see ``visitflow.store``). Beside the
business columns each row carries the lineage of the load that last wrote it
(``_load_id``, ``_row_id``) and, for rows written from posted records, their
arrival order (``_arrived_at``, ``_arrived_post``). The arrival order lets an
out-of-order micro-batch leave newer rows alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow import store
from visitflow.schemas import ARRIVED_AT, ARRIVED_POST, LOAD_ID, PAGEVIEW_COLUMNS, ROW_ID, SESSION_COLUMNS, struct_of

SESSION_KEY = ["session_id"]
PAGEVIEW_KEY = ["pageview_id"]


def session_day() -> Column:
    return F.to_date("session_start_time")


def pageview_day() -> Column:
    return F.to_date("pageview_timestamp")


def as_stored(df: DataFrame, columns: list[str], key: list[str], load_id: str | None) -> DataFrame:
    """Business columns plus lineage and arrival columns in table order.

    Existing lineage is kept when ``load_id`` is None; arrival columns that
    are absent become NULL.
    """
    out = df
    if load_id is not None or LOAD_ID not in df.columns:
        out = store.with_lineage(out, load_id or store.new_load_id(), key)
    if ARRIVED_AT not in out.columns:
        out = out.withColumn(ARRIVED_AT, F.lit(None).cast("timestamp_ntz"))
    if ARRIVED_POST not in out.columns:
        out = out.withColumn(ARRIVED_POST, F.lit(None).cast("long"))
    return out.select(*columns, LOAD_ID, ROW_ID, ARRIVED_AT, ARRIVED_POST)


def create_sessions_table(spark: SparkSession, path: str, initial: DataFrame) -> None:
    """Create the sessions table from existing stored rows (lineage kept)."""
    rows = as_stored(initial, SESSION_COLUMNS, SESSION_KEY, None)
    store.create_day_table(spark, path, rows, session_day(), SESSION_KEY)


def create_pageviews_table(spark: SparkSession, path: str, initial: DataFrame) -> None:
    rows = as_stored(initial, PAGEVIEW_COLUMNS, PAGEVIEW_KEY, store.new_load_id())
    store.create_day_table(spark, path, rows, pageview_day(), PAGEVIEW_KEY)


def read_sessions(spark: SparkSession, path: str, further: tuple[str, ...] = ()) -> DataFrame:
    """The business columns of all sessions, and ``further`` ones that the table has gained."""
    return store.read_day_table(spark, path).select(*SESSION_COLUMNS, *further)


def read_pageviews(spark: SparkSession, path: str) -> DataFrame:
    return store.read_day_table(spark, path).select(*PAGEVIEW_COLUMNS)


def upsert_sessions(
    spark: SparkSession, path: str, batch: DataFrame, stage_root: str, *, by_arrival: bool = False, further: tuple[str, ...] = ()
) -> set[str]:
    """Upsert session rows (one per session_id) into the sessions table.

    File loads replace unconditionally; posted records (``by_arrival``)
    replace only stored rows that arrived earlier. ``further`` names columns
    of the batch that the table takes on beside the usual ones.
    """
    rows = as_stored(batch, [*SESSION_COLUMNS, *further], SESSION_KEY, store.new_load_id())
    order = [ARRIVED_AT, ARRIVED_POST] if by_arrival else None
    return store.upsert_days(spark, path, rows, SESSION_KEY, session_day(), order=order, stage_root=stage_root)


def upsert_pageviews(spark: SparkSession, path: str, batch: DataFrame, stage_root: str, *, by_arrival: bool = False) -> set[str]:
    """Upsert pageviews (one per pageview_id), by the rules of :func:`upsert_sessions`."""
    rows = as_stored(batch, PAGEVIEW_COLUMNS, PAGEVIEW_KEY, store.new_load_id())
    order = [ARRIVED_AT, ARRIVED_POST] if by_arrival else None
    return store.upsert_days(spark, path, rows, PAGEVIEW_KEY, pageview_day(), order=order, stage_root=stage_root)


def append_pageviews(spark: SparkSession, path: str, batch: DataFrame, *, stream: str | None = None, batch_id: int = 0) -> bool:
    """Append posted pageviews, one row per delivery; a micro-batch that is run again adds nothing."""
    rows = as_stored(batch, PAGEVIEW_COLUMNS, [ARRIVED_POST], store.new_load_id())
    return store.append_days(spark, path, rows, PAGEVIEW_KEY, pageview_day(), stream=stream, batch_id=batch_id)


def empty_like(spark: SparkSession, columns: list[tuple]) -> DataFrame:
    """An empty DataFrame with the given (name, type) fields."""
    return spark.createDataFrame([], struct_of(columns))
