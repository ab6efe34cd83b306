"""Batch loads of the flattened session and pageview files.

Files apply in order of the date in their name, ties by name; within a
file the lowest line wins per key; a later file's row replaces the whole
row. The net effect of applying all files in order is: per key, the row
with the greatest (file date, file name, -line number). That is one
``max_by`` aggregation per key, partial on the map side, so a single
shuffle replaces the sequential file loop and no key's rows ever gather
in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions.times import epoch_to_wall, file_date, parse_clock_text, text_date
from visitflow.schemas import (
    PAGEVIEW_COLUMNS,
    PAGEVIEW_FILE_RENAMES,
    SESSION_BATCH_COLUMNS,
    SESSION_COLUMNS,
)


def file_order() -> Column:
    """Application order of a file row: later files last, lower lines last within a file."""
    return F.struct(file_date(F.col("file_name")).alias("d"), F.col("file_name").alias("f"), (-F.col("line_no")).alias("l"))


def first_line_per_file(rows: DataFrame, key: str) -> DataFrame:
    """Per (file_name, key), the row with the lowest line_no, all columns unchanged."""
    cols = rows.columns
    best = rows.groupBy("file_name", key).agg(F.min_by(F.struct(*cols), F.col("line_no")).alias("r"))
    return best.select("r.*")


def last_row_per_key(rows: DataFrame, key: str, order: Column) -> DataFrame:
    """Per key, the row with the greatest ``order``."""
    cols = rows.columns
    best = rows.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("r"))
    return best.select("r.*")


def session_file_rows(loads: DataFrame) -> DataFrame:
    """Session file rows converted to stored sessions (times as wall time, no month)."""
    return loads.select(
        *[
            epoch_to_wall(F.col(c)).alias(c) if c == "session_start_time" else F.col(c)
            for c in SESSION_BATCH_COLUMNS
        ],
        F.lit(None).cast("string").alias("session_month"),
        "file_name",
        "line_no",
    )


def session_files_batch(loads: DataFrame, columns: Sequence[str] = SESSION_COLUMNS) -> DataFrame:
    """The net row per session_id of all session files, as stored sessions.

    ``columns`` narrows what is read; ``file_name`` tells which file a row is from.
    """
    rows = session_file_rows(loads).withColumn("_order", file_order()).select(*columns, "_order")
    return last_row_per_key(rows, "session_id", F.col("_order")).select(*columns)


def upsert_rows(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Whole-row upsert as a DataFrame: batch rows replace or add to the target."""
    return target.join(batch.select(*key), key, "left_anti").unionByName(batch.select(*target.columns))


def apply_session_files(stored: DataFrame, loads: DataFrame, columns: Sequence[str] = SESSION_COLUMNS) -> DataFrame:
    """The sessions table after applying every session file, as a DataFrame."""
    return upsert_rows(stored.select(*columns), session_files_batch(loads, columns), ["session_id"])


def pageview_file_rows(loads: DataFrame, *, strict: bool = True) -> DataFrame:
    """Pageview file rows with snake-case names and converted times.

    With ``strict`` a time text that does not parse fails the job.
    """
    ts = parse_clock_text(F.col("pageview_timestamp"))
    if strict:
        ts = F.when(
            ts.isNull(),
            F.raise_error(F.concat(F.lit("bad pageview_timestamp: "), F.coalesce(F.col("pageview_timestamp"), F.lit("NULL")))),
        ).otherwise(ts).cast("timestamp_ntz")
    renamed = loads.withColumnsRenamed(PAGEVIEW_FILE_RENAMES)
    return renamed.select(
        "pageview_id",
        "user_id",
        "session_id",
        epoch_to_wall(F.col("session_start_time")).alias("session_start_time"),
        ts.alias("pageview_timestamp"),
        *[c for c in PAGEVIEW_COLUMNS[5:13]],
        F.lit(None).cast("string").alias("pageview_month"),
        "file_name",
        "line_no",
    )


def pageview_files_batch(loads: DataFrame, columns: Sequence[str] = PAGEVIEW_COLUMNS) -> DataFrame:
    """The net row per pageview_id of all pageview files, as stored pageviews."""
    rows = pageview_file_rows(loads).withColumn("_order", file_order()).select(*columns, "_order")
    return last_row_per_key(rows, "pageview_id", F.col("_order")).select(*columns)


def pageview_times(loads: DataFrame) -> DataFrame:
    ts = parse_clock_text(F.col("pageview_timestamp"))
    return loads.select(
        "file_name",
        "line_no",
        "pageview_id",
        epoch_to_wall(F.col("session_start_time")).alias("session_start_time"),
        ts.alias("pageview_timestamp"),
        F.to_date(ts).alias("pageview_day"),
    )


def load_file_summary(loads: DataFrame, stored: DataFrame) -> DataFrame:
    """Per session file: date, lines, distinct sessions, repeated lines and
    sessions already in the store."""
    per_file = loads.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("session_id").alias("distinct_sessions"),
    )
    pairs = loads.select("file_name", "session_id").distinct()
    known = pairs.join(stored.select("session_id").distinct(), "session_id", "left_semi")
    stored_counts = known.groupBy("file_name").agg(F.count(F.lit(1)).alias("stored_sessions"))
    return per_file.join(stored_counts, "file_name", "left").select(
        "file_name",
        file_date(F.col("file_name")).alias("file_date"),
        "rows",
        "distinct_sessions",
        (F.col("rows") - F.col("distinct_sessions")).alias("repeated_lines"),
        F.coalesce(F.col("stored_sessions"), F.lit(0)).cast("long").alias("stored_sessions"),
    )


def late_session_rows(loads: DataFrame, late_days: int = 31) -> DataFrame:
    """Session file rows whose file date is more than ``late_days`` after the session date."""
    fdate = file_date(F.col("file_name"))
    late = F.datediff(fdate, text_date(F.col("session_date")))
    return loads.select(
        "file_name",
        "line_no",
        "session_id",
        "session_date",
        fdate.alias("file_date"),
        late.cast("long").alias("days_late"),
    ).where(F.col("days_late") > late_days)


def session_id_collisions(*sources: DataFrame) -> DataFrame:
    """Session ids used by two or more distinct users across the given tables."""
    pairs = None
    for s in sources:
        p = s.select("session_id", "user_id")
        pairs = p if pairs is None else pairs.unionByName(p)
    distinct_pairs = pairs.where(F.col("user_id").isNotNull()).distinct()
    return (
        distinct_pairs.groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("user_count"), F.array_sort(F.collect_list("user_id")).alias("user_ids"))
        .where(F.col("user_count") >= 2)
    )


def repeated_pageview_ids(loads: DataFrame) -> DataFrame:
    """Pageview ids on two or more lines, with the number of files and whether copies differ."""
    content = F.struct(*[F.col(c) for c in loads.columns if c not in ("file_name", "line_no")])
    return (
        loads.groupBy("pageview_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_name").alias("files"),
            F.min(content).alias("_lo"),
            F.max(content).alias("_hi"),
        )
        .where(F.col("copies") >= 2)
        .select("pageview_id", "copies", "files", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"))
    )


def session_day_moves(before: DataFrame, after: DataFrame) -> DataFrame:
    """Sessions present before and after a load whose UTC day changed."""
    old = before.select("session_id", F.to_date("session_start_time").alias("old_day"))
    new = after.select("session_id", F.to_date("session_start_time").alias("new_day"))
    return old.join(new, "session_id").where(~F.col("old_day").eqNullSafe(F.col("new_day")))


def pageviews_of_moved_sessions(before: DataFrame, after: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Pageviews whose session, by its id alone, changed its day in a load.

    ``same_user`` is false where the load gave the session's id to another user.
    """
    old = before.select("session_id", F.to_date("session_start_time").alias("old_day"))
    new = after.select("session_id", F.to_date("session_start_time").alias("new_day"), F.col("user_id").alias("owner"))
    moved = old.join(new, "session_id").where(~F.col("old_day").eqNullSafe(F.col("new_day")))
    return pageviews.join(moved, "session_id").select(
        "pageview_id",
        "user_id",
        "session_id",
        F.to_date("pageview_timestamp").alias("pageview_day"),
        "old_day",
        "new_day",
        F.col("user_id").eqNullSafe(F.col("owner")).alias("same_user"),
    )


def session_day_counts(sessions: DataFrame) -> DataFrame:
    return (
        sessions.groupBy(F.to_date("session_start_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            F.coalesce(F.sum("session_revenue"), F.lit(0.0)).alias("revenue"),
        )
        .where(F.col("day").isNotNull())
    )


def pageview_day_counts(pageviews: DataFrame) -> DataFrame:
    return (
        pageviews.groupBy(F.to_date("pageview_timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("pageviews"),
            F.count_distinct("user_id", "session_id").alias("sessions"),
            F.count_distinct("hostname").alias("hosts"),
        )
        .where(F.col("day").isNotNull())
    )


def _pageviews_per_session(pageviews: DataFrame) -> DataFrame:
    return pageviews.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.min("pageview_timestamp").alias("first_seen"),
        F.max("pageview_timestamp").alias("last_seen"),
    )


def session_pageview_reconciliation(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Reported pageview count of each session against the pageviews loaded for it."""
    counts = _pageviews_per_session(pageviews)
    joined = sessions.select("session_id", "user_id", "session_pageview_cnt").join(
        counts, ["session_id", "user_id"], "inner"
    )
    return joined.select(
        "session_id",
        "user_id",
        F.col("session_pageview_cnt").alias("reported"),
        F.col("pageviews").alias("loaded"),
        (F.col("session_pageview_cnt") == F.col("pageviews")).alias("matches"),
    )


def orphan_pageviews(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """(user, session) pairs of loaded pageviews with no session row."""
    counts = _pageviews_per_session(pageviews)
    return counts.join(sessions.select("session_id", "user_id"), ["session_id", "user_id"], "left_anti").select(
        "user_id", "session_id", "pageviews", "first_seen", "last_seen"
    )
