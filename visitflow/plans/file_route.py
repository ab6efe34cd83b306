"""From raw CSV exports to the stored tables, by way of dated CSV files.

The steps hand over folders of files, so each can be run again, or by another
team, on its own::

    raw export (CSV)
      -> split_export     exports/month=<first of the month>/*.csv
      -> flatten_months   sessions/file_date=.../*.csv, pageviews/file_date=.../*.csv,
                          rejects/file_date=.../*.parquet
      -> load_session_months, load_pageview_months: upserts into the stored tables

Every value passes through the files unchanged. Loading the same files again
changes no business column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.functions.times import epoch_to_wall, wall_to_epoch
from visitflow.operators import export as E
from visitflow.operators import loads as L
from visitflow.operators import months as M
from visitflow.plans import facts
from visitflow.schemas import EXPORT_COLUMNS, PAGEVIEW_COLUMNS, PAGEVIEW_FILE_RENAMES, SESSION_BATCH_COLUMNS, SESSION_COLUMNS
from visitflow.sources.export import read_export_csv
from visitflow.sources.files import CSV_OPTIONS, CSV_WRITE_OPTIONS, PAGEVIEW_FILE_SCHEMA, SESSION_FILE_SCHEMA

FILE_DATE = "file_date"
# Text columns of the export that sessions can carry along, by their name in the sessions.
FURTHER_COLUMNS = {"user_social_engagement": "socialEngagementType", "user_region": "customDimensions"}


def split_export(spark: SparkSession, export: str, folder: str) -> str:
    """Write the raw CSV export at ``export`` as one file set per month of the visit date."""
    M.split_by_month(read_export_csv(spark, export), f"{folder}/exports", fmt="csv")
    return f"{folder}/exports"


def flatten_months(spark: SparkSession, exports: str, folder: str, further: dict[str, str] | None = None) -> None:
    """Write the sessions, pageviews and rejects of every monthly export, dated as it is.

    ``further`` maps new session columns to the export columns they hold. The hit
    lists are decoded once: all outputs are cut from one staged copy.
    """
    further = further or {}
    raw = read_export_csv(spark, exports, monthly=True).withColumnRenamed("month_start", FILE_DATE)
    raw = raw.withColumn("_content", E.content_key(EXPORT_COLUMNS)).withColumns({n: F.col(c) for n, c in further.items()})
    E.flatten_with_rejects(raw, keep=["_content", FILE_DATE, *further]).write.parquet(f"{folder}/flat")
    flat = spark.read.parquet(f"{folder}/flat")
    rejects = flat.where(F.col("_reject").isNotNull()).select("_raw.*", F.col("_reject").alias("field"), FILE_DATE)
    rejects.write.partitionBy(FILE_DATE).parquet(f"{folder}/rejects")

    sessions = flat.where(F.col("_reject").isNull()).select(*SESSION_BATCH_COLUMNS, *further, FILE_DATE)
    sessions = sessions.withColumn("session_start_time", wall_to_epoch(F.col("session_start_time")))
    _write_dated(sessions, f"{folder}/sessions")

    numbered = E.number_copies(flat.where(F.col("_reject").isNull()), "_content", "_copy")
    numbered = numbered.withColumn(E.ROW_REF, F.concat_ws(":", "_content", "_copy"))
    pageviews = E.explode_pageviews(numbered, keep=[FILE_DATE])
    pageviews = pageviews.withColumns({
        "session_start_time": wall_to_epoch(F.col("session_start_time")),
        "pageview_timestamp": F.date_format("pageview_timestamp", "yyyy-MM-dd HH:mm:ss"),
    })
    _write_dated(pageviews.withColumnsRenamed({v: k for k, v in PAGEVIEW_FILE_RENAMES.items()}), f"{folder}/pageviews")


def _write_dated(rows: DataFrame, folder: str) -> None:
    """One CSV file set per file date; a large month is split over several files."""
    rows.hint("rebalance", FILE_DATE).write.options(**CSV_WRITE_OPTIONS).partitionBy(FILE_DATE).csv(folder)


def _read_dated(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    dated = T.StructType([*schema.fields, T.StructField(FILE_DATE, T.DateType())])
    return spark.read.schema(dated).options(**CSV_OPTIONS).csv(folder)


def month_sessions_batch(files: DataFrame, further: tuple[str, ...] = ()) -> DataFrame:
    """The row per session_id that stays when dated session files are applied in order.

    The later file wins; in one file the latest start, then the greatest user_id,
    then the greatest row.
    """
    rows = files.withColumn("session_start_time", epoch_to_wall(F.col("session_start_time")))
    rows = rows.withColumn("session_month", F.lit(None).cast("string"))
    row = F.struct(*SESSION_COLUMNS, *further)
    order = F.struct(FILE_DATE, "session_start_time", "user_id", row)
    return rows.groupBy("session_id").agg(F.max_by(row, order).alias("row")).select("row.*")


def load_session_months(spark: SparkSession, folder: str, table: str, stage_root: str, further: tuple[str, ...] = ()) -> None:
    """Upsert the dated session files into the sessions table, which takes on the ``further`` columns."""
    schema = T.StructType([*SESSION_FILE_SCHEMA.fields, *[T.StructField(c, T.StringType()) for c in further]])
    batch = month_sessions_batch(_read_dated(spark, f"{folder}/sessions", schema), further)
    facts.upsert_sessions(spark, table, batch, stage_root, further=further)


def load_pageview_months(spark: SparkSession, folder: str, table: str, stage_root: str) -> None:
    """Upsert the dated pageview files into the pageviews table."""
    files = _read_dated(spark, f"{folder}/pageviews", PAGEVIEW_FILE_SCHEMA)
    rows = L.pageview_file_rows(files.withColumns({"file_name": F.lit(""), "line_no": F.lit(0)}))
    facts.upsert_pageviews(spark, table, rows.select(*PAGEVIEW_COLUMNS), stage_root)
