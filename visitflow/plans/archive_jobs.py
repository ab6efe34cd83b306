"""Applying session records that arrive in bulk, as JSON array files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import posts as P
from visitflow.plans import facts
from visitflow.schemas import SESSION_COLUMNS
from visitflow.sources.posts import read_json_archives


def checked_archive_sessions(records: DataFrame) -> DataFrame:
    """Records of :func:`read_json_archives`, validated like posted ones.

    File and position take the place of the arrival: files count in order of
    their paths, so dated names keep them in order of date.
    """
    place = F.struct("file", "position").alias("post_id")
    return P.validate_sessions(records.select(place, F.lit(None).cast("timestamp_ntz").alias("received_at"), "body"))


def replay_session_archives(
    spark: SparkSession, archives: str, table: str, rejects: str, stage_root: str, glob: str = "*.json"
) -> None:
    """Upsert the sessions in the JSON array files at ``archives`` into the table; the last element of a session wins.

    Elements that fail validation change nothing. They are written as Parquet to
    the new folder ``rejects``, with file, position, text and reason; so are files
    that are no JSON array, without position and text.
    """
    checked = checked_archive_sessions(read_json_archives(spark, archives, glob))
    why = F.when(F.col("post_id.position").isNull(), F.lit("file is not a JSON array")).otherwise(F.col("reason"))
    failed = checked.where(~F.col("valid")).select("post_id.*", F.col("body").alias("record"), why.alias("reason"))
    failed.write.parquet(rejects)
    latest = P.latest_per_key(checked.where("valid"), "session_id", SESSION_COLUMNS)
    facts.upsert_sessions(spark, table, latest.select(*SESSION_COLUMNS), stage_root)
