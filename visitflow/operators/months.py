"""Splitting the export by calendar month of the visit date.

The month comes from the export's ``date`` text (``yyyyMMdd``) read as a
calendar date, never from the epoch, so no time zone can move a visit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions.times import compact_date
from visitflow.schemas import EXPORT_COLUMNS
from visitflow.sources.files import CSV_WRITE_OPTIONS


def month_start(date_text: Column) -> Column:
    """First day of the month of a ``yyyyMMdd`` date."""
    return F.trunc(compact_date(date_text), "month")


def with_month(raw: DataFrame) -> DataFrame:
    return raw.withColumn("month_start", month_start(F.col("date")))


def export_month_counts(raw: DataFrame) -> DataFrame:
    """Rows, distinct visits and distinct users per month of the visit date."""
    return (
        with_month(raw)
        .groupBy("month_start")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("fullVisitorId", "visitId").alias("visits"),
            F.count_distinct("fullVisitorId").alias("users"),
        )
    )


def export_month_slice(raw: DataFrame, month: dt.date) -> DataFrame:
    """All export rows of one calendar month, repeats kept.

    The filter is a range on the ``date`` text, which the Parquet reader
    pushes down to skip row groups.
    """
    first = month.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    lo, hi = first.strftime("%Y%m%d"), nxt.strftime("%Y%m%d")
    in_range = (F.col("date") >= lo) & (F.col("date") < hi) & (month_start(F.col("date")) == F.lit(first))
    return raw.where(in_range).select(*EXPORT_COLUMNS)


def split_by_month(raw: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the export as one folder per month (``month=yyyy-MM-dd``), each
    row keeping all its text columns and its ``month_start`` value.

    Rows are gathered by month, and a month is split over as many tasks as
    its size asks for.
    """
    out = with_month(raw.select(*EXPORT_COLUMNS)).withColumn("month", F.col("month_start"))
    writer = out.hint("rebalance", "month").write.mode("overwrite").partitionBy("month")
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.parquet(path)
