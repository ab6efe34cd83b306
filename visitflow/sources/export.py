"""Reading the raw visit export.

Every column is read as text, so ids keep leading zeros and digits beyond
64 bits. Rows of the Parquet export also get a stable reference (file and row
index), so that repeated visits still get distinct pageview keys, the same ones
on every rerun. Rows of CSV files have no such place: see
``visitflow.operators.export.number_copies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.operators.export import ROW_REF
from visitflow.schemas import EXPORT_COLUMNS
from visitflow.sources.files import CSV_OPTIONS

EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet export with a row reference column."""
    df = spark.read.parquet(path)
    ref = F.concat_ws(":", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string"))
    return df.select(*[F.col(c).cast("string") for c in EXPORT_COLUMNS], ref.alias(ROW_REF))


def read_export_csv(spark: SparkSession, path: str, *, monthly: bool = False) -> DataFrame:
    """CSV exports with a header; ``monthly`` ones carry the start of their month as a last column."""
    month = [T.StructField("month_start", T.DateType())] if monthly else []
    return spark.read.schema(T.StructType([*EXPORT_SCHEMA.fields, *month])).options(**CSV_OPTIONS).csv(path)
