"""Readers for the flattened session and pageview CSV files.

Files carry a header; identifiers are read as text (never as numbers, so
leading zeros and ids beyond 64 bits survive) and every other column is
cast to its declared type. Each row gets its file's name and its line
number within the file, which the loads use to order files and lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.schemas import SESSION_BATCH_COLUMNS, SESSION_FIELDS

# Columns of a flattened session file: the stored batch columns with the start as epoch seconds.
SESSION_FILE_SCHEMA = T.StructType(
    [
        T.StructField(n, T.LongType() if n == "session_start_time" else t)
        for n, t in SESSION_FIELDS
        if n in SESSION_BATCH_COLUMNS
    ]
)

# Columns of a flattened pageview file, camel case as written.
PAGEVIEW_FILE_SCHEMA = T.StructType(
    [
        T.StructField("pageview_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("session_start_time", T.LongType()),
        T.StructField("pageview_timestamp", T.StringType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("pagePath", T.StringType()),
        T.StructField("pageTitle", T.StringType()),
        T.StructField("pagePathLevel1", T.StringType()),
        T.StructField("pagePathLevel2", T.StringType()),
        T.StructField("pagePathLevel3", T.StringType()),
        T.StructField("pagePathLevel4", T.StringType()),
        T.StructField("total_product_impressions", T.LongType()),
    ]
)

# Text survives these options as it is: outer spaces, quotes, backslashes and line
# breaks. NULL is an unquoted empty field and empty text a quoted one. The null
# marker of the reader is a text that never occurs, or it would take empty text for NULL.
CSV_WRITE_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_OPTIONS = CSV_WRITE_OPTIONS | {"mode": "FAILFAST", "multiLine": True, "nullValue": "\u0000no value\u0000"}


def _read_csv_files(spark: SparkSession, path: str, schema: T.StructType, glob: str) -> DataFrame:
    """CSV rows with ``file_name`` and 1-based ``line_no`` (data lines after the header).

    Within a read split rows keep their file order, so the order of a line
    is its split's start offset, then an id taken at the scan before any
    shuffle; numbering then needs one sort per file.
    """
    from pyspark.sql import Window

    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .csv(path)
        .withColumn("file_name", F.col("_metadata.file_name"))
        .withColumn("_split", F.col("_metadata.file_block_start"))
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    w = Window.partitionBy("file_name").orderBy("_split", "_seq")
    return df.withColumn("line_no", F.row_number().over(w).cast("long")).drop("_split", "_seq")


def read_session_files(spark: SparkSession, path: str, glob: str = "sessions_*.csv") -> DataFrame:
    return _read_csv_files(spark, path, SESSION_FILE_SCHEMA, glob)


def read_pageview_files(spark: SparkSession, path: str, glob: str = "pageviews_*.csv") -> DataFrame:
    return _read_csv_files(spark, path, PAGEVIEW_FILE_SCHEMA, glob)
