"""Posted records delivered in bulk, as files that hold one JSON array each.

Such a file is what a client sends record by record. Its elements are cut out
as text, exactly as they stand, so they go through the same validation as
posted records. Files are parsed in parallel; each is read whole, as a JSON
array has to be, so a file has to fit into a task's memory.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = re.compile(r"[ \t\n\r]*")
DECODER = json.JSONDecoder()


def array_elements(text: str) -> list[str] | None:
    """The text of each element of a JSON array; None if the text is anything else."""

    def after_blanks(at: int) -> int:
        return BLANKS.match(text, at).end()

    at = after_blanks(0)
    if text[at : at + 1] != "[":
        return None
    elements, at = [], after_blanks(at + 1)
    try:
        while elements or text[at : at + 1] != "]":
            end = DECODER.raw_decode(text, at)[1]
            elements.append(text[at:end])
            at = after_blanks(end)
            if text[at : at + 1] == "]":
                break
            if text[at : at + 1] != ",":
                return None
            at = after_blanks(at + 1)
    except (ValueError, RecursionError):
        return None
    return elements if after_blanks(at + 1) == len(text) else None


def _element_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            elements = array_elements(row["value"])
            bodies = [None] if elements is None else elements
            places = [None] if elements is None else list(range(len(bodies)))
            columns = [pa.array([row["file"]] * len(bodies), pa.string()), pa.array(places, pa.int64()), pa.array(bodies, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["file", "position", "body"])


def read_json_archives(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """``file, position, body`` of every element of every file below ``path``.

    Positions count from 0. A file that is no JSON array gives one row without
    position and body.
    """
    files = spark.read.text(path, wholetext=True, pathGlobFilter=glob, recursiveFileLookup=True)
    files = files.select(F.col("_metadata.file_path").alias("file"), "value")
    return files.mapInArrow(_element_rows, "file string, position long, body string")
