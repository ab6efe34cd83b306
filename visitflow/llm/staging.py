"""Intermediate tables that survive lost executors, and rows that travel compressed."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from visitflow.store import scratch_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor sees, and what is
    used twice is computed once.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pack_rows(table: pa.Table) -> bytes:
    """Many rows as one compressed value, which takes less room in a shuffle than rows of their own."""
    packed = pa.BufferOutputStream()
    with pa.ipc.new_stream(packed, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return packed.getvalue().to_pybytes()


def unpack_rows(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_buffer()).read_all()
