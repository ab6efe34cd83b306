"""Stored fact tables: Parquet folders by day, with versions.

A table is a folder::

    data/load=<id>/event_day=<day>/   rows that one load wrote, never changed
    versions/<number>.json            columns and live folders of one version

Every write adds a new load and then one small version file, put in place by
a single rename. So readers see the table before or after a write, never a
mixture; a day that a merge leaves without rows is in no version any more; and
a write that breaks off changes nothing. A DataFrame read from a version keeps
its files, whatever is written later. :func:`superseded_folders` lists the
folders that the newest version no longer uses, for a clean-up job to remove
once no reader needs them.

Each table has one writer at a time. Tables live under the shared folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import tempfile
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.schemas import DAY, LOAD_ID, ROW_ID

# Partition folder of rows without a day, as Spark names it.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh local folder is used; on a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="visitflow-")
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for stored tables")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/visitflow/{name}-{uuid.uuid4().hex[:12]}"


# Catalog database of the published tables; its folder sits under the checkpoint root.
DATABASE = "visitflow"


def ensure_database(spark: SparkSession) -> str:
    """Create the tables' database under the checkpoint root if it is missing."""
    if not spark.catalog.databaseExists(DATABASE):
        location = f"{checkpoint_root(spark)}/visitflow/warehouse"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE} LOCATION '{location}'")
    return DATABASE


def table_name(spark: SparkSession, prefix: str) -> str:
    """A catalog name in the tables' database that is new to this run."""
    db = ensure_database(spark)
    return f"{db}.{re.sub(r'[^a-z0-9_]', '_', prefix.lower())}_{uuid.uuid4().hex[:10]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it is missing."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder created earlier in the same call."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def with_lineage(df: DataFrame, load_id: str, key: list[str]) -> DataFrame:
    """Add the load's id and a 14-character row id derived from the key."""
    return df.withColumn(LOAD_ID, F.lit(load_id)).withColumn(
        ROW_ID, F.substring(F.md5(F.concat_ws("\u0001", *[F.col(k).cast("string") for k in key])), 1, 14)
    )


def new_load_id() -> str:
    """Text of the load's epoch in seconds, with microseconds to keep loads apart."""
    return f"{dt.datetime.now(dt.timezone.utc).timestamp():.6f}"


# --- Versions ---------------------------------------------------------------


@dataclass(frozen=True)
class Version:
    """One state of a table."""

    number: int
    columns: T.StructType  # all but the day
    days: dict[str, list[str]] = field(default_factory=dict)  # day folder: loads whose rows are live
    streams: dict[str, int] = field(default_factory=dict)  # stream: its last batch in the table

    def folders(self, path: str, days: set[str] | None = None) -> list[str]:
        return [
            f"{path}/data/{load}/{day}"
            for day, loads in sorted(self.days.items())
            if days is None or day in days
            for load in loads
        ]


def live_version(spark: SparkSession, path: str, number: int | None = None) -> Version:
    """The newest version of the table at ``path``, or an earlier one by its number."""
    names = [n for n in names_in(spark, f"{path}/versions") if n.endswith(".json") and not n.startswith(("_", "."))]
    if number is not None:
        names = [n for n in names if n == f"{number:012d}.json"]
    if not names:
        raise FileNotFoundError(f"no table at {path}" if number is None else f"no version {number} of {path}")
    v = json.loads(spark.read.text(f"{path}/versions/{names[-1]}", wholetext=True).head()[0])
    return Version(v["number"], T.StructType.fromJson(v["columns"]), v["days"], v["streams"])


def _commit(spark: SparkSession, path: str, version: Version) -> None:
    """Put the version file in place by one rename."""
    text = {"number": version.number, "columns": version.columns.jsonValue(), "days": version.days, "streams": version.streams}
    fs, final = _fs(spark, f"{path}/versions/{version.number:012d}.json")
    _, draft = _fs(spark, f"{path}/versions/_{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(text).encode()))
    out.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another writer has changed {path}")


def _write_load(spark: SparkSession, path: str, rows: DataFrame, key: list[str]) -> tuple[str, list[str]]:
    """Write rows as a new load; return its folder name and those of its days.

    Rows are range-partitioned by day and key: each task writes a run of days,
    small days share a task and a heavy one is split, so file sizes follow the
    data, and the key ranges in the files let a merge skip most of them.
    """
    load = f"load={uuid.uuid4().hex[:16]}"
    rows.repartitionByRange(F.col(DAY), *[F.col(k) for k in key]).write.partitionBy(DAY).parquet(f"{path}/data/{load}")
    return load, [n for n in names_in(spark, f"{path}/data/{load}") if n.startswith(f"{DAY}=")]


def _read(spark: SparkSession, path: str, version: Version, days: set[str] | None = None) -> DataFrame:
    schema = T.StructType([*version.columns.fields, T.StructField(DAY, T.DateType())])
    folders = version.folders(path, days)
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*folders)
    return rows.select(*schema.names)


def read_day_table(spark: SparkSession, path: str, number: int | None = None) -> DataFrame:
    """The live rows, with the day partition as the last column.

    ``number`` reads an earlier version, as long as its folders are kept.
    """
    return _read(spark, path, live_version(spark, path, number))


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Day folders that the newest version no longer uses."""
    live = set(live_version(spark, path).folders(path))
    found = [
        f"{path}/data/{load}/{day}"
        for load in names_in(spark, f"{path}/data")
        for day in names_in(spark, f"{path}/data/{load}")
        if day.startswith(f"{DAY}=")
    ]
    return [f for f in found if f not in live]


# --- Writes -----------------------------------------------------------------


def create_day_table(spark: SparkSession, path: str, df: DataFrame, day: Column, key: list[str]) -> None:
    """Write a new table at ``path`` from ``df``, with ``event_day`` = ``day``."""
    if names_in(spark, f"{path}/versions"):
        raise FileExistsError(f"there is a table at {path}")
    load, days = _write_load(spark, path, df.withColumn(DAY, day), key)
    _commit(spark, path, Version(0, T.StructType([f for f in df.schema.fields]), {d: [load] for d in days}))


def _widened(version: Version, batch: T.StructType) -> Version:
    """The version with the batch's further columns added at the end."""
    known = {f.name: f.dataType for f in version.columns.fields}
    for f in batch.fields:
        if f.name in known and f.dataType != known[f.name]:
            raise TypeError(f"column {f.name} is {known[f.name].simpleString()} in the table, {f.dataType.simpleString()} in the batch")
    new = [T.StructField(f.name, f.dataType) for f in batch.fields if f.name not in known]
    return replace(version, columns=T.StructType([*version.columns.fields, *new]))


def _as_columns(df: DataFrame, columns: T.StructType) -> DataFrame:
    """All table columns and the day; those that ``df`` lacks are NULL."""
    have = set(df.columns)
    return df.select(*[F.col(c.name) if c.name in have else F.lit(None).cast(c.dataType).alias(c.name) for c in columns], DAY)


def _day_folders(rows: DataFrame) -> set[str]:
    """Partition folders of the rows' days. Days can lie beyond what Python's
    dates hold, so they stay text."""
    return {f"{DAY}={r[0]}" for r in rows.select(F.coalesce(F.col(DAY).cast("string"), F.lit(NO_DAY))).distinct().collect()}


def _same_key(left: DataFrame, right: DataFrame, key: list[str]) -> list[Column]:
    return [left[k].eqNullSafe(right[k]) for k in key]


def upsert_days(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: list[str],
    day: Column,
    *,
    order: list[str] | None = None,
    stage_root: str,
) -> set[str]:
    """Merge ``batch`` (at most one row per key) into the table at ``path``.

    A batch row replaces all stored rows with its key, or is inserted; a
    missing key counts as a value. With ``order``, the row with the greatest
    values in these columns stays instead, the stored one if they are equal.
    Columns that the table lacks are added to it and are NULL in all other
    rows; columns that the batch lacks are NULL in its rows.

    Only the days that receive rows or hold old versions of the batch's keys
    are read in full and written again. Old versions are looked up by key
    within the batch's key range, which Parquet statistics narrow down.
    Returns the rewritten day folders.
    """
    before = live_version(spark, path)
    version = _widened(before, batch.schema)
    # The batch is written once: its days, keys and rows are all used below.
    stage = f"{stage_root.rstrip('/')}/batch-{uuid.uuid4().hex[:10]}"
    new = batch.withColumn(DAY, day)
    new.write.parquet(stage)
    new = _as_columns(spark.read.schema(new.schema).parquet(stage), version.columns)
    keys = new.select(*key)
    lo, hi, missing = new.agg(F.min(key[0]), F.max(key[0]), F.count_if(F.col(key[0]).isNull())).head()
    in_range = F.col(key[0]).between(lo, hi) if lo is not None else F.lit(False)
    if missing:
        in_range = in_range | F.col(key[0]).isNull()
    stored = _read(spark, path, before).where(in_range)
    affected = _day_folders(new) | _day_folders(stored.join(keys, _same_key(stored, keys, key), "left_semi"))
    if affected:
        old = _as_columns(_read(spark, path, before, affected), version.columns)
        merged = old.join(keys, _same_key(old, keys, key), "left_anti")
        if order:
            held = old.join(keys, _same_key(old, keys, key), "left_semi").withColumn("_held", F.lit(True))
            rows = held.unionByName(new.withColumn("_held", F.lit(False)))
            last = F.max_by(F.struct(*new.columns), F.struct(*order, "_held"))
            new = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(last.alias("row")).select("row.*")
        load, days = _write_load(spark, path, merged.unionByName(new), key)
        live = {d: loads for d, loads in before.days.items() if d not in affected} | {d: [load] for d in days}
        _commit(spark, path, replace(version, number=before.number + 1, days=live))
    remove_own_folder(spark, stage)
    return affected


def replace_rows(
    spark: SparkSession, path: str, gone: DataFrame, key: list[str], *, rows: DataFrame | None = None, day: Column | None = None
) -> set[str]:
    """Remove all rows that match a row of ``gone`` in its columns, and add ``rows`` in the same version.

    ``key`` is the table's key, by which files are sorted. Days without a match
    keep their files; days left without rows are gone. Returns the day folders
    that lost rows. Nothing is written if there is nothing to change.
    """
    before = live_version(spark, path)
    stored, match = _read(spark, path, before), gone.columns
    affected = _day_folders(stored.join(gone, _same_key(stored, gone, match), "left_semi"))
    if not affected and (rows is None or rows.isEmpty()):
        return affected
    old = _read(spark, path, before, affected)
    left = old.join(gone, _same_key(old, gone, match), "left_anti") if affected else old.limit(0)
    if rows is not None:
        left = left.unionByName(_as_columns(rows.withColumn(DAY, day), before.columns))
    load, days = _write_load(spark, path, left, key)
    live = {d: list(loads) for d, loads in before.days.items() if d not in affected}
    for d in days:
        live.setdefault(d, []).append(load)
    _commit(spark, path, replace(before, number=before.number + 1, days=live))
    return affected


def append_days(
    spark: SparkSession, path: str, rows: DataFrame, key: list[str], day: Column, *, stream: str | None = None, batch_id: int = 0
) -> bool:
    """Add rows to the table at ``path``; stored files stay as they are.

    A micro-batch names its ``stream`` and ``batch_id``: a batch that the table
    already holds is left out, so a replay adds nothing. Returns whether rows
    were added.
    """
    before = live_version(spark, path)
    if stream is not None and before.streams.get(stream, -1) >= batch_id:
        return False
    version = _widened(before, rows.schema)
    load, days = _write_load(spark, path, _as_columns(rows.withColumn(DAY, day), version.columns), key)
    live = {d: list(loads) for d, loads in before.days.items()}
    for d in days:
        live.setdefault(d, []).append(load)
    streams = before.streams if stream is None else before.streams | {stream: batch_id}
    _commit(spark, path, replace(version, number=before.number + 1, days=live, streams=streams))
    return True


def compact_days(spark: SparkSession, path: str, key: list[str], most_loads: int = 1) -> set[str]:
    """Write days that are spread over more than ``most_loads`` loads as one load each."""
    before = live_version(spark, path)
    spread = {d for d, loads in before.days.items() if len(loads) > most_loads}
    if spread:
        load, days = _write_load(spark, path, _read(spark, path, before, spread), key)
        live = {d: loads for d, loads in before.days.items() if d not in spread} | {d: [load] for d in days}
        _commit(spark, path, replace(before, number=before.number + 1, days=live))
    return spread
