"""Shard assignment by a hierarchy of weighted hash draws.

A topology is a tree of regions, racks and shards. A row descends it: at each
level the children draw from the hash of the row's key, with odds in
proportion to their weights, and the winner's subtree is entered. A change of
weights moves rows only into and out of the subtrees whose weights change.
Growing by a whole region therefore moves rows only into that region.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.sources.tables import read_table

# A shard's number and weight, or the named children of a region or rack.
Topology = Mapping[str, "Topology | tuple[int, float]"]

# Rows that number themselves in one task, on average.
ROWS_PER_RUN = 1_000_000


def even_topology(shards: int, racks: int = 4, shards_per_rack: int = 2) -> dict:
    """Shards 0, 1, ... of equal weight, filling one rack and then one region after another."""
    if shards < 1:
        raise ValueError("a topology needs at least one shard")
    tree: dict = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack % racks}", {})[f"shard{shard}"] = (shard, 1.0)
    return tree


def weight(node: Topology | tuple[int, float]) -> float:
    """The weight of a shard, or of all shards below a region or rack."""
    return float(node[1]) if isinstance(node, tuple) else sum(weight(child) for child in node.values())


def draw(key: Column, path: str, share: float) -> Column:
    """An exponential waiting time; the child with the shortest one wins."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(zlib.crc32(path.encode()))), 11)
    return -F.ln((bits.cast("double") + 0.5) / float(1 << 53)) / F.lit(share)


def shard_of(key: Column, node: Topology | tuple[int, float], path: str = "") -> Column:
    """The shard that ``key`` descends to; subtrees without weight get nothing."""
    if isinstance(node, tuple):
        return F.lit(int(node[0]))
    children = [(f"{path}/{name}", child) for name, child in node.items() if weight(child) > 0]
    if not children:
        raise ValueError("no shard has any weight")
    if len(children) == 1:
        return shard_of(key, children[0][1], children[0][0])
    draws = F.array(*[draw(key, name, weight(child)) for name, child in children])
    winner = F.array_position(draws, F.array_min(draws))
    choice = None
    for i, (name, child) in enumerate(children, 1):
        below = shard_of(key, child, name)
        choice = F.when(winner == i, below) if choice is None else choice.when(winner == i, below)
    return choice


def with_slots(rows: DataFrame, group: str, order: list[str], into: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    The rows of a group are first split into runs by a hash, so that no task
    has to order a whole group; each run begins where the ones before it end.
    """
    runs = max(1, -(-rows.count() // ROWS_PER_RUN))
    rows = rows.withColumn("__run", F.pmod(F.xxhash64(*order), F.lit(runs)))
    before = Window.partitionBy(group).orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    begin = rows.groupBy(group, "__run").count().select(group, "__run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__begin"))
    place = F.row_number().over(Window.partitionBy(group, "__run").orderBy(*order)) - 1
    return rows.withColumn(into, place).join(begin, [group, "__run"]).withColumn(into, F.col(into) + F.col("__begin")).drop("__run", "__begin")


def assign_shards(
    documents: DataFrame, topology: Topology, grown: Topology | None = None, *, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row.

    The key decides the shard (``law`` is ``key``), so repeated ids stay
    together and a null id is a key like any other. ``size`` is the text's
    UTF-8 length plus 8, a null text having none. ``slot`` numbers the rows of
    a shard from 0. ``grown_shard`` is the shard under the ``grown`` topology,
    null without one. Other columns are ignored.
    """
    key = F.coalesce(F.col(doc_id).cast("string"), F.lit("null"))
    body = F.encode(F.coalesce(text, F.lit("")), "utf-8")
    rows = documents.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, topology).cast("int").alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None)).cast("int").alias("grown_shard"),
    )
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return with_slots(rows, "shard", ["doc_id", "size", "text_crc32"]).select(*columns)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents over 24 shards in 3 regions, and where they go with a 25th shard."""
    return assign_shards(read_table(spark, data_dir, "documents"), even_topology(24), even_topology(25))
