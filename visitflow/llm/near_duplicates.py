"""Groups of near-duplicate texts by exact Jaccard similarity of word shingles.

Candidates come from PartEnum signatures (see ``signatures``), which miss no
similar pair. Members of a signature's group are first compared with one of
them, which joins copies in linear work. What then remains apart is compared
once more by its rarest shingles, of which two similar sets share at least
one; so a passage that many otherwise different texts share costs nothing.
Every link is decided on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.components import connected_components
from visitflow.llm.shingles import grouped, mix, shingle_sets
from visitflow.llm.signatures import SizeBands, signatures
from visitflow.llm.staging import staged
from visitflow.sources.tables import read_table

# Slots of the table that estimates how common a shingle is; 4 bytes each.
# The estimate only orders shingles, so collisions cost time, never links.
RARITY_SLOTS = 1 << 18
# Words of 64 bits in the bitmap that tells far apart sets without their shingles.
BITMAP_WORDS = 8


def _hashed(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    """Runs of rows with their ids, shingle sets, set sizes and set ids."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
        for a, b in grouped(texts):
            values, sizes = shingle_sets(texts[a:b], width)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
            end = np.cumsum(sizes)
            set_ids = mix(sums[end] - sums[end - sizes] + sizes.astype(np.uint64))
            yield batch.column(0).slice(a, b - a), values, sizes, set_ids.view(np.int64)


def _text_key() -> Column:
    """Tells the texts of one id apart, and spreads the copies of one text by their ids."""
    return F.xxhash64("doc_id", "text")


def _set_ids(documents: DataFrame, width: int) -> DataFrame:
    def run(batches):
        for ids, _, sizes, set_ids in _hashed(batches, width):
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(set_ids)], ["row", "n_shingles", "set_id"])

    rows = documents.select(F.struct("doc_id", _text_key().alias("text_key")).alias("row"), "text")
    found = rows.mapInArrow(run, "row struct<doc_id: long, text_key: long>, n_shingles long, set_id long")
    return found.select("row.*", "n_shingles", "set_id")


def _signature_rows(documents: DataFrame, width: int, percent: int) -> DataFrame:
    def run(batches):
        bands = SizeBands(percent)
        for _, values, sizes, set_ids in _hashed(batches, width):
            owner, found = signatures(values, sizes, bands)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(set_ids[owner])], ["signature", "set_id"])

    return documents.mapInArrow(run, "signature long, set_id long")


def _shingle_arrays(texts: DataFrame, width: int) -> DataFrame:
    def run(batches):
        for ids, values, sizes, _ in _hashed(batches, width):
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))], ["set_id", "shingles"])

    return texts.mapInArrow(run, "set_id long, shingles array<long>")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of set ids whose sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    smaller, larger = F.least(F.size("of_a"), F.size("of_b")), F.greatest(F.size("of_a"), F.size("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(100 * smaller >= percent * larger)
        .where(100 * both >= percent * (smaller + larger - both))
        .select("a", "b")
    )


def _text_links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of set ids whose texts are similar enough.

    Texts travel instead of their shingles, as they take far less room, and only
    where the numbers of shingles allow a link.
    """

    def run(batches):
        for batch in batches:
            a, left, right = batch.column(0).to_pylist(), batch.column(2).cast(pa.binary()), batch.column(3).cast(pa.binary())
            known: dict[int, np.ndarray] = {}
            linked = []
            for row, own in enumerate(a):
                if own not in known:
                    known[own] = shingle_sets([left[row].as_py()], width)[0]
                other = shingle_sets([right[row].as_py()], width)[0]
                both = len(np.intersect1d(known[own], other, assume_unique=True))
                linked.append(100 * both >= percent * (len(known[own]) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("set_id").alias(end), F.col("n_shingles").alias(f"n_{end}")), end)
    pairs = pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).select("a", "b")
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("set_id").alias(end), F.col("text").alias(f"text_{end}")), end)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _slot(shingles: np.ndarray) -> np.ndarray:
    return mix(shingles.view(np.uint64)) % np.uint64(RARITY_SLOTS)


def _rarity(sets: DataFrame) -> np.ndarray:
    """Number of shingles in each slot, over all given sets."""

    def run(batches):
        total = np.zeros(RARITY_SLOTS, dtype=np.int64)
        for batch in batches:
            slots = _slot(batch.column(0).flatten().to_numpy(zero_copy_only=False))
            total += np.bincount(slots.astype(np.int64), minlength=RARITY_SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    counted = sets.select("shingles").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    total = np.zeros(RARITY_SLOTS, dtype=np.uint32)
    total[found["slot"].to_numpy()] = np.minimum(found["n"].to_numpy(), np.iinfo(np.uint32).max)
    return total


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """Bits that each shingle of its slot flips: two bitmaps differ in no more bits than their sets in shingles."""
    slots = (mix(shingles.view(np.uint64)) >> np.uint64(32)) % np.uint64(64 * BITMAP_WORDS)
    odd = np.bincount(slots.astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, so many that similar sets share one, each with the set's bitmap."""
    table = sets.sparkSession.sparkContext.broadcast(_rarity(sets))

    def run(batches):
        for batch in batches:
            for row, own in enumerate(batch.column(2)):
                own = own.values.to_numpy(zero_copy_only=False)
                order = np.lexsort((own, table.value[_slot(own)]))
                needed = len(own) - -(-percent * len(own) // 100) + 1
                rare = own[order[:needed]]
                same = [batch.column(0)[row].as_py(), batch.column(1)[row].as_py(), len(own), *_bitmap(own)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rare), pa.array(len(own) - np.arange(len(rare))), *[pa.array(np.full(len(rare), v)) for v in same]], names
                )

    names = ["shingle", "n_left", "set_id", "component", "n", *[f"bits_{i}" for i in range(BITMAP_WORDS)]]
    return sets.select("set_id", "component", "shingles").mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _pairs_across(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a shingle but no component.

    The largest component of each shingle's group is never paired with itself,
    so a large group of copies meets only the few sets outside it. The first
    shingle that two sets share, in order of rarity, leaves room for no more
    common ones than either set has from there on; a pair with too little room
    at each shared shingle is no link. That rules out texts that have only a
    frequent passage in common. Sets whose bitmaps differ in more bits than
    similar sets differ in shingles are no link either, which rules out most
    copies of one text that changed too much in different places.
    """
    apart = " + ".join(f"bit_count(x.bits_{i} ^ y.bits_{i})" for i in range(BITMAP_WORDS))
    near = F.expr(f"(100 + {percent}) * ({apart}) <= (100 - {percent}) * (x.n + y.n)")
    enough = F.expr(f"(100 + {percent}) * least(x.n_left, y.n_left) >= {percent} * (x.n + y.n)")
    sizes = rows.groupBy("shingle", "component").count()
    largest = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("parts"))
    rows = rows.join(largest.where("parts > 1"), "shingle")
    few = rows.where("component != largest").alias("x")
    return (
        few.join(rows.alias("y"), F.col("x.shingle") == F.col("y.shingle"))
        .where("x.component != y.component and (y.component = y.largest or x.set_id < y.set_id)")
        .where(enough)
        .where(near)
        .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
        .distinct()
    )


def near_duplicate_components(
    documents: DataFrame, *, width: int = 5, percent: int = 80, doc_id: str | Column = "doc_id", text: str | Column = "text"
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row of ``documents``.

    Two texts are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``percent`` per cent. ``component_id``
    is the smallest id that links lead to, the row's own included.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text with fewer words than ``width`` has its word sequence as its one
    shingle. A null, empty or blank text has no shingles and is linked with
    nothing, not even its like; its component is its own id. Repeated rows
    are copies of each other and all come back. Ids may be null or shared by
    different texts. Other columns are ignored. An
    empty table gives an empty result. Sets are identified by 64-bit hashes.
    """
    documents = documents.select(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.col(text) if isinstance(text, str) else text)
    documents = documents.toDF("doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    found = staged(_set_ids(documents, width), "shingle-sets")

    group = F.expr("min(set_id) over (partition by signature)"), F.expr("max(set_id) over (partition by signature)")
    shared = staged(
        _signature_rows(documents, width, percent)
        .select("signature", "set_id", group[0].alias("first"), group[1].alias("last"))
        .where("first != last")
        .select("signature", "set_id", "first")
        .distinct(),
        "shared-signatures",
    )
    one_text = found.groupBy("set_id", "n_shingles").agg(F.min("text_key").alias("text_key")).join(shared.select("set_id").distinct(), "set_id")
    one_text = documents.withColumn("text_key", _text_key()).join(one_text, "text_key").select("set_id", "n_shingles", "text")
    texts = staged(one_text.dropDuplicates(["set_id"]), "candidate-texts")

    pairs = shared.where("set_id != first").select(F.col("first").alias("a"), F.col("set_id").alias("b")).distinct()
    links = staged(_text_links(pairs, texts, width, percent), "links")
    members = connected_components(links, "a", "b").withColumnsRenamed({"node": "set_id"})

    known = shared.join(members, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = known.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    apart = known.join(mixed, "signature", "left_semi").select("set_id", "component").distinct()
    sets = _shingle_arrays(texts.join(apart, "set_id", "left_semi").select("set_id", "text"), width)
    apart = staged(sets.join(apart, "set_id"), "sets-apart")
    rare = staged(_rare_shingles(apart, percent), "rare-shingles")
    # Further links join whole components.
    more = _links(_pairs_across(rare, percent), apart, percent)
    for end in ("a", "b"):
        more = more.join(apart.select(F.col("set_id").alias(end), F.col("component").alias(f"of_{end}")), end)
    joined = connected_components(more, "of_a", "of_b").withColumnsRenamed({"node": "part", "component": "whole"})

    found = found.join(members, "set_id", "left").withColumn("part", F.coalesce("component", "set_id")).drop("component")
    found = found.join(joined, "part", "left").withColumn("component", F.coalesce("whole", "part"))
    smallest = found.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their 4-word shingles."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"), width=4, percent=85)
