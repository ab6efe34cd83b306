"""Phrases whose words belong together, found by sorting suffixes.

The text behind every word is a suffix, of which the first ``MAX_WORDS`` words
matter. A first pass over the texts counts words and pairs of words. Pairs are
counted by hash, in a table of bounded size: where a slot stays below the least
count, so do its pairs. The second pass gives the suffixes that begin with a
possible pair, cut before the first pair that is too rare, and adds up equal
ones. All suffixes with the same first two words then go to one task, which
sorts pointers to them by multikey three-way quicksort: a partition is split by
one word into suffixes with a smaller, an equal and a greater word, and the
equal ones by their next word. What is left in an equal partition is the count
of a phrase. Partitions that hold too few suffixes for a phrase are abandoned.

Beginnings that fill more than a part of a task are spread by all their words
instead. The counts of their tasks are added up, and no partition is abandoned
before that. So no phrase can overload a task, however common it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.llm.staging import pack_rows, staged, unpack_rows
from visitflow.sources.tables import read_table

MAX_WORDS = 4
LEAST_COUNT = 30
# A phrase is part of a longer one if that has at least this share of its count, in per cent.
CONTAINED_PER_CENT = 80
PHRASES_PER_LANG = 2000

CHUNK_BYTES = 2 << 20  # text that a task turns into suffixes at a time
TASK_ROWS = 1 << 19  # suffixes that a task sorts at a time
HOT_ROWS = TASK_ROWS // 4  # suffixes with one beginning, from which on they are spread
HOT_SLOTS = 1 << 20  # beginnings are counted by hash to find these
SLOT_BITS = 26  # pairs are counted in 2 ** 26 slots, which make up 8 MB of bits
BLOCK = 1 << 12  # slots whose counts travel in one row

# Lower case for A-Z; punctuation and line ends end a piece, tabs are spaces.
BREAK, SPACE = 10, 32
BYTES = bytes(
    BREAK if b in b".,;:!?\n\v\f\r" else SPACE if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)


class Words:
    """The words of some texts of one language, by number, in order."""

    def __init__(self, texts: list[bytes], lang: str):
        data = np.frombuffer(b"\n".join(texts).translate(BYTES), np.uint8)
        inside = (data != BREAK) & (data != SPACE)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]
        encoded = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
        self.lang, self.names, self.numbers = lang, encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
        pieces = np.cumsum(data == BREAK)[starts]
        self.paired = np.append(pieces[1:] == pieces[:-1], False)[: len(starts)]  # the next word is in the same piece

    def pair_slots(self) -> np.ndarray:
        """The slot of each word and its next one, the same in all tasks."""
        names = np.array([self.lang.encode(), *self.names.to_pylist()], object)
        hashes = pd.util.hash_array(names, categorize=False)
        first = (hashes[1:] ^ hashes[0])[self.numbers]
        mixed = first * np.uint64(0x9E3779B97F4A7C15) + np.roll(hashes[1:][self.numbers], -1)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def suffixes(self, possible: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The distinct suffixes, joined by spaces, and their counts. ``possible`` has a bit for each slot."""
        slots = self.pair_slots()
        goes_on = self.paired & ((possible[slots >> 3] >> (slots & 7)) & 1).astype(bool)
        columns, inside = [self.numbers + 1], goes_on
        for i in range(1, MAX_WORDS):
            columns.append(np.where(inside, np.roll(columns[0], -i), 0))
            inside = inside & np.roll(goes_on, -i)
        columns = [c[goes_on] for c in columns]
        # Number the distinct beginnings, one word longer each time.
        group, first, counts = columns[0], None, None
        for column in columns[1:]:
            _, first, group, counts = np.unique(
                group * (len(self.names) + 1) + column, return_index=True, return_inverse=True, return_counts=True
            )
        parts = [self.names.take(pa.array(c[first] - 1, mask=c[first] == 0)) for c in columns]
        return pc.binary_join_element_wise(*parts, b" ", null_handling="skip").cast(pa.string()), counts


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of the rows ``lang, text``, by language and in chunks of bounded size."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        texts = batch.column("text").cast(pa.binary())
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = np.flatnonzero(langs.indices.to_numpy() == code)
            chunk = np.cumsum(sizes[rows]) // CHUNK_BYTES
            for part in np.split(rows, np.flatnonzero(np.diff(chunk)) + 1):
                words = Words(texts.take(pa.array(part)).to_pylist(), lang)
                if len(words.numbers):
                    yield words


def _word_and_pair_rows(most: int):
    """Task function: counts of words (``lang, word, n``) and of pairs (``block, slots, pairs``).

    A task adds up its pairs, to ``most`` at the utmost, in one byte per slot. A
    block's used slots and their counts then make up one row.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << SLOT_BITS, np.uint8)
        for words in _chunks(batches):
            slots, pairs = np.unique(words.pair_slots()[words.paired], return_counts=True)
            table[slots] = np.minimum(table[slots] + pairs, most)
            n = len(words.names)
            counts = pa.array(np.bincount(words.numbers, minlength=n))
            none = pa.nulls(n, pa.binary())
            columns = [pa.repeat(words.lang, n), words.names.cast(pa.string()), counts, pa.nulls(n, pa.int32()), none, none]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "n", "block", "slots", "pairs"])
        for first, part in enumerate(table.reshape(-1, BLOCK << 8)):
            used = np.flatnonzero(part)
            ends = np.searchsorted(used, np.arange(0, len(part) + 1, BLOCK)).astype(np.int32)
            slots = pa.Array.from_buffers(pa.binary(), 256, [None, pa.py_buffer(ends * 2), pa.py_buffer((used % BLOCK).astype("<u2"))])
            pairs = pa.Array.from_buffers(pa.binary(), 256, [None, pa.py_buffer(ends), pa.py_buffer(part[used])])
            none, blocks = pa.nulls(256, pa.string()), pa.array(np.arange(256, dtype=np.int32) + (first << 8))
            columns = [none, none, pa.nulls(256, pa.int64()), blocks, slots, pairs]
            batch = pa.RecordBatch.from_arrays(columns, names=["lang", "word", "n", "block", "slots", "pairs"])
            if len(used):
                yield batch.filter(pa.array(np.diff(ends) > 0))

    return rows


def _full_slots(least: int):
    """Task function: a bit for each slot of the task's blocks, set if it holds at least ``least`` pairs."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, slots, pairs in zip(*(column.to_pylist() for column in batch.columns)):
                total = sums.setdefault(block, np.zeros(BLOCK, np.uint8))
                at = np.frombuffer(slots, "<u2")
                total[at] = np.minimum(total[at].astype(np.uint16) + np.frombuffer(pairs, np.uint8), least)
        bits = [np.packbits(total >= least, bitorder="little").tobytes() for total in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(bits, pa.binary())], names=["block", "bits"])

    return rows


def _slot_bits(counts: DataFrame, least: int) -> np.ndarray:
    """A bit for each slot that holds at least ``least`` pairs, 8 MB at most."""
    blocks = counts.where(F.col("block").isNotNull()).select("block", "slots", "pairs").repartition("block")
    found = blocks.mapInArrow(_full_slots(least), "block int, bits binary").toArrow()
    possible = np.zeros(((1 << SLOT_BITS) // BLOCK, BLOCK // 8), np.uint8)
    for block, bits in zip(found["block"].to_pylist(), found["bits"].to_pylist()):
        possible[block] = np.frombuffer(bits, np.uint8)
    return possible.reshape(-1)


def _suffix_rows(possible):
    """Task function: ``lang, suffix, n``, by the broadcast bits of the possible pairs."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _chunks(batches):
            suffixes, counts = words.suffixes(possible.value)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(words.lang, len(suffixes)), suffixes, pa.array(counts, pa.int64())], names=["lang", "suffix", "n"]
            )

    return rows


def quicksort_counts(keys: list[np.ndarray], weights: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Counts of all beginnings with two or more words that weigh at least ``least``.

    ``keys`` holds one column of numbers for the language and for each word, 0
    behind the end. Returns (a row with that beginning, its words, its weight).
    """
    found = []
    stack = [(np.arange(len(weights)), 0)]
    while stack:
        pointers, depth = stack.pop()
        if weights[pointers].sum() < least:
            continue
        column = keys[depth][pointers]
        pivot = column[len(column) // 2]
        equal = column == pivot
        same = pointers[equal]
        if len(same) < len(pointers):
            smaller = column < pivot
            stack.append((pointers[smaller], depth))
            stack.append((pointers[~(smaller | equal)], depth))
        if pivot == 0:
            continue
        if depth >= 2:
            count = int(weights[same].sum())
            if count < least:
                continue
            found.append((int(same[0]), depth, count))
        if depth + 1 < len(keys):
            stack.append((same, depth + 1))
    return found


def _sorted_counts(rows: pa.Table, least: int) -> pa.RecordBatch:
    split = pc.split_pattern(rows["suffix"].combine_chunks(), " ")
    offsets = split.offsets.to_numpy()
    words = split.flatten().dictionary_encode().indices.to_numpy()
    lengths = np.diff(offsets)
    keys = [rows["lang"].combine_chunks().dictionary_encode().indices.to_numpy() + 1]
    for i in range(MAX_WORDS):
        at = np.minimum(offsets[:-1] - offsets[0] + i, len(words) - 1)
        keys.append(np.where(lengths > i, words[at] + 1, 0))
    found = np.array(quicksort_counts(keys, rows["n"].to_numpy(), least), np.int64).reshape(-1, 3)
    taken = rows.take(pa.array(found[:, 0]))
    return pa.RecordBatch.from_arrays(
        [taken["lang"].combine_chunks(), taken["suffix"].combine_chunks(), pa.array(found[:, 1], pa.int32()), pa.array(found[:, 2])],
        names=["lang", "suffix", "words", "n"],
    )


def _packed_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: the rows ``lang, suffix, n, spread, task``, all those for one task in one compressed row."""

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        task = rows["task"].to_numpy()
        order = np.argsort(task, kind="stable")
        tasks, starts = np.unique(task[order], return_index=True)
        rows = rows.drop_columns("task").set_column(0, "lang", rows["lang"].combine_chunks().dictionary_encode()).take(pa.array(order)).combine_chunks()
        parts = [pack_rows(rows.slice(a, b - a)) for a, b in zip(starts, np.append(starts[1:], len(order)))]
        return pa.RecordBatch.from_arrays([pa.array(tasks, pa.int32()), pa.array(parts, pa.binary())], names=["task", "rows"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= TASK_ROWS * 2:
            yield packed(held)
            held, size = [], 0
    if size:
        yield packed(held)


def _unpacked_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch.column("rows"):
            rows = unpack_rows(packed)
            yield from rows.set_column(0, "lang", rows["lang"].cast(pa.string())).combine_chunks().to_batches()


def _count_phrases(least_count: int):
    """Task function: counts of the phrases that begin the task's suffixes.

    Suffixes that are spread over tasks, or do not fit into one sort, give
    partial counts, however small.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[pa.RecordBatch]] = {False: [], True: []}
        full = False
        for batch in batches:
            for spread, rows in held.items():
                rows.append(batch.filter(pc.equal(batch.column("spread"), spread)))
                if sum(b.num_rows for b in rows) >= TASK_ROWS * 2:
                    yield _sorted_counts(pa.Table.from_batches(rows), 1)
                    rows.clear()
                    full = True
        for spread, rows in held.items():
            if sum(b.num_rows for b in rows):
                yield _sorted_counts(pa.Table.from_batches(rows), 1 if spread or full else least_count)

    return count


def _first_words(text: Column, n: int | Column) -> Column:
    return F.call_function("substring_index", text, F.lit(" "), F.lit(n) if isinstance(n, int) else n)


def phrase_counts(suffixes: DataFrame, least_count: int) -> DataFrame:
    """``lang, phrase, n`` of all phrases of 2 to ``MAX_WORDS`` words with at least ``least_count`` occurrences."""
    start = F.xxhash64("lang", _first_words(F.col("suffix"), 2))
    rows = suffixes.withColumn("_slot", F.pmod(start, F.lit(HOT_SLOTS)))
    slots = rows.groupBy("_slot").agg(F.count("*").alias("_rows")).where(F.col("_rows") > HOT_ROWS)
    rows = rows.join(F.broadcast(slots), "_slot", "left").withColumn("spread", F.col("_rows").isNotNull())
    tasks = suffixes.count() // TASK_ROWS + 1
    route = F.when(F.col("spread"), F.xxhash64("lang", "suffix")).otherwise(start)
    routed = rows.select("lang", "suffix", "n", "spread", F.pmod(route, F.lit(tasks)).cast("int").alias("task"))
    routed = routed.mapInArrow(_packed_suffixes, "task int, rows binary").repartitionById(tasks, "task")
    count = _count_phrases(least_count)
    counts = routed.mapInArrow(lambda batches: count(_unpacked_suffixes(batches)), "lang string, suffix string, words int, n long")
    phrase = _first_words(F.col("suffix"), F.col("words"))
    return counts.groupBy("lang", phrase.alias("phrase")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _lowest_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with the counts ``l`` and ``r`` around its lowest-scoring cut, and that score."""
    words = F.split("phrase", " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cuts = cuts.withColumn("left", _first_words(F.col("phrase"), F.col("k")))
    cuts = cuts.withColumn("right", F.substr("phrase", F.length("left") + 2))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("CAST(a AS DECIMAL(20,0)) * 2000000 div (CAST(l AS DECIMAL(20,0)) + r)").alias("score")
    lowest = F.min(F.struct(score, "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, *, least_count: int = LEAST_COUNT, most: int = PHRASES_PER_LANG) -> DataFrame:
    """The ``most`` best phrases of each language of ``docs`` (columns ``lang`` and ``text``).

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase's count, those
    of the two parts around its weakest cut, the words of the language, and how
    much of its parts' use the phrase makes up, in millionths. Phrases that mostly
    occur inside a longer one are left out. A missing language is ``und``; a
    missing or empty text has no words; repeated rows count each time; an empty
    table gives no rows. Long texts are used whole.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    full = min(least_count, 255)  # a slot holds one byte
    counted = "lang string, word string, n long, block int, slots binary, pairs binary"
    counts = staged(texts.mapInArrow(_word_and_pair_rows(full), counted), "counts")
    words = counts.where("word IS NOT NULL").groupBy("lang", F.col("word").alias("phrase")).agg(F.sum("n").alias("n"))
    words = staged(words, "words")
    possible = docs.sparkSession.sparkContext.broadcast(_slot_bits(counts, full))
    suffixes = staged(texts.mapInArrow(_suffix_rows(possible), "lang string, suffix string, n long"), "suffixes")
    phrases = staged(phrase_counts(suffixes, least_count), "phrases")
    candidates = phrases.withColumnRenamed("n", "a")

    # The longer candidates' parts, each with the greatest count around it.
    parts = F.split("phrase", " ")
    size = F.size(parts)
    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda w: F.transform(F.sequence(F.lit(1), size - w + 1), lambda i: F.array_join(F.slice(parts, i, w), " "))))
    around = phrases.where(size > 2).select("lang", F.explode(spans).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    contained = F.col("around") * 100 >= F.col("a") * CONTAINED_PER_CENT
    free = candidates.join(around, ["lang", "phrase"], "left").where(~F.coalesce(contained, F.lit(False))).drop("around")

    counts = phrases.unionByName(words.where(F.col("n") >= least_count))
    scored = _lowest_cuts(free, counts)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
