"""Scores of whole texts by context-tree weighting over bytes.

The next byte is predicted bit by bit. For every context of up to DEPTH bytes
and every bit position, Krichevsky-Trofimov estimates of all context lengths
are mixed with the weights that the training texts give them, which is the
context-tree weighting of the whole corpus. A word-count model is computed
beside it as a base to compare with.

Texts are gathered into blocks. A block asks for the distinct words and byte
contexts that it holds, the counts of all blocks are combined by key, and the
answers meet the block's texts again. So neither the vocabulary nor the tree
has to fit into one place, and a word that is everywhere costs one key a block.
Keys travel in parts of many keys each, sorted and compressed, as there are
almost as many of them as bytes of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.shingles import grouped, mix, word_hashes
from visitflow.llm.staging import pack_rows, staged, unpack_rows
from visitflow.sources.tables import read_table

# Context length in bytes. A context, its next byte and a flag share 64 bits, so
# 6 is the most; each further byte triples the contexts that blocks ask for.
DEPTH = 5
# Bytes of text in a block, at most by one text more. Larger blocks ask for less in all but fill their task.
BLOCK_BYTES = 16 << 20
# Keys are dealt into so many parts at least, and into more where there are more blocks.
LEAST_PARTS = 32

WORD, BYTES = 0, 1
# What the estimator adds to the counts of zeros and of ones.
_HALF = 0.5


def byte_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the DEPTH bytes before it as one number, and how many per text.

    A text begins after zero bytes and ends with one, which is predicted too.
    """
    raw = np.frombuffer(b"".join(bytes(DEPTH) + t + b"\0" for t in texts), dtype=np.uint8).astype(np.uint64)
    keys = np.zeros(max(0, len(raw) - DEPTH), dtype=np.uint64)
    for j in range(DEPTH + 1):
        keys = (keys << np.uint64(8)) | raw[j : j + len(keys)]
    sizes = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    start = np.cumsum(sizes + DEPTH) - sizes - DEPTH
    return keys[np.repeat(start - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())], sizes


def _counted(keys: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs in training texts."""
    found, counts = np.unique((keys << np.uint64(1)) | train.astype(np.uint64), return_counts=True)
    return found, counts


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(arrays) for arrays in zip(*parts))
    counts[keys & np.uint64(1) == 0] = 0
    keys >>= np.uint64(1)
    order = np.argsort(keys, kind="stable")  # quick on the sorted runs of the parts
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    hashes, sizes = word_hashes(texts)
    return hashes >> np.uint64(1), sizes


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers of 8 bytes, all first bytes first, so that equal ones lie together and compress well."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int, dtype: type) -> np.ndarray:
    planes = pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, n).T).view(dtype).reshape(n)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys, by their differences."""
    return _packed(np.diff(keys, prepend=0))


def _unpacked_keys(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(_unpacked(data, n, np.int64))


def _parts_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of each key. Keys that differ in their last two bytes only stay together."""
    return (mix(keys.astype(np.uint64) >> np.uint64(16)) % np.uint64(parts)).astype(np.int64)


def block_requests(texts: list[bytes], train: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The distinct keys of a block with their counts in its training texts, part by part.

    Words have the parts from 0 on, byte contexts those from ``parts`` on.
    """
    counted: dict[int, list] = {WORD: [], BYTES: []}
    for a, b in grouped(texts):
        for kind, keys_of in ((WORD, _word_keys), (BYTES, byte_keys)):
            keys, sizes = keys_of(texts[a:b])
            counted[kind].append(_counted(keys, np.repeat(train[a:b], sizes)))
    for kind, found in counted.items():
        if found:
            keys, counts = _merged(found)
            part = _parts_of(keys, parts)
            order = np.argsort(part, kind="stable")
            used, starts = np.unique(part[order], return_index=True)
            for p, places in zip(used.tolist(), np.split(order, starts[1:])):
                yield kind * parts + p, keys[places].astype(np.int64), counts[places]


def _blocks(parts: int, block_bytes: int):
    """Task function: each block's texts in one row, and one row for each part of its keys."""

    def rows_of(block: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        rows = [(None, None, None, None, pack_rows(table))]
        for part, keys, counts in block_requests(table["body"].to_pylist(), table["train"].to_numpy(), parts):
            rows.append((part, len(keys), _packed_keys(keys), _packed(counts), None))
        columns = [pa.repeat(pa.scalar(block, pa.int64()), len(rows))]
        columns += [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))]
        return pa.RecordBatch.from_arrays(columns, names=["block", "part", "n_keys", "keys", "counts", "texts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column("body")).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = before = 0
            while start < batch.num_rows:
                end = min(int(np.searchsorted(ends, before + block_bytes - size)) + 1, batch.num_rows)
                held.append(batch.slice(start, end - start))
                size += int(ends[end - 1]) - before
                start, before = end, int(ends[end - 1])
                if size >= block_bytes:
                    yield rows_of(block, held)
                    block, held, size = block + 1, [], 0
        if held:
            yield rows_of(block, held)

    return run


def _totals(group: pa.Table) -> pa.Table:
    """The distinct keys of a part with their counts in all training texts."""
    sizes = group["n_keys"].to_pylist()
    keys = np.concatenate([_unpacked_keys(k, n) for k, n in zip(group["keys"].to_pylist(), sizes)])
    counts = np.concatenate([_unpacked(c, n, np.int64) for c, n in zip(group["counts"].to_pylist(), sizes)])
    known, place = np.unique(keys, return_inverse=True)
    n = np.bincount(place, weights=counts, minlength=len(known)).astype(np.int64)
    return pa.table({"part": pa.repeat(group["part"][0], len(known)), "key": known, "n": n})


def _answers(asked: pa.Table, known: pa.Table) -> pa.Table:
    """The values of the keys that each block asked for, in their order."""
    key, value = known["key"].to_numpy(), known["value"].to_numpy()
    order = np.argsort(key)
    key, value = key[order], value[order]
    keys = map(_unpacked_keys, asked["keys"].to_pylist(), asked["n_keys"].to_pylist())
    values = [_packed(value[np.searchsorted(key, k)]) for k in keys]
    return asked.select(["block", "part", "n_keys", "keys"]).append_column("answers", pa.array(values, pa.binary()))


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to a sequence with these counts."""
    return _log_gamma(zeros + _HALF) + _log_gamma(ones + _HALF) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after a shift by 6, exact to about 1e-10."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def tree_probabilities(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each key after the bytes before it.

    ``keys`` are the distinct keys with one byte right before the last in
    common, so the tree below that byte is whole. Each bit position has a tree
    of its own.
    """
    keys = keys.astype(np.int64)
    byte, context = keys & 255, keys >> 8
    return sum((np.log10(_bit_chance(context, byte, counts, bit)) for bit in range(8)), np.zeros(len(keys)))


def _bit_chance(context: np.ndarray, byte: np.ndarray, counts: np.ndarray, position: int) -> np.ndarray:
    """Probability of one bit of each byte after its higher bits and its context."""
    node = (1 << position) | (byte >> (8 - position))
    bit = (byte >> (7 - position)) & 1
    below, chance = None, None
    for depth in range(DEPTH, 0, -1):
        # A context keeps its last bytes; a node is a context with the bits so far.
        known, place = np.unique(((context & ((1 << 8 * depth) - 1)) << 8) | node, return_inverse=True)
        ones = np.bincount(place, weights=bit * counts, minlength=len(known))
        total = np.bincount(place, weights=counts, minlength=len(known))
        alone = _log_kt(total - ones, ones)
        estimate = (np.where(bit == 1, ones[place], (total - ones)[place]) + _HALF) / (total[place] + 1)
        if below is None:
            weighted, chance = alone, estimate
        else:
            longer, deep = below
            parent = np.searchsorted(known, (((longer >> 8) & ((1 << 8 * depth) - 1)) << 8) | (longer & 255))
            children = np.bincount(parent, weights=deep, minlength=len(known))
            weighted = np.logaddexp(alone, children) - np.log(2)
            own = np.exp(alone - np.log(2) - weighted)[place]
            chance = own * estimate + (1 - own) * chance
        below = known, weighted
    return chance


def _model(group: pa.Table) -> pa.Table:
    keys, counts = group["key"].to_numpy(), group["n"].to_numpy()
    return pa.table({"part": group["part"], "key": keys, "value": tree_probabilities(keys, counts)})


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights=values, minlength=len(sizes))


def language_model_scores(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return one row per document with its scores.

    Columns: ``doc_id``; ``held_out``, true if crc32 of the id's text modulo 7
    is 2, and then nothing is learnt from the row; ``n_tokens`` (words and one
    end); ``n_known`` (those that occur in training); ``train_tokens``;
    ``base_score`` (log10 probability by smoothed word counts) and ``score``
    (log10 probability by the context tree). A-Z count as lower case. A null
    text counts as empty. Repeated rows are learnt from and scored each by
    itself; other columns are ignored.
    """
    body = F.encode(F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "utf-8")
    held_out = F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 7 == 2
    n_bytes = documents.agg(F.sum(F.octet_length(text)), F.sum((~held_out).cast("long"))).first()
    parts = max(LEAST_PARTS, (n_bytes[0] or 0) // BLOCK_BYTES)
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), (~held_out).alias("train"), body.alias("body"))
    blocks = "block long, part int, n_keys int, keys binary, counts binary, texts binary"
    blocks = staged(rows.mapInArrow(_blocks(parts, BLOCK_BYTES), blocks), "model-blocks")
    asked = blocks.where("part IS NOT NULL").drop("texts")

    def totals(own: Column) -> DataFrame:
        return asked.where(own).groupBy("part").applyInArrow(_totals, "part int, key long, n long")

    words = staged(totals(F.col("part") < parts), "model-words")
    ends = n_bytes[1] or 0
    total, distinct = words.where("n > 0").agg(F.sum("n"), F.count(F.lit(1))).first()
    train_tokens, distinct = (total or 0) + ends, distinct + (ends > 0)
    # The byte before the last one parts the tree into subtrees.
    subtree = F.shiftright("key", 8).bitwiseAND(F.lit(255))
    tree = totals(F.col("part") >= parts).groupBy(subtree).applyInArrow(_model, "part int, key long, value double")
    values = words.select("part", "key", F.col("n").cast("double").alias("value")).union(tree)
    answers = asked.drop("counts").groupBy("part").cogroup(values.groupBy("part")).applyInArrow(
        _answers, "block long, part int, n_keys int, keys binary, answers binary"
    )

    base = np.log10(train_tokens + distinct + 1)

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        table = unpack_rows(block["texts"][0])
        texts = table["body"].to_pylist()
        look_up = {}
        for kind, own in ((WORD, pc.less(known["part"], parts)), (BYTES, pc.greater_equal(known["part"], parts))):
            found = known.filter(own)
            sizes = found["n_keys"].to_pylist()
            none = np.empty(0, np.int64)
            key = np.concatenate([none, *map(_unpacked_keys, found["keys"].to_pylist(), sizes)])
            value = np.concatenate([none, *(_unpacked(v, n, np.float64) for v, n in zip(found["answers"].to_pylist(), sizes))])
            order = np.argsort(key)
            look_up[kind] = key[order], value[order]
        columns: list[list[np.ndarray]] = [[], [], [], []]
        for a, b in grouped(texts):
            keys, sizes = _word_keys(texts[a:b])
            count = look_up[WORD][1][np.searchsorted(look_up[WORD][0], keys.astype(np.int64))]
            columns[0].append(sizes + 1)
            columns[1].append(_sums(count > 0, sizes).astype(np.int64) + (ends > 0))
            columns[2].append(_sums(np.log10(count + 1), sizes) + np.log10(ends + 1) - (sizes + 1) * base)
            keys, sizes = byte_keys(texts[a:b])
            columns[3].append(_sums(look_up[BYTES][1][np.searchsorted(look_up[BYTES][0], keys.astype(np.int64))], sizes))
        n_tokens, n_known, base_score, tree_score = (np.concatenate(c) for c in columns)
        return pa.table({
            "doc_id": table["doc_id"], "held_out": ~table["train"].to_numpy(), "n_tokens": n_tokens, "n_known": n_known,
            "train_tokens": np.full(len(texts), train_tokens), "base_score": base_score, "score": tree_score,
        })

    texts = blocks.where("texts IS NOT NULL").select("block", "texts")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return language_model_scores(read_table(spark, data_dir, "documents"))
