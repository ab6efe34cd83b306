"""Byte-level BPE: whole texts to token ids and back.

Each piece of the split pattern is encoded by itself. A short piece, as most
words are, is merged pair by pair. The tokens of a long one, where that would
take quadratic work, are found by backtracking: take the longest vocabulary
entry at each position, and shorten it, or the one before, until every two
neighbours are what merging their bytes would give. Such a sequence is the one
that the merges produce, and each position is left at most once.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.sources.tables import read_table

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Up to here Python and the pattern agree on what a letter is, whatever their Unicode versions.
LAST_PLAIN_LETTER = "\u024f"

# Entries that each memo of a worker may hold before it is emptied; some 100 MB.
MEMO_ENTRIES = 500_000
# Longer strings are not remembered.
MEMO_CHARS = 64
# Pieces of up to so many bytes are merged pair by pair.
MERGED_BYTES = 40
# Texts that are encoded before their ids are handed on.
TEXTS_AT_ONCE = 500

# A space between white space, or after it at the end: only there can a split
# at spaces differ from the pattern's.
_AMBIGUOUS_SPACE = re.compile(r" (?<=[\s\x1c-\x1f] )(?![^\s\x1c-\x1f])")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: base64 bytes and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Memo(dict):
    """Token ids, as bytes, of strings after ``prefix``; those that are one short piece are remembered."""

    def __init__(self, codec: BytePairCodec, prefix: str = "") -> None:
        self.codec = codec
        self.prefix = prefix

    def __missing__(self, part: str) -> bytes:
        text = self.prefix + part
        if not (part.isalpha() and max(part) <= LAST_PLAIN_LETTER):
            pieces = self.codec.split(text)
            if len(pieces) != 1:  # a word and a full stop, say, each of which is known from elsewhere
                return self.codec.encode_pieces(pieces)
        ids = array("i", self.codec.encode_piece(text.encode())).tobytes()
        if len(part) <= MEMO_CHARS:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[part] = ids
        return ids


class BytePairCodec:
    """Encodes and decodes with one vocabulary of byte strings and ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks = ranks
        self.pattern = pattern
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.longest = max(map(len, ranks), default=0)
        self.neighbours: dict[tuple[int | None, int], bool] = {}
        self.at_start = _Memo(self)
        self.after_space = _Memo(self, " ")

    def __reduce__(self):
        return BytePairCodec, (self.ranks, self.pattern)

    @cached_property
    def matches(self) -> ahocorasick.Automaton:
        """Finds vocabulary entries in long pieces; built when the first one comes."""
        matches = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            matches.add_word(token.decode("latin-1"), rank)
        matches.make_automaton()
        return matches

    def _merged(self, piece: bytes) -> list[int]:
        """Tokens of a short piece by merging the lowest-ranked pair again and again."""
        rank_of, none = self.ranks.get, float("inf")
        edges = list(range(len(piece) + 1))
        pairs = [rank_of(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (rank := min(pairs)) != none:
            i = pairs.index(rank)
            # Only the pairs on both sides of the merged one change.
            del edges[i + 1], pairs[i]
            if i:
                pairs[i - 1] = rank_of(piece[edges[i - 1] : edges[i + 1]], none)
            if i < len(pairs):
                pairs[i] = rank_of(piece[edges[i] : edges[i + 2]], none)
        return [self.ranks[piece[i:j]] for i, j in zip(edges, edges[1:])]

    def _fit(self, left: int | None, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these tokens."""
        key = (left, right)
        known = self.neighbours.get(key)
        if known is None:
            tokens = [right] if left is None else [left, right]
            known = self._merged(b"".join(self.token_bytes[t] for t in tokens)) == tokens
            if len(self.neighbours) >= MEMO_ENTRIES:
                self.neighbours.clear()
            self.neighbours[key] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens of one piece of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(piece) <= MERGED_BYTES:
            try:
                return self._merged(piece)
            except KeyError:
                raise ValueError("the vocabulary lacks a byte of the text") from None
        text = piece.decode("latin-1")
        ranks, known, left = self.ranks, self.neighbours, None
        # Mostly the longest entries, one after the other, fit together as they are.
        longest = [rank for _, rank in self.matches.iter_long(text)]
        for right in longest:
            fits = known.get((left, right))
            if not (self._fit(left, right) if fits is None else fits):
                break
            left = right
        else:
            return longest
        # Vocabulary entries that begin at a position, shortest first; found when it is reached.
        starting: dict[int, list[tuple[int, int]]] = {}

        def entries(at: int) -> list[tuple[int, int]]:
            found = starting.get(at)
            if found is None:
                end = at + self.matches.longest_prefix(text[at : at + self.longest]) + 1
                ranked = ((e - at, ranks.get(piece[at:e])) for e in range(at + 1, end))
                found = starting[at] = [entry for entry in ranked if entry[1] is not None]
            return found

        tokens: list[tuple[int, int]] = []
        dead = bytearray(len(piece) + 1)
        at, choices = 0, entries(0)
        n = len(choices)
        taken: list[int] = []
        while at < len(piece):
            left = tokens[-1][1] if tokens else None
            while n:
                n -= 1
                length, rank = choices[n]
                if dead[at + length]:
                    continue
                fits = known.get((left, rank))
                if self._fit(left, rank) if fits is None else fits:
                    tokens.append((length, rank))
                    taken.append(n)
                    at += length
                    break
            else:
                if not tokens:
                    raise ValueError("the vocabulary lacks a byte of the text")
                dead[at] = 1
                at -= tokens.pop()[0]
                choices, n = entries(at), taken.pop()
                continue
            if at < len(piece):
                choices = entries(at)
                n = len(choices)
        return [rank for _, rank in tokens]

    def encode_pieces(self, pieces: list[str]) -> bytes:
        """Token ids, as bytes, of pieces of the split pattern."""
        return b"".join([self.after_space[p[1:]] if p[0] == " " else self.at_start[p] for p in pieces])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        if _AMBIGUOUS_SPACE.search(text):
            return np.frombuffer(self.encode_pieces(self.split(text)), dtype=np.int32)
        first, *rest = text.split(" ")
        return np.frombuffer(self.at_start[first] + b"".join(map(self.after_space.__getitem__, rest)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a whole text."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))


def broadcast_codec(spark: SparkSession, ranks_file: str) -> Broadcast:
    """Send a codec, whose size the rank file bounds, to all executors.

    Each worker rebuilds it once and keeps its memos from task to task.
    """
    return spark.sparkContext.broadcast(BytePairCodec(read_ranks(ranks_file)))


def encode_texts(df: DataFrame, ranks_file: str, *, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array column ``into``.

    Special tokens are never produced. A null text counts as empty and gives an
    empty array. All other columns and rows stay as they are; a column named
    ``into`` is replaced.
    """
    shared = broadcast_codec(df.sparkSession, ranks_file)
    kept = [c for c in df.columns if c != into]
    rows = df.select(*kept, F.coalesce(text, F.lit("")).alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in (whole.slice(i, TEXTS_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            ids = [codec.encode(t) for t in batch.column(len(kept)).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)])
            arrays = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], arrays], [*kept, into])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[: len(kept)], T.StructField(into, T.ArrayType(T.IntegerType()))]))


def decode_ids(df: DataFrame, ranks_file: str, *, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for as a binary column ``into``."""
    shared = broadcast_codec(df.sparkSession, ranks_file)

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        codec = shared.value
        return pa.array([codec.decode(row.values.to_numpy()) for row in column], pa.binary())

    return df.withColumn(into, decoded(F.coalesce(ids, F.array().cast("array<int>"))))


def encoded_documents(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the decoded bytes."""
    # The ids take the place of the text, which so travels to the encoder only once, and not back.
    encoded = encode_texts(documents.select("doc_id", "text"), ranks_file, into="text").withColumnRenamed("text", "token_ids")
    return decode_ids(encoded, ranks_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Encode and decode every document; the vocabulary defaults to the multilingual one in TOKENIZER_DIR."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encoded_documents(read_table(spark, data_dir, "documents"), ranks_file)
