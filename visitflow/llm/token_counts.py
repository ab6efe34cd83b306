"""Tokens of each section of a document, from one encoding of the whole text.

Counting sections one by one would encode their edges differently from the
text that a model is trained on. Here the whole text is encoded once, the
character span of every token is laid over the spans of the sections, and a
token that crosses a boundary goes to one section by a stated rule.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.byte_pairs import broadcast_codec
from visitflow.sources.tables import read_table

# Who gets a token that crosses a boundary: the section where it starts, the
# one where it ends, or the one that holds most of its bytes (the first of equals).
RULES = ("start", "end", "most")


def line_starts(text: str) -> np.ndarray:
    """Character positions where lines begin; a line owns its line break."""
    code_points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    starts = np.flatnonzero(code_points[:-1] == 10) + 1
    return np.concatenate([np.zeros(1, np.int64), starts])


def attribute(token_bytes: np.ndarray, section_bytes: np.ndarray, rule: str) -> np.ndarray:
    """Number of tokens per section, given where each token and each section begins.

    Both arrays ascend from 0 and end with the length of the text, all in bytes.
    """
    begin, end = token_bytes[:-1], token_bytes[1:]
    first = np.searchsorted(section_bytes[:-1], begin, side="right") - 1
    last = np.searchsorted(section_bytes[:-1], end - 1, side="right") - 1
    if rule == "start":
        owner = first
    elif rule == "end":
        owner = last
    else:
        owner = first.copy()
        for i in np.flatnonzero(first != last):
            edges = np.clip(section_bytes[first[i] : last[i] + 2], begin[i], end[i])
            owner[i] += np.diff(edges).argmax()
    return np.bincount(owner, minlength=len(section_bytes) - 1)


def section_token_counts(
    documents: DataFrame,
    ranks_file: str,
    *,
    sections: Callable[[str], np.ndarray] = line_starts,
    rule: str = "start",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id, section, start_char, n_chars, n_tokens``, one row per section.

    ``sections`` gives the ascending start positions of a text's sections, the
    first of them 0; by default lines are sections. The counts of a document
    add up to the tokens of its whole text. A null or empty text is one section
    without characters and tokens. Repeated rows are counted each by itself;
    other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}; use one of {', '.join(RULES)}")
    shared = broadcast_codec(documents.sparkSession, ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        length = np.zeros(max(codec.token_bytes) + 1, dtype=np.int64)
        for rank, token in codec.token_bytes.items():
            length[rank] = len(token)
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            for row, body in enumerate(batch.column(1).to_pylist()):
                starts = sections(body)
                raw = np.frombuffer(body.encode(), dtype=np.uint8)
                # Byte position of every character, and of the end.
                at = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
                tokens = np.concatenate([np.zeros(1, np.int64), np.cumsum(length[codec.encode(body)])])
                edges = np.append(starts, len(at) - 1)
                cells = (np.full(len(starts), row), np.arange(len(starts)), starts, np.diff(edges), attribute(tokens, at[edges], rule))
                for column, cell in zip(columns, cells):
                    column.append(cell)
            if batch.num_rows:
                rows, *rest = (np.concatenate(c).astype(np.int64) for c in columns)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), *map(pa.array, rest)],
                    ["doc_id", "section", "start_char", "n_chars", "n_tokens"],
                )

    return documents.select(F.col(doc_id).cast("long"), F.coalesce(text, F.lit(""))).mapInArrow(
        run, "doc_id long, section long, start_char long, n_chars long, n_tokens long"
    )


def count_line_tokens(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Tokens of every line of every document; the vocabulary defaults to the multilingual one in TOKENIZER_DIR."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return section_token_counts(read_table(spark, data_dir, "documents"), ranks_file)
