"""Tokens per section against the offsets that the tiktoken library gives."""

import os

import numpy as np
import pytest
import tiktoken

from visitflow.llm.byte_pairs import PATTERN, read_ranks
from visitflow.llm.token_counts import count_line_tokens, section_token_counts
from visitflow.sources.tables import read_table

RANKS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def by_byte(text, starts, rule):
    """Walk over the tokens and ask each of their bytes for its section."""
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS_FILE), special_tokens={})
    owner = [max(k for k, s in enumerate(starts) if s <= i) for i, c in enumerate(text) for _ in c.encode()]
    counts, at = [0] * len(starts), 0
    for token in library.encode_ordinary(text):
        own = owner[at : at + len(library.decode_single_token_bytes(token))]
        at += len(own)
        counts[{"start": own[0], "end": own[-1], "most": max(sorted(set(own)), key=own.count)}[rule]] += 1
    return counts


TEXTS = [None, "", "\n", "one\ntwo three\n\n\n  four", "été 漢字\n🙂🙂 x", "a   \n\n b", "abcdefgh internationally"]


@pytest.mark.parametrize("rule", ["start", "end", "most"])
@pytest.mark.parametrize("every", [None, 3])
def test_rules(spark, rule, every):
    def starts(text):
        if every:
            return np.arange(0, max(1, len(text)), every)
        return np.array([0] + [i + 1 for i, c in enumerate(text[:-1]) if c == "\n"])

    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, section string")
    got = section_token_counts(df, RANKS_FILE, rule=rule, **({"sections": starts} if every else {}))
    want = [(i, k, n) for i, t in enumerate(TEXTS) for k, n in enumerate(by_byte(t or "", starts(t or "").tolist(), rule))]
    assert sorted((r.doc_id, r.section, r.n_tokens) for r in got.collect()) == want


def test_documents(spark, sf0001):
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS_FILE), special_tokens={})
    got = count_line_tokens(spark, sf0001).groupBy("doc_id").agg({"n_tokens": "sum", "n_chars": "sum", "section": "count"}).toPandas()
    got = {r["doc_id"]: (r["sum(n_tokens)"], r["sum(n_chars)"], r["count(section)"]) for _, r in got.iterrows()}
    for r in read_table(spark, sf0001, "documents").collect():
        text = r.text or ""
        assert got[r.doc_id] == (len(library.encode_ordinary(text)), len(text), text[:-1].count("\n") + 1)


def test_empty_table_and_unknown_rule(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert section_token_counts(df, RANKS_FILE).count() == 0
    with pytest.raises(ValueError):
        section_token_counts(df, RANKS_FILE, rule="half")
