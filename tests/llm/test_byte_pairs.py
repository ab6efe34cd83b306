"""Token ids against the tiktoken library, and exact round trips."""

import hashlib
import os
import random

import pytest
import tiktoken

from visitflow.llm.byte_pairs import PATTERN, BytePairCodec, encode_documents, encoded_documents, read_ranks
from visitflow.sources.tables import read_table

RANKS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS_FILE), special_tokens={})


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_same_ids_as_the_library(name):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))
    codec = BytePairCodec(ranks)
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    alphabets = [" \n\t\r\x0b\x1c\x1f\x85\xa0 　a'", "abcdefghijklmnopqrst  ", "aeéèüß '’sz12½٣", "漢字かな🙂👍🏽 ‍", "=-_*#. \n", "thenigo "]
    for _ in range(4000):
        text = "".join(rng.choice(rng.choice(alphabets) if rng.random() < 0.1 else alphabets[_ % 6]) for _ in range(rng.randrange(40)))
        ids = codec.encode(text)
        assert ids.tolist() == library.encode_ordinary(text), repr(text)
        assert codec.decode(ids) == text.encode()


def test_long_pieces_take_linear_work():
    codec = BytePairCodec(read_ranks(RANKS_FILE))
    for text in ("a" * 300_000, "=-" * 100_000, "ab" * 100_000 + " " * 50_000):
        assert codec.decode(codec.encode(text)) == text.encode()


def expected(rows, library):
    out = []
    for doc, text in rows:
        ids = library.encode_ordinary(text or "")
        digests = [hashlib.sha256(x).hexdigest() for x in (",".join(map(str, ids)).encode(), (text or "").encode())]
        out.append((doc, len(ids), *digests))
    return sorted(out)


def test_documents(spark, sf001, library):
    rows = [tuple(r) for r in read_table(spark, sf001, "documents").select("doc_id", "text").collect()]
    assert sorted(map(tuple, encode_documents(spark, sf001).collect())) == expected(rows, library)


def test_odd_rows(spark, library):
    rows = [(1, None), (1, ""), (2, "<|endoftext|> x"), (2, "<|endoftext|> x"), (3, " \n \n ")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as token_ids", "'y' as decoded")
    assert sorted(map(tuple, encoded_documents(df, RANKS_FILE).collect())) == expected(rows, library)
    assert encoded_documents(df.limit(0), RANKS_FILE).count() == 0


def test_merging_looks_up_changed_pairs_only():
    """A merge changes the pairs beside it; the others keep their ranks."""

    class Counted(dict):
        looked_up = 0

        def get(self, *key):
            Counted.looked_up += 1
            return super().get(*key)

    codec = BytePairCodec(Counted({b"a": 0, b"b": 1, b"ab": 2, b"abab": 3}))
    Counted.looked_up = 0
    assert codec._merged(b"ab" * 40 + b"a") == [3] * 20 + [0]
    assert Counted.looked_up < 81 * 3


def test_long_pieces_match_the_library(library):
    codec = BytePairCodec(read_ranks(RANKS_FILE))
    rng = random.Random(5)
    for length in range(30, 400, 5):
        for letters in ("thenigo", "éèaü", "漢字かな", "=-_*#"):
            text = "".join(rng.choice(letters) for _ in range(length))
            assert codec.encode(text).tolist() == library.encode_ordinary(text)


def test_workers_hold_only_what_they_need():
    """Words are remembered without the marks around them, and short texts need no automaton."""
    codec = BytePairCodec(read_ranks(RANKS_FILE))
    text = "word (word) word, word. word; word: word!"
    assert codec.decode(codec.encode(text)) == text.encode()
    assert set(codec.after_space) == {"word", "("}
    assert "matches" not in vars(codec)
