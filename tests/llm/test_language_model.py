"""Scores against direct computations of both models."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from visitflow.llm import language_model
from visitflow.llm.language_model import DEPTH, language_model_scores, score_texts
from visitflow.sources.tables import read_table


def held(doc):
    return zlib.crc32(str(doc).encode()) % 7 == 2


def base(rows):
    words = {i: (t or "").encode().lower().split() for i, (_, t) in enumerate(rows)}
    count = Counter(w for i, (d, _) in enumerate(rows) if not held(d) for w in [*words[i], None])
    total, kinds = sum(count.values()), len(count)
    return sorted(
        (d, held(d), len(words[i]) + 1, sum(count[w] > 0 for w in [*words[i], None]), total, round(sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in [*words[i], None]), 6))
        for i, (d, _) in enumerate(rows)
    )


def tree_score(train, text):
    """Context-tree weighting by plain recursion over the contexts of each bit."""
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for t in train:
        raw = bytes(DEPTH) + t + b"\0"
        for i in range(DEPTH, len(raw)):
            for j in range(8):
                for d in range(1, DEPTH + 1):
                    node = (raw[i - d : i], (1 << j) | raw[i] >> (8 - j))
                    counts[node][raw[i] >> (7 - j) & 1] += 1
                    if d > 1:
                        children[(raw[i - d + 1 : i], node[1])].add(node)
    kt = lambda a, b: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def weighted(node):
        alone = kt(*counts[node])
        if len(node[0]) == DEPTH:
            return alone
        deep = sum(weighted(c) for c in children[node])
        top = max(alone, deep)
        return top + math.log(math.exp(alone - top) + math.exp(deep - top)) - math.log(2)

    score, raw = 0.0, bytes(DEPTH) + text + b"\0"
    for i in range(DEPTH, len(raw)):
        for j in range(8):
            chance = None
            for d in range(DEPTH, 0, -1):
                node = (raw[i - d : i], (1 << j) | raw[i] >> (8 - j))
                a = counts[node] if node in counts else [0, 0]
                own = (a[raw[i] >> (7 - j) & 1] + 0.5) / (sum(a) + 1)
                if chance is None:
                    chance = own
                else:
                    share = math.exp(kt(*a) - math.log(2) - weighted(node)) if sum(a) else 0.5
                    chance = share * own + (1 - share) * chance
            score += math.log10(chance)
    return score


ROWS = [(1, "the cat sat on the mat"), (2, None), (3, "The cat sat"), (4, ""), (5, "été ÉTÉ the"), (8, "on the mat on the mat"), (8, "on the mat on the mat"), (9, "new words\tin\nhere")]


@pytest.mark.parametrize("block_bytes", [1 << 20, 20])
def test_small_corpus(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    rows = ROWS + [(i, f"cat {i} sat") for i in range(20, 40)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    got = language_model_scores(df).collect()
    assert any(r.held_out for r in got)
    assert sorted((*r[:5], round(r.base_score, 6)) for r in got) == base(rows)
    train = [(t or "").encode().lower() for d, t in rows if not held(d)]
    want = {d: tree_score(train, (t or "").encode().lower()) for d, t in rows}
    assert all(abs(r.score - want[r.doc_id]) < 1e-6 for r in got)
    assert language_model_scores(df.limit(0)).count() == 0


def test_documents(spark, sf001):
    rows = [tuple(r) for r in read_table(spark, sf001, "documents").select("doc_id", "text").collect()]
    got = score_texts(spark, sf001).collect()
    assert sorted((*r[:5], round(r.base_score, 6)) for r in got) == base(rows)
    # The tree has to spend clearly fewer bits on a byte of unseen text than an alphabet of letters does.
    size = {d: len((t or "").encode()) + 1 for d, t in rows}
    unseen = [r for r in got if r.held_out]
    assert -sum(r.score for r in unseen) / math.log10(2) < 3 * sum(size[r.doc_id] for r in unseen)


def test_keys_travel_compressed(spark, sf001):
    """What a block asks for takes few bytes a key."""
    texts = [(r.text or "").encode().lower() for r in read_table(spark, sf001, "documents").select("text").collect()]
    n_keys = size = 0
    for _, keys, counts in language_model.block_requests(texts, np.ones(len(texts), bool), 32):
        packed = language_model._packed_keys(keys)
        assert (language_model._unpacked_keys(packed, len(keys)) == keys).all()
        n_keys, size = n_keys + len(keys), size + len(packed) + len(language_model._packed(counts))
    assert size < 5 * n_keys
