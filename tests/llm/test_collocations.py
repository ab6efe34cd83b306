"""Phrases against a count of all word sequences in plain Python."""

import os
import re
from collections import Counter

import pytest

from visitflow.llm import collocations as C
from visitflow.sources.tables import read_table


def brute(docs, least, most):
    counts, totals = {}, Counter()
    for lang, text in docs:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    rows = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * found[p[i : i + k]]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, _, l, r = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1):
            rows.append((lang, rank, p.decode(), -a, l, r, totals[lang], -s))
    return sorted(rows)


# Made up for the test: short words in all sorts of frames, and texts without words.
TEXTS = ["A b a B a b, a b.", "x\ty x  y x y\x1fz", "", None, " .;! ", "É é É é é É é", "one two three four five " * 9, "a b c\nd a b c\rd e", "a " * 30]


@pytest.mark.parametrize("spread", [False, True])
def test_small_texts(spark, monkeypatch, spread):
    """The counts are the same if every beginning is spread over tasks."""
    if spread:
        monkeypatch.setattr(C, "HOT_ROWS", 0)
    docs = [(lang, t) for lang in ("de", None, "und") for t in TEXTS for _ in range(2)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n int").repartition(4)
    for least, most in [(2, 2000), (7, 5)]:
        assert sorted(map(tuple, C.collocations(table, least_count=least, most=most).collect())) == brute(docs, least, most)


def test_full_tasks_give_partial_counts(monkeypatch):
    """A task that holds more than one sort takes still gives the whole counts together."""
    import pyarrow as pa

    monkeypatch.setattr(C, "TASK_ROWS", 1)
    rows = pa.RecordBatch.from_pydict({"lang": ["x"] * 3, "suffix": ["a b", "a b c", "b c"], "n": [3, 4, 5], "spread": [False] * 3})
    total = Counter()
    for out in C._count_phrases(100)(iter([rows] * 5)):
        for r in out.to_pylist():
            total[" ".join(r["suffix"].split()[: r["words"]])] += r["n"]
    assert total == {"a b": 35, "a b c": 20, "b c": 25}


def test_tasks_add_up_their_pairs():
    """Each block of slots is one row of a task, however many texts it has; tasks add up to full slots."""
    import pyarrow as pa

    texts = pa.RecordBatch.from_pydict({"lang": ["x"] * 2, "text": ["a b, c d", "a b"]})
    rows = pa.Table.from_batches(C._word_and_pair_rows(30)(iter([texts] * 5))).select(["block", "slots", "pairs"]).drop_null()
    assert rows.num_rows == 2 and sorted(p[0] for p in rows["pairs"].to_pylist()) == [5, 10]
    for least, full in [(15, 1), (10, 2), (21, 0)]:
        found = pa.Table.from_batches(C._full_slots(least)(iter(rows.to_batches() * 2)))
        assert sum(int.from_bytes(bits).bit_count() for bits in found["bits"].to_pylist()) == full


def test_no_documents(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = [(r.lang, r.text) for r in read_table(spark, data, "documents").collect()]
    assert sorted(map(tuple, C.mine_phrases(spark, data).collect())) == brute(docs, 30, 2000)


def test_suffixes_travel_compressed():
    """All suffixes for one task are one row of few bytes, and come out as they were."""
    import pyarrow as pa

    rows = {"lang": ["x", "y"] * 5000, "suffix": [f"some word{i // 9} after" for i in range(10000)], "n": [1, 2] * 5000, "spread": [False] * 10000}
    sent = list(C._packed_suffixes(iter([pa.RecordBatch.from_pydict(rows | {"task": [3, 1, 3, 1] * 2500})])))
    assert [b["task"].to_pylist() for b in sent] == [[1, 3]]
    assert sum(len(r) for r in sent[0]["rows"].to_pylist()) < 10000 * 6
    got = [tuple(r.values()) for b in C._unpacked_suffixes(iter(sent)) for r in b.to_pylist()]
    assert sorted(got) == sorted(zip(*rows.values()))
