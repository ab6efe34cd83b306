"""Near-duplicate groups against a comparison of all pairs."""

import itertools
import random

from visitflow.llm.near_duplicates import find_near_duplicates, near_duplicate_components
from visitflow.sources.tables import read_table


def brute_force(rows, width, percent):
    """Components by comparing every pair of shingle sets."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        n = max(1, len(words) - width + 1) if words else 0
        sets.append({tuple(words[i : i + width]) for i in range(n)})
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * len(sets[i] | sets[j]):
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    smallest = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in set(group)}
    return sorted((doc, len(sets[k]), smallest[group[k]]) for k, (doc, _) in enumerate(rows))


def made_up_texts():
    """Copies with few and many changed words around the threshold, and odd texts."""
    rng = random.Random(5)
    texts = [None, "", " \n", "One", "one", "ONE two", "one two three", "é É", "One  two\tthree"]
    passage = [f"p{i}" for i in range(40)]
    for size in (4, 7, 12, 30, 80, 200, 900):
        for _ in range(6):
            words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            texts.append(" ".join(words))
            for changes in (1, 2, 3, 5, 9):
                other = list(words)
                for _ in range(changes if size > 100 else changes // 2 + 1):
                    other[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
                texts.append(" ".join(other))
        texts += [" ".join(passage + [f"y{rng.randrange(10**6)}" for _ in range(12)]) for _ in range(15)]
    texts += texts[20:40] + ["long " * 5000, " ".join(f"z{i}" for i in range(30000))]
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


def test_same_as_all_pairs(spark):
    rows = made_up_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for width, percent in ((4, 85), (5, 80), (1, 90)):
        got = near_duplicate_components(df, width=width, percent=percent)
        assert sorted(map(tuple, got.collect())) == brute_force(rows, width, percent)


def test_empty_repeated_and_clashing_columns(spark):
    rows = [(3, "a b c d e", "x"), (3, "a b c d e", "y"), (1, "a b c d e", None), (9, None, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, set_id string").withColumnRenamed("set_id", "component")
    got = sorted(map(tuple, near_duplicate_components(df).collect()))
    assert got == [(1, 1, 1), (3, 1, 1), (3, 1, 1), (9, 0, 9)]
    assert near_duplicate_components(df.limit(0)).count() == 0


def test_documents(spark, sf0001):
    rows = [tuple(r) for r in read_table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    assert sorted(map(tuple, find_near_duplicates(spark, sf0001).collect())) == brute_force(rows, 4, 85)


def test_texts_that_share_an_id_or_have_none(spark):
    long = [" ".join(f"{name}{i}" for i in range(40)) for name in "abc"]
    rows = [(n, t + end) for n, t in zip((None, 1, 1), long) for end in ("", " more")] + [(5, long[0]), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(str, map(tuple, near_duplicate_components(df).collect())))
    want = [(None, 36, 5), (None, 37, 5), (5, 36, 5), (None, 0, None)] + [(1, 36, 1), (1, 37, 1)] * 2
    assert got == sorted(map(str, want))


def test_copies_that_drifted_apart(spark):
    """Changed copies of one text (made up), most of them linked with few others or none."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(240):
        copy = list(words)
        for place in rng.sample(range(150), rng.randrange(12)):
            copy[place] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), width=4, percent=85)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 4, 85)
