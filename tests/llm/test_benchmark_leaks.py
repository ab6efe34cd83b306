"""Benchmark passages found in documents; the questions are made up for the test."""

from pyspark.sql import functions as F

from visitflow.llm.benchmark_leaks import benchmark_leaks, evened, find_benchmark_leaks, plain_words, template_words, without_leaks
from visitflow.sources.tables import read_table


def test_planted_passages(spark, sf001):
    items = [tuple(r) for r in read_table(spark, sf001, "benchmark").collect()]
    texts = read_table(spark, sf001, "documents").select("doc_id", "text").collect()
    want = {(d, i) for d, text in texts for i, item in items if item in (text or "")}
    got = find_benchmark_leaks(spark, sf001).collect()
    assert want and {(r.doc_id, r.item_id) for r in got} == want
    assert all(r.coverage > 0.9 and r.n_changed == 0 for r in got)


ITEM = "A farmer named Tom has 12 apples and gives Anna 5 apples. How many apples does Tom have left after 3 days?"


def test_templates_align_with_words(spark):
    texts = [ITEM, "It weighs 3.5 kg, or 7,700 g - see Annex B2 | no", "5km and 10 Miles. The \"End\"", "", " x ", "ÉTÉ à Paris 12ft", "at 12 M Smith and Mary Ann Lee-Day"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(evened(F.col("t")).alias("t")).select(template_words(F.col("t")).alias("a"), plain_words(F.col("t")).alias("b"))
    rows = df.collect()
    assert rows[0].a[:8] == ["a", "farmer", "named", "0n", "has", "0", "apples", "and"]
    assert rows[1].a[:6] == ["it", "weighs", "0", "0u", "or", "0"]
    assert rows[2].a[:4] == ["0", "0u", "and", "0"]
    assert all(len(r.a) == len(r.b) for r in rows)


def test_changed_values(spark):
    docs = [
        "Now: A farmer named Bob has 40 apples and gives Eve 7 apples. How many apples does Bob have left after 9 days? Ok",
        "A farmer named Bob has 40 apples and gives Eve 7 apples. How many apples does Jim have left after 9 days?",
        "intro " + ITEM.upper().lower(),
        "A farmer named Tom has nothing to do with it and gives Anna a call.",
        None,
        "",
        "many apples " * 4000,
        "1,5" * 20_000 + "." * 20_000,
    ]
    rows = [(i, t, "x") for i, t in enumerate(docs)] + [(0, docs[0], "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (3, "too short")], "item_id long, text string")
    got = sorted(benchmark_leaks(documents, benchmark).collect())
    assert [(r.doc_id, r.item_id, r.n_slots, r.n_changed) for r in got] == [(0, 1, 7, 6), (2, 1, 7, 0)]
    kept = without_leaks(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6, 7]
    assert benchmark_leaks(documents.limit(0), benchmark).count() == 0
    assert benchmark_leaks(documents, benchmark.limit(0)).count() == 0


def test_short_copies_at_any_place(spark):
    short = "Which river runs through the old town?"
    documents = spark.createDataFrame([(n, "well " * n + short) for n in range(7)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, short)], "item_id long, text string")
    assert sorted(r.doc_id for r in benchmark_leaks(documents, benchmark).collect()) == list(range(7))


def test_inserted_words(spark):
    docs = [
        ITEM.replace("Tom", "Mary Ann").replace("Anna", "Bob Lee").replace("3 days", "4days"),
        "A farmer who is named Tom has now 12 apples and gives Anna 5 apples. So how many apples then does Tom have left after 3 days?",
        "How many apples does it take? A farmer in town has none.",
    ]
    documents = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    got = sorted(benchmark_leaks(documents, benchmark).collect())
    assert [(r.doc_id, r.n_changed) for r in got] == [(0, 4), (1, 0)]
    assert got[0].coverage == 1


def test_own_text_after_a_partial_copy(spark):
    item = "The old mill has 12 wheels and each of them turns 30 times before noon, so we count 12 wheels and 30 turns"
    copy = "The old mill has 12 wheels and each of them turns 30 times before noon, yet they heard 7 geese or 9 ducks"
    documents = spark.createDataFrame([(1, copy)], "doc_id long, text string")
    assert benchmark_leaks(documents, spark.createDataFrame([(1, item)], "item_id long, text string")).count() == 1
