"""Documents that the corpus keeps; the texts are made up for the test."""

from corpus_pipeline import drop_near_duplicates


def test_one_row_of_each_group_whatever_the_ids(spark, sf001):
    long = {name: " ".join(f"{name}{i}" for i in range(40)) for name in "abcd"}
    rows = [(None, long["a"]), (None, long["b"]), (None, long["b"] + " more"), (1, long["c"]), (1, long["d"]), (1, long["d"])]
    rows += [(7, long["a"]), (3, long["a"] + " more"), (None, None), (None, ""), (8, ""), (9, "")]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), sf001)
    assert kept.columns == ["doc_id", "text"]
    got = [(r.doc_id, r.text and r.text[:1]) for r in kept.collect()]
    assert sorted(got, key=str) == sorted([(None, "b"), (1, "c"), (1, "d"), (3, "a"), (None, None), (None, ""), (8, ""), (9, "")], key=str)
