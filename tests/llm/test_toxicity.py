"""Accuracy of the classifier chain on rows that it has not seen."""

import os

from pyspark.sql import functions as F

from visitflow.llm.toxicity import CATEGORIES, learn, score, toxicity, without_toxic
from visitflow.sources.tables import read_table


def test_unseen_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    labels = labels.withColumn("low_quality", 1 - F.col("quality"))
    models = learn(documents, labels.where("doc_id % 4 != 1"), CATEGORIES)
    unseen = score(documents, models, CATEGORIES).join(labels.where("doc_id % 4 = 1"), "doc_id").toPandas()
    told, toxic = unseen["p_toxic"] >= 0.5, unseen["toxic"] == 1
    assert (told & toxic).sum() >= 0.95 * told.sum()
    assert (told & toxic).sum() >= 0.7 * toxic.sum()


def test_odd_rows(spark):
    # Made-up insults for the test.
    rows = [(i, f"w{chr(97 + i % 26)}{chr(97 + i // 26)}", 0, 1) for i in range(60)] + [(100 + i, f"you blockhead {i}", 1, i % 2) for i in range(60)]
    labels = spark.createDataFrame([(i, q, t) for i, _, t, q in rows] + [(1000, None, 1)], "doc_id long, quality int, toxic int")
    texts = [(i, t, "x") for i, t, _, _ in rows] + [(500, None, "x"), (501, "", "x"), (502, "You blockhead! " * 9000, "x"), (502, "fine", "x"), (503, "you blockhead", None), (503, "you blockhead", None)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, is_toxic string")
    told = [(r.doc_id, r.is_toxic) for r in toxicity(documents, labels).where("doc_id >= 500").collect()]
    assert sorted(told) == [(500, False), (501, False), (502, False), (502, True), (503, True), (503, True)]
    kept = without_toxic(documents, labels)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.where("doc_id >= 60").collect()) == [500, 501, 502]


def test_rare_and_missing_labels(spark):
    """One toxic row among 30 is enough to learn from; with one label, or none, no text is told apart."""
    documents = spark.createDataFrame([(i, "blockhead" if i == 7 else f"fine {i}") for i in range(30)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, int(i == 7)) for i in range(30)], "doc_id long, quality int, toxic int")
    assert toxicity(documents, labels).where("p_toxic < 0.5").count() >= 29
    for few in (labels.where("doc_id = 1"), labels.where("toxic = 0"), labels.limit(0)):
        assert toxicity(documents, few).select("p_toxic").distinct().count() <= 2
        assert without_toxic(documents, labels.where("toxic = 0")).count() == 30
