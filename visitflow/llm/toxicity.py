"""Toxicity by a classifier chain.

Categories are predicted one after another by small linear models over the
words of the whole text. Each model also sees the probabilities of the
categories before it. In training these come from models that did not see the
row, so later models learn how far to trust them.

The models are fitted on a bounded sample of labelled rows; every document is
scored where it lies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.shingles import grouped, word_hashes
from visitflow.llm.staging import staged
from visitflow.sources.tables import read_table

# Labelled rows to learn from, at most; a fixed pseudo-random choice by id.
TRAINING_ROWS = 10_000
FOLDS = 3
# A word is used if its share of labelled texts differs between both labels by
# so many standard errors; of those words the most telling ones.
LEAST_SCORE = 4.0
MOST_WORDS = 400
RIDGE = 1.0
THRESHOLD = 0.5
# From general to specific: low quality helps to judge toxicity.
CATEGORIES = ["low_quality", "toxic"]

# Words are told apart in so many hash slots.
SLOTS = 1 << 20
_TO_SPACE = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def word_slots(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each text as hash slots, end to end, and their number per text.

    Words are runs of letters; all other ASCII characters part them.
    """
    slots, sizes = [], []
    for a, b in grouped(texts):
        hashes, counts = word_hashes([t.translate(_TO_SPACE) for t in texts[a:b]])
        found = np.unique((np.repeat(np.arange(b - a), counts) << 20) | (hashes % np.uint64(SLOTS)).astype(np.int64))
        slots.append(found & (SLOTS - 1))
        sizes.append(np.bincount(found >> 20, minlength=b - a))
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *slots]), np.concatenate([empty, *sizes])


@dataclass(frozen=True)
class WordModel:
    """A logistic model of the presence of a few words and of earlier probabilities."""

    words: np.ndarray
    weights: np.ndarray

    def inputs(self, slots: np.ndarray, sizes: np.ndarray, before: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.words, slots), max(0, len(self.words) - 1))
        known = self.words[place] == slots if len(self.words) else np.zeros(len(slots), bool)
        x = np.zeros((len(sizes), len(self.words)))
        x[np.repeat(np.arange(len(sizes)), sizes)[known], place[known]] = 1
        return np.hstack([x, before, np.ones((len(sizes), 1))])

    def probability(self, slots: np.ndarray, sizes: np.ndarray, before: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(slots, sizes, before) @ self.weights, -30, 30)))


def fit_words(slots: np.ndarray, sizes: np.ndarray, before: np.ndarray, label: np.ndarray) -> WordModel:
    """Choose the telling words and fit their weights by Newton's method.

    Where all rows have one label, or there are none, every text gets the share of
    ones, kept off 0 and 1 by one made-up row of each label.
    """
    if not 0 < label.sum() < len(label):
        share = (label.sum() + 1) / (len(label) + 2)
        return WordModel(np.zeros(0, np.int64), np.append(np.zeros(before.shape[1]), np.log(share / (1 - share))))
    own = np.repeat(label, sizes)
    n1, n0 = label.sum(), (1 - label).sum()
    with_1, all_ = np.bincount(slots[own == 1], minlength=SLOTS), np.bincount(slots, minlength=SLOTS)
    share = all_ / len(label)
    error = np.sqrt(np.maximum(share * (1 - share), 1 / len(label)) * (1 / n1 + 1 / n0))
    score = np.abs(with_1 / n1 - (all_ - with_1) / n0) / error
    words = np.sort(np.argsort(-score, kind="stable")[: min(MOST_WORDS, int((score >= LEAST_SCORE).sum()))])
    model = WordModel(words, np.zeros(len(words) + before.shape[1] + 1))
    x = model.inputs(slots, sizes, before)
    penalty = np.full(x.shape[1], RIDGE)
    penalty[-1] = 1e-6
    weights = model.weights
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (label - p) - penalty * weights
        weights = weights + np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), slope)
    return WordModel(words, weights)


def fit_chain(slots: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> list[WordModel]:
    """One model for each column of 0/1 labels, in order."""
    rows = np.arange(len(sizes))
    before, models = np.zeros((len(rows), 0)), []
    for i in range(labels.shape[1]):
        models.append(fit_words(slots, sizes, before, labels[:, i]))
        if i + 1 < labels.shape[1]:
            unseen = np.zeros(len(rows))
            # Rows of each label are dealt in turn, so that all folds hold rare ones.
            dealt = np.empty(len(rows), np.int64)
            dealt[np.argsort(labels[:, i], kind="stable")] = rows % FOLDS
            for fold in range(FOLDS):
                held_out = dealt == fold
                of_fold = np.repeat(held_out, sizes)
                model = fit_words(slots[~of_fold], sizes[~held_out], before[~held_out], labels[~held_out, i])
                unseen[held_out] = model.probability(slots[of_fold], sizes[held_out], before[held_out])
            before = np.column_stack([before, unseen])
    return models


def chain_probabilities(models: list[WordModel], slots: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One column for each model."""
    before = np.zeros((len(sizes), 0))
    for model in models:
        before = np.column_stack([before, model.probability(slots, sizes, before)])
    return before


def learn(documents: DataFrame, labels: DataFrame, categories: list[str], rows: int = TRAINING_ROWS) -> list[WordModel]:
    """Fit a chain on up to ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column for each category; rows with a
    null are left out. A category with one label, or none, gives all texts one probability.
    """
    labels = labels.select("doc_id", *categories).dropna()
    chosen = staged(labels.orderBy(F.xxhash64("doc_id"), *labels.columns).limit(rows), "toxicity-labels")
    # The row limit bounds the broadcast and what comes to the driver.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "doc_id", *categories)

    def run(batches):
        for batch in batches:
            slots, sizes = word_slots([t or b"" for t in batch.column(0).cast(pa.binary()).to_pylist()])
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.ListArray.from_arrays(offsets, pa.array(slots.astype(np.int32)))], ["doc_id", *categories, "slots"])

    fields = ", ".join(f"{c} int" for c in categories)
    typed = sample.select("text", F.col("doc_id").cast("long"), *[F.col(c).cast("int") for c in categories])
    found = typed.mapInArrow(run, f"doc_id long, {fields}, slots array<int>").toPandas()
    found = found.sort_values(["doc_id", *categories])
    sizes = found["slots"].map(len).to_numpy(dtype=np.int64)
    slots = np.concatenate([np.zeros(0, np.int64), *found["slots"]]).astype(np.int64)
    return fit_chain(slots, sizes, found[categories].to_numpy(dtype=np.float64))


def score(documents: DataFrame, models: list[WordModel], categories: list[str], *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id, text_key`` and a column ``p_<category>`` for each category.

    Null and empty texts get what the models say of a text without words.
    ``text_key`` is the hash of the text, which tells rows with one id apart.
    """
    rows = documents.select(F.col(doc_id).cast("long"), F.xxhash64(text), F.coalesce(text, F.lit("")))
    names = ["doc_id", "text_key", *[f"p_{c}" for c in categories]]

    def run(batches):
        for batch in batches:
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            for a, b in grouped(texts):
                p = chain_probabilities(models, *word_slots(texts[a:b]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), *[pa.array(c) for c in p.T]], names)

    return rows.mapInArrow(run, "doc_id long, text_key long, " + ", ".join(f"{c} double" for c in names[2:]))


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id, text_key, p_low_quality, p_toxic, is_toxic`` for every row."""
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    models = learn(documents, labels, CATEGORIES)
    return score(documents, models, CATEGORIES).withColumn("is_toxic", F.col("p_toxic") >= THRESHOLD)


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    toxic = toxicity(documents, labels).where("is_toxic").select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct()
    return documents.join(toxic, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key")), "left_anti")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    scored = toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.drop("text_key")
