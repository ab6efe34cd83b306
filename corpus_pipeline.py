"""Prepare a corpus of documents for training a language model.

Each stage takes the documents that its predecessor kept and is written as
Parquet before the next one starts:

1. toxicity: drop toxic documents;
2. near duplicates: keep the document with the smallest id of each group;
3. benchmark leaks: drop documents that hold benchmark items;
4. secrets: mask credentials in the texts;
5. tokens: encode the texts as byte-level BPE.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.benchmark_leaks import without_leaks
from visitflow.llm.byte_pairs import encode_texts
from visitflow.llm.credentials import redact
from visitflow.llm.near_duplicates import near_duplicate_components
from visitflow.llm.staging import staged
from visitflow.llm.toxicity import without_toxic
from visitflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 per cent of its 5-word shingles.

    A text without words has no group and stays. Rows are told apart by id and
    text, as ids can be missing or shared; of equal rows one stays.
    """
    row = F.xxhash64("doc_id", "text")
    groups = near_duplicate_components(docs, doc_id=row).select(F.col("doc_id").alias("__row"), "component_id").distinct()
    ids = docs.select(row.alias("__row"), "doc_id").distinct()
    # Of each group the smallest id stays, a missing one only where there is no other.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))
    kept = groups.join(ids, "__row").groupBy("component_id").agg(first.alias("first")).select("first.__row")
    return docs.withColumn("__row", row).join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mask and bring the character count up to date."""
    return redact(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the texts, by the vocabulary in TOKENIZER_DIR."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs, ranks_file).drop("text").withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
