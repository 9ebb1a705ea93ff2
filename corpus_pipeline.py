"""From raw documents to packed training sequences, stage by stage.

Each stage is written before the next one reads it, so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import credentials, near_duplicates, packing, quality, toxicity
from costlens.llm.queries import END_ID, held_out
from costlens.llm.scratch import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good(docs, "text", quality.fit(docs, labels, "doc_id", "text", "quality"))


def harmless_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out("doc_id"))
    return toxicity.keep_harmless(docs, "text", toxicity.fit(docs, labels, "doc_id", "text", "toxic"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    groups = near_duplicates.near_duplicates(docs, "doc_id", "text")
    return near_duplicates.keep_distinct(docs, "doc_id", groups)


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their credentials masked."""
    clean = credentials.redact(docs, "text", credentials.learn_formats(docs, "text"))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 1,024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, "doc_id", "text", vocabulary, END_ID)


STAGES = [
    ("quality", good_documents),
    ("toxicity", harmless_documents),
    ("near-duplicates", distinct_documents),
    ("credentials", redacted_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
