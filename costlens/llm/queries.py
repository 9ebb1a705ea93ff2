"""Ready-made runs of the operators over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import (
    alignment,
    credentials,
    embeddings,
    exact_duplicates,
    language_model,
    manifest,
    near_duplicates,
    packing,
    pieces,
    quality,
    token_store,
    toxicity,
)
from costlens.llm.scratch import folder

END_ID = 2


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded to pieces and decoded again."""
    model = _vocabulary("piece_bpe_32k.model")
    return pieces.round_trip_digests(_table(spark, sf_dir, "documents"), "doc_id", "text", model)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1,024 tokens."""
    vocabulary = _vocabulary("byte_bpe_50k.json")
    documents = _table(spark, sf_dir, "documents")
    return packing.pack_documents(documents, "doc_id", "text", vocabulary, END_ID)


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written to binary token files and read back through their index."""
    shards = token_store.write_shards(
        _table(spark, sf_dir, "documents"), "doc_id", "text", _vocabulary("byte_bpe_50k.json"),
        END_ID, folder(spark, "tokens"),
    )
    return token_store.read_documents(shards).withColumnRenamed("key", "doc_id")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"), "doc_id", "text", words=4)


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return embeddings.near_embeddings(_table(spark, sf_dir, "embeddings"), "vec_id", "embedding")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics of all documents and whether each is kept."""
    documents, labels = (_table(spark, sf_dir, name) for name in ("documents", "labels"))
    rules = quality.fit(documents, labels, "doc_id", "text", "quality")
    return quality.judge(documents, "doc_id", "text", rules)


def _fifth(key: str) -> Column:
    """A fifth of the rows, by a checksum of the key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def held_out(key: str) -> Column:
    """The documents whose labels are only for evaluation."""
    return _fifth(key)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of all documents, learned without the labels of held-out ones."""
    documents, labels = (_table(spark, sf_dir, name) for name in ("documents", "labels"))
    grammar = toxicity.fit(documents, labels.where(~held_out("doc_id")), "doc_id", "text", "toxic")
    return toxicity.score(documents, "doc_id", "text", grammar).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), *toxicity.READINGS,
    )


def credential_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, digest and list of the credentials in all documents."""
    documents = _table(spark, sf_dir, "documents")
    found = credentials.scan(documents, "doc_id", "text", credentials.learn_formats(documents, "text"))
    return credentials.span_digests(found, "doc_id")


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely the words of each document are between their neighbours."""
    documents = _table(spark, sf_dir, "documents")
    return language_model.score(documents, "doc_id", "text", language_model.fit(documents, "text"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the one that stays of those with equal texts."""
    return exact_duplicates.exact_duplicates(_table(spark, sf_dir, "documents"), "doc_id", "text")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of all documents line up."""
    return alignment.aligned_documents(
        _table(spark, sf_dir, "documents"), "doc_id", "text",
        _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"),
    )


def manifest_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The Merkle manifest of all documents, and whether it notices that a fifth of them changed."""
    return manifest.audited(
        _table(spark, sf_dir, "documents"), "doc_id", "source", ["doc_id", "source", "lang", "n_chars"], "text",
        tampered=_fifth("doc_id"),
    )
