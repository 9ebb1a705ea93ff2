"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    df: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int
) -> DataFrame:
    """``key, text, label`` of at most ``per_class`` documents of each label, 0 and 1.

    Those with the smallest hashes of their keys are taken, so the sample does not depend on
    order or partitions. Null keys, texts and labels are left out; of repeated labels the
    largest counts.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
    known = known.groupBy(key).agg(F.max(label).cast("int").alias("label"))
    chosen = [
        known.where(F.col("label") == value).orderBy(F.xxhash64(key), key).limit(per_class)
        for value in (0, 1)
    ]
    # Two bounded lists of keys, whatever the size of the labels.
    few = F.broadcast(chosen[0].unionByName(chosen[1]))
    texts = df.select(F.col(key), F.col(text).alias("text")).where(F.col("text").isNotNull())
    return texts.join(few, key)
