"""Intermediate tables in the shared work folder.

A stage whose result is read more than once is written as Parquet where every
executor can read it, so a lost executor never loses more than running tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from costlens.session import work_dir


def folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the shared work folder; each call gives another one."""
    return f"{work_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written rows."""
    path = folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
