"""Tables that jobs write, as plain Parquet folders.

A result table gets a new folder for each run, so nothing overwrites rows that a running plan still
reads. A yearly table is one lasting folder, partitioned by year and run: replacing a year appends
its new rows under a new run, and readers take each year from its newest run, which partition
pruning turns into a scan of those folders alone. Nothing is ever deleted, so a failed job leaves
the earlier rows current.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether Spark's file system has a folder of this name."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(p) and files.getFileStatus(p).isDirectory()


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has written the whole folder: it marks one with ``_SUCCESS`` at its end."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """The rows at ``path``, written from ``df`` unless an earlier run has done so."""
    spark = df.sparkSession
    if not is_written(spark, path):
        df.write.mode("append").parquet(path)  # a write that broke off left nothing that readers see
    return spark.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, root: str, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new folder of ``table`` and return its path."""
    path = f"{root}/{table}/v={new_version()}"
    df.write.partitionBy(*partition_by or []).parquet(path)
    return path


def replace_years(df: DataFrame, path: str, made_from: Mapping[int | None, str]) -> None:
    """Make ``df`` the content of the years that ``made_from`` names; all other years stay.

    ``made_from`` says for each year what its rows were made from (see :func:`year_sources`). It is
    kept in a row of its own, so a year without rows in ``df`` becomes empty.
    """
    marks = df.sparkSession.createDataFrame(list(made_from.items()), "year int, made_from string")
    rows = df.withColumn("year", F.col("year").cast("int")).unionByName(marks, allowMissingColumns=True)
    rows.withColumn("run", F.lit(new_version())).write.partitionBy("year", "run").mode("append").parquet(path)


def _newest_runs(table: DataFrame) -> list:
    """Each year with its newest run and what it was made from: one row for each year."""
    marks = table.where(F.col("made_from").isNotNull())
    return marks.groupBy("year").agg(F.max(F.struct("run", "made_from")).alias("last")).select("year", "last.*").collect()


def year_sources(spark: SparkSession, path: str) -> dict[int | None, str]:
    """What the current rows of each year were made from; empty if the table was never written."""
    if not is_folder(spark, path):
        return {}
    return {r["year"]: r["made_from"] for r in _newest_runs(spark.read.parquet(path))}


def read_years(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The current rows of a yearly table that :func:`replace_years` wrote.

    With the ``schema`` of the rows no file is opened to find it.
    """
    reader = spark.read
    if schema is not None:
        kept = T.StructType([f for f in schema if f.name != "year"])
        reader = reader.schema(kept.add("made_from", "string").add("year", "integer").add("run", "string"))
    table = reader.parquet(path)
    current = F.lit(False)
    for r in _newest_runs(table):
        current = current | (F.col("year").eqNullSafe(F.lit(r["year"])) & (F.col("run") == r["run"]))
    rows = table.where(current & F.col("made_from").isNull()).drop("run", "made_from")
    return rows.withColumn("year", F.col("year").cast("int"))
