"""Paced geocoding lookups through a user-supplied provider.

A lookup is a paid network call, so it is the one step that runs Python per
row. The work is spread over ``tasks`` partitions and each task paces itself
at ``calls_per_second / tasks``, so the whole job keeps to the provider's rate
however many executors run it. Every raw reply is returned; callers write the
replies once (:func:`record_replies`) and read them back, so a retried or
re-evaluated downstream stage never repeats a paid call.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.sources import store

REPLY_SCHEMA = T.StructType([
    T.StructField("ccn", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

Provider = Callable[[str], "str | None"]


def lookup(
    work: DataFrame,
    provider: Provider,
    provider_style: str = "status",
    calls_per_second: float = 5.0,
    tasks: int = 1,
) -> DataFrame:
    """Send one call per work row (``ccn``, ``full_address``) and keep the raw reply.

    ``provider`` maps an address to the reply body text (None when nothing
    came back); an exception counts as no reply. ``provider_style`` is
    'status' or 'feature', telling later parsing which reply shape to expect.
    """
    interval = tasks / calls_per_second if calls_per_second > 0 else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_at = time.monotonic()
        for pdf in batches:
            bodies, times = [], []
            for query in pdf["full_address"]:
                wait = next_at - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                next_at = time.monotonic() + interval
                try:
                    body = provider(query)
                except Exception:
                    body = None
                bodies.append(body)
                times.append(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))
            yield pd.DataFrame({
                "ccn": pdf["ccn"].astype(object),
                "query": pdf["full_address"].astype(object),
                "provider": provider_style,
                "body": pd.Series(bodies, dtype=object),
                "received_at": pd.Series(times, dtype="datetime64[us]"),
            })

    return (
        work.select("ccn", "full_address")
        .repartition(tasks, "ccn")
        .mapInPandas(run, REPLY_SCHEMA)
    )


def record_replies(replies: DataFrame, root: str, table: str = "geocode_replies_new") -> DataFrame:
    """Write the replies once as a new table version and return them read back."""
    numbered = replies.withColumn("reply_id", F.monotonically_increasing_id())
    path = store.write_table(numbered, root, table)
    return replies.sparkSession.read.parquet(path)


ANSWER_SCHEMA = "ccn string, run_no int, latitude double, longitude double"


def _numbered(work: DataFrame, size: int, path: str) -> DataFrame:
    """Add ``batch``, from 1, to rows in ccn order, sorted in ranges that are saved once."""
    ranged = work.repartitionByRange("ccn").withColumn("part", F.spark_partition_id())
    ranged = store.write_once(ranged, f"{path}/sorted")
    sizes = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("n"))  # one row for each range
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    row = F.row_number().over(Window.partitionBy("part").orderBy("ccn"))
    ranked = ranged.withColumn("row", row).join(F.broadcast(sizes), "part")
    return ranked.select(*work.columns, F.ceil((F.col("before") + F.col("row")) / size).cast("int").alias("batch"))


def answer_in_batches(
    work: DataFrame, answer: Callable[[DataFrame], DataFrame], path: str, size: int = 250,
    most_batches: int | None = None,
) -> DataFrame:
    """Answer ``work`` (``ccn``, ``full_address``) batch by batch, each saved before the next begins.

    ``answer`` maps the rows of a batch to ``ccn, latitude, longitude``, a row for each call made. The
    work list is saved at ``path`` first, in ccn order, so calling again, in this session or another,
    goes on behind the last saved batch and pays for no call twice; on a finished list it makes none.
    Stops after ``most_batches`` batches. Returns every saved call with its ``batch`` and ``run_no``,
    which counts from 1 the times that this function was called with work left.
    """
    spark = work.sparkSession
    listed = store.write_once(_numbered(work.select("ccn", "full_address"), size, path), f"{path}/work")
    batches = listed.agg(F.max("batch")).first()[0] or 0
    left = [n for n in range(1, batches + 1) if not store.is_written(spark, f"{path}/answers/batch={n}")]

    def saved() -> DataFrame:
        schema = f"{ANSWER_SCHEMA}, batch int"
        if not store.is_folder(spark, f"{path}/answers"):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{path}/answers")

    run_no = (saved().agg(F.max("run_no")).first()[0] or 0) + 1
    for number in left[:most_batches]:
        answers = answer(listed.where(F.col("batch") == number)).select(
            "ccn", F.lit(run_no).alias("run_no"), "latitude", "longitude"
        )
        store.write_once(answers, f"{path}/answers/batch={number}")
    return saved()
