"""Monthly runs that continue from what the run before left.

Between runs stand one stored history and one stored geocode cache. A run reads both, replaces the
delivered year, looks up only facilities without coordinates and adds the answers to the cache. Each
step is written before the next one starts, and the run's counts come last, so a run that broke
off is done again without repeating a lookup that was answered.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.operators.grouping import top_per_key
from costlens.plans.geocode import merged_geocodes
from costlens.plans.history import all_deliveries, made_from, reports_by_delivery, snapshot_of
from costlens.plans.spatial import eligible_facilities
from costlens.session import output_dir
from costlens.sources import store

Lookup = Callable[[DataFrame], DataFrame]

COUNTS = ("batch_reports", "history_rows", "snapshot_rows", "lookups", "found", "cache_rows", "eligible")
RUN_SCHEMA = f"landed_at timestamp_ntz, year int, {', '.join(f'{c} bigint' for c in COUNTS)}"
ANSWER_SCHEMA = "ccn string, latitude double, longitude double"


class Delivery(NamedTuple):
    landed_at: object
    year: int
    files: dict

    @property
    def name(self) -> str:
        return f"{self.landed_at:%Y%m%dT%H%M%S}-{self.year}"


def cached_coordinates(spark: SparkSession, home: str) -> DataFrame:
    """Each facility's newest answer: ``ccn, latitude, longitude``, null where the lookup failed."""
    path = f"{home}/cache"
    if not store.is_folder(spark, path):
        return spark.createDataFrame([], ANSWER_SCHEMA)
    answers = spark.read.schema(f"{ANSWER_SCHEMA}, run string").parquet(path)
    return top_per_key(answers, "ccn", ["run"]).drop("run")


def monthly_run(spark: SparkSession, home: str, delivery: Delivery, batch: DataFrame, lookup: Lookup) -> None:
    """One monthly run: history, snapshot, lookups, eligibility, and a row that counts them.

    ``batch`` holds the reports of the delivery.
    """
    year, run = delivery.year, f"run={delivery.name}"
    store.replace_years(batch, f"{home}/history", {year: made_from(delivery.files, year)})
    history = store.read_years(spark, f"{home}/history", batch.schema)
    snapshot = store.write_once(snapshot_of(history, year), f"{home}/snapshots/{run}")

    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    answers_path = f"{home}/cache/{run}"
    if store.is_written(spark, answers_path):  # the run broke off after its lookups
        answers = spark.read.schema(ANSWER_SCHEMA).parquet(answers_path)
    else:
        known = cached_coordinates(spark, home).where(located)
        wanted = snapshot.select("ccn").join(known, "ccn", "left_anti")
        answers = store.write_once(lookup(wanted).select("ccn", "latitude", "longitude"), answers_path)
    cache = cached_coordinates(spark, home)

    counted = {
        "batch_reports": history.where(F.col("year") == year), "history_rows": history, "snapshot_rows": snapshot,
        "lookups": answers, "found": answers.where(located), "cache_rows": cache,
        "eligible": eligible_facilities(snapshot, cache),
    }
    names = reduce(DataFrame.unionAll, [rows.select(F.lit(name).alias("name")) for name, rows in counted.items()])
    counts = names.agg(*[F.count_if(F.col("name") == c).alias(c) for c in COUNTS])
    row = counts.select(F.lit(delivery.landed_at).cast("timestamp_ntz").alias("landed_at"), F.lit(year).alias("year"), "*")
    store.write_once(row, f"{home}/runs/{run}")


def replay(
    spark: SparkSession, folder: str, home: str, lookup: Lookup, most_runs: int | None = None
) -> DataFrame:
    """Run every delivery that ``home`` has not seen yet, in the order in which they landed.

    ``lookup`` maps facility ids (``ccn``) to their answers, one row each. Stopping after
    ``most_runs`` runs and calling again, in this session or another, gives the same as one call.
    """
    deliveries = [Delivery(*d) for d in all_deliveries(spark, folder)]
    open_ = [d for d in deliveries if not store.is_written(spark, f"{home}/runs/run={d.name}")]
    if open_[:most_runs]:
        # A scan for each delivery would read the cell tables once a run.
        rows = reports_by_delivery(spark, folder, open_[:most_runs])
        path = store.write_table(rows.withColumn("landing", F.col("landed_at").cast("string")), home, "batches", ["landing"])
        batches = spark.read.schema(rows.schema.add("landing", "string")).parquet(path)
        for delivery in open_[:most_runs]:
            landed = F.lit(delivery.landed_at.isoformat(sep=" ")).cast("timestamp_ntz").cast("string")
            batch = batches.where((F.col("landing") == landed) & (F.col("year") == delivery.year))
            monthly_run(spark, home, delivery, batch.drop("landing", "landed_at"), lookup)
    if not store.is_folder(spark, f"{home}/runs"):
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(f"{home}/runs").drop("run")


def recorded_lookup(spark: SparkSession, folder: str, root: str) -> Lookup:
    """Answers from the recorded cache and replies: the latest with both coordinates, else the latest."""
    merged = spark.read.parquet(store.write_table(merged_geocodes(spark, folder, "coordinates"), root, "recorded_answers"))
    answers = merged.select("ccn", "latitude", "longitude")
    return lambda wanted: wanted.join(answers, "ccn", "left")


def monthly_replay(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Replay every past delivery from an empty history and cache, with recorded answers."""
    root = out_root or output_dir(spark)
    home = f"{root}/replays/v={store.new_version()}"
    return replay(spark, folder, home, recorded_lookup(spark, folder, root))
