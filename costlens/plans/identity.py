"""Facility ids over time: ids missing from reports, and ids that replace each other at one address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions import labels
from costlens.plans.reports import REPORT_CTES_SQL, reports
from costlens.session import output_dir, work_dir
from costlens.sources import store

ADDRESS = ("street", "city", "state")
NAME = ("hospital_name", "city", "state")


def place_key(*parts: str) -> Column:
    """The parts in lower case without extra white space, a line each; null if one is null or blank."""
    tidy = [F.trim(F.regexp_replace(F.lower(p), r"[\s\p{Z}]+", " ")) for p in parts]
    present = F.lit(True)
    for part in tidy:
        present = present & (F.length(part) > 0)
    return F.when(present, F.concat_ws("\n", *tidy))


def recover_facility_ids(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Give reports without a facility id the one that others file from their address or under their name.

    The name counts only where no report with an id has the address, and an id is taken over only if
    it is the only one found. The report table with the recovered ids is written by year.
    """
    root = out_root or output_dir(spark)
    keyed = reports(spark, folder).withColumns({"_address": place_key(*ADDRESS), "_name": place_key(*NAME)})
    keyed = spark.read.parquet(store.write_table(keyed, root, "reports_by_place"))

    def directory(key: str) -> DataFrame:
        """The ids known under each key, written so that a join with a hot key can be split."""
        known = keyed.where(F.col(key).isNotNull() & F.col("ccn").isNotNull()).select(key, "ccn").distinct()
        known = known.groupBy(key).agg(F.count(F.lit(1)).alias(f"{key}_ids"), F.min("ccn").alias(f"{key}_ccn"))
        return spark.read.parquet(store.write_table(known, root, f"ids{key}"))

    lost = keyed.where(F.col("ccn").isNull())
    lost = lost.join(directory("_address"), "_address", "left").join(directory("_name"), "_name", "left")
    by_address, by_name = F.col("_address_ids").isNotNull(), F.col("_name_ids").isNotNull()
    lost = lost.withColumns({
        "candidates": F.coalesce("_address_ids", "_name_ids", F.lit(0)).cast("bigint"),
        "matched_by": F.when(by_address, "address").when(by_name, "name"),
    }).withColumn(
        "recovered_ccn", F.when(F.col("candidates") == 1, F.when(by_address, F.col("_address_ccn")).otherwise(F.col("_name_ccn")))
    )
    lost = spark.read.parquet(store.write_table(lost, root, "recovered_ids"))
    columns = [c for c in keyed.columns if not c.startswith("_")]
    filled = lost.withColumn("ccn", F.col("recovered_ccn")).withColumn("facility_type", labels.facility_type(F.col("ccn")))
    whole = keyed.where(F.col("ccn").isNotNull()).select(*columns).unionByName(filled.select(*columns))
    store.write_table(whole, root, "reports_with_ids", partition_by=["year"])
    return lost.select("report_id", "year", "recovered_ccn", "matched_by", "candidates")


def facility_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The facility id that follows each one at its address, and the last id of that chain.

    An address keeps only its smallest id for each first year, so facilities that share one are never
    paired with each other. First years rise along a chain; each pass doubles the steps taken.
    """
    rows = reports(spark, folder).select("ccn", "year", place_key(*ADDRESS).alias("address"))
    rows = rows.where(F.col("ccn").isNotNull()).distinct()
    rows = spark.read.parquet(store.write_table(rows, output_dir(spark), "facility_addresses"))
    spans = rows.groupBy("ccn").agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    spans = spark.read.parquet(store.write_table(spans, output_dir(spark), "facility_spans"))
    placed = rows.where(F.col("address").isNotNull()).select("ccn", "address").distinct().join(spans, "ccn")
    starts = placed.groupBy("address", "first_year").agg(F.min("ccn").alias("ccn"))
    starts = starts.groupBy("address").agg(F.array_sort(F.collect_list(F.struct("first_year", "ccn"))).alias("starts"))
    starts = spark.read.parquet(store.write_table(starts, output_dir(spark), "address_starts"))
    later = F.filter("starts", lambda s: (s["first_year"] > F.col("first_year")) & (s["first_year"] >= F.col("last_year")))
    followed = placed.join(starts, "address").select("ccn", F.get(later, F.lit(0)).alias("next"))
    followed = followed.groupBy("ccn").agg(F.min("next").alias("next")).select("ccn", F.col("next.ccn").alias("successor_ccn"))
    work_dir(spark)
    linked = spans.join(followed, "ccn", "left").checkpoint()
    chain = linked.select("ccn", F.coalesce("successor_ccn", "ccn").alias("current_ccn"))
    while True:
        ahead = chain.select(F.col("ccn").alias("current_ccn"), F.col("current_ccn").alias("ahead"))
        moved = chain.join(ahead, "current_ccn").checkpoint()
        chain = moved.select("ccn", F.col("ahead").alias("current_ccn"))
        if moved.where("ahead != current_ccn").isEmpty():
            break
    return linked.join(chain, "ccn").select("ccn", "first_year", "last_year", "successor_ccn", "current_ccn")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)


def _place_sql(*parts: str) -> str:
    tidy = [f"NULLIF(trim(regexp_replace(lower({p}), '[\\s\\p{{Z}}]+', ' ', 'g')), '')" for p in parts]
    return " || chr(10) || ".join(tidy)


_PLACED_SQL = f"""WITH RECURSIVE {REPORT_CTES_SQL},
    placed AS (SELECT report_id, year, ccn, {_place_sql(*ADDRESS)} AS address, {_place_sql(*NAME)} AS named FROM flagged)"""

RECOVER_FACILITY_IDS_SQL = f"""{_PLACED_SQL},
    found AS (SELECT l.report_id, l.year,
        (SELECT list(DISTINCT k.ccn) FROM placed k WHERE k.ccn IS NOT NULL AND k.address = l.address) AS a,
        (SELECT list(DISTINCT k.ccn) FROM placed k WHERE k.ccn IS NOT NULL AND k.named = l.named) AS n
      FROM placed l WHERE l.ccn IS NULL)
SELECT report_id, year, CASE WHEN len(coalesce(a, n)) = 1 THEN coalesce(a, n)[1] END AS recovered_ccn,
       CASE WHEN a IS NOT NULL THEN 'address' WHEN n IS NOT NULL THEN 'name' END AS matched_by,
       coalesce(len(coalesce(a, n)), 0) AS candidates
FROM found"""

FACILITY_LINEAGE_SQL = f"""{_PLACED_SQL},
    spans AS (SELECT ccn, min(year) AS first_year, max(year) AS last_year FROM placed WHERE ccn IS NOT NULL GROUP BY ccn),
    follows AS (SELECT DISTINCT a.ccn, b.ccn AS later, t.first_year AS since
      FROM placed a JOIN placed b ON a.address = b.address JOIN spans s ON s.ccn = a.ccn JOIN spans t ON t.ccn = b.ccn
      WHERE t.first_year > s.first_year AND t.first_year >= s.last_year),
    next AS (SELECT ccn, arg_min(later, (since, later)) AS successor_ccn FROM follows GROUP BY ccn),
    chain(ccn, reached, step) AS (SELECT ccn, ccn, 0 FROM spans
      UNION ALL SELECT c.ccn, n.successor_ccn, c.step + 1 FROM chain c JOIN next n ON n.ccn = c.reached)
SELECT s.*, n.successor_ccn, (SELECT arg_max(reached, step) FROM chain c WHERE c.ccn = s.ccn) AS current_ccn
FROM spans s LEFT JOIN next n USING (ccn)"""
