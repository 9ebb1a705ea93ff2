"""Composite jobs that combine screens, trends and eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.operators import trends as T
from costlens.plans.history import current_snapshot
from pyspark import StorageLevel

from costlens.functions import finance
from costlens.plans.reports import current_pivot, latest_reports, reports
from costlens.session import output_dir
from costlens.sources import store
from costlens.plans.spatial import _SNAP_POINTS, cah_screening_run, screen_snapshot
from costlens.plans.reports import report_ctes_sql


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts a monthly run reports: history, snapshot, missing coordinates, eligible, isolated."""
    history_rows = current_pivot(spark, folder).count()  # one row for each report, without its measures
    snap = screen_snapshot(current_snapshot(spark, folder), spark, folder).agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("missing_coordinates"),
        F.count_if(F.col("eligible_for_cah") == 1).alias("eligible"),
        F.count_if(F.col("has_neighbors") == 0).alias("no_neighbor"),
    )
    return snap.select(
        F.lit(history_rows).cast("long").alias("history_rows"),
        "snapshot_rows", "missing_coordinates", "eligible", "no_neighbor",
    )


def merge_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Current coordinates and eligibility merged back onto history by facility and year."""
    history = reports(spark, folder).select("report_id", "year", "ccn")
    enriched = cah_screening_run(spark, folder).select(
        "ccn", "year", "latitude", "longitude", "eligible_for_cah"
    )
    return history.join(enriched, ["ccn", "year"], "left").select(
        "report_id", "year", "ccn", "latitude", "longitude", "eligible_for_cah"
    )


def prospect_signals(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """One prospecting row per facility: latest screens, trend signals and rural eligibility.

    The report table feeds four signals, so it is built once and kept
    (memory, spilling to disk) while they run; the combined result is
    written, the kept table released, and the written result returned.
    """
    root = out_root or output_dir(spark)
    rep = reports(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cols = ["ccn", "report_id", "year", "hospital_name", *finance.FLAGS]
        latest = latest_reports(rep.select(*cols)).select(
            "ccn", "report_id", "year", "hospital_name", finance.flags_passed().alias("flags_passed")
        )
        built = T.just_built(rep)
        ready = T.ready_to_build(rep).select("ccn", "ready_to_build")
        turned = T.newly_positive(rep)
        elig = screen_snapshot(current_snapshot(spark, folder), spark, folder).select("ccn", "eligible_for_cah")
        out = (
            latest.join(built, "ccn", "left")
            .join(ready, "ccn", "left")
            .join(turned, "hospital_name", "left")
            .join(elig, "ccn", "left")
        ).select(
            "ccn", "report_id", "year", "flags_passed",
            F.coalesce("just_built", F.lit(0)).cast("int").alias("just_built"),
            F.coalesce("ready_to_build", F.lit(0)).cast("int").alias("ready_to_build"),
            F.coalesce("newly_positive", F.lit(0)).cast("int").alias("newly_positive"),
            F.col("eligible_for_cah").cast("int").alias("eligible_for_cah"),
        )
        path = store.write_table(out, root, "prospect_signals")
    finally:
        rep.unpersist()
    return spark.read.parquet(path)


RUN_SUMMARY_SQL = f"""WITH {report_ctes_sql()}, {_SNAP_POINTS}
SELECT (SELECT count(*) FROM flagged) AS history_rows, count(*) AS snapshot_rows,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_coordinates,
       count(*) FILTER (WHERE eligible_for_cah = 1) AS eligible,
       count(*) FILTER (WHERE has_neighbors = 0) AS no_neighbor
FROM screened"""

MERGE_ENRICHMENT_SQL = f"""WITH {report_ctes_sql()}, {_SNAP_POINTS}
SELECT f.report_id, f.year, f.ccn, s.latitude, s.longitude, s.eligible_for_cah
FROM flagged f LEFT JOIN screened s ON s.ccn = f.ccn AND s.year = f.year"""


PROSPECT_SIGNALS_SQL = f"""WITH {report_ctes_sql()}, {_SNAP_POINTS},
    latest AS (SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY year DESC, report_id DESC) AS rn
      FROM flagged WHERE ccn IS NOT NULL) WHERE rn = 1),
    axis AS (SELECT year, dense_rank() OVER (ORDER BY year) AS pos
             FROM (SELECT DISTINCT year FROM flagged WHERE year IS NOT NULL)),
    nm AS (SELECT hospital_name AS e, a.pos, avg(net_income) AS v FROM flagged JOIN axis a USING (year)
           WHERE hospital_name IS NOT NULL AND net_income IS NOT NULL GROUP BY hospital_name, a.pos),
    nl AS (SELECT e, max(pos) AS pos FROM nm GROUP BY e),
    np AS (SELECT nl.e AS hospital_name,
                  CASE WHEN c.v > 0 AND b1.v < 0 AND b2.v < 0 THEN 1 ELSE 0 END AS newly_positive
           FROM nl JOIN nm c ON c.e = nl.e AND c.pos = nl.pos
           LEFT JOIN nm b1 ON b1.e = nl.e AND b1.pos = nl.pos - 1
           LEFT JOIN nm b2 ON b2.e = nl.e AND b2.pos = nl.pos - 2),
    jm AS (SELECT ccn AS e, a.pos, avg(long_term_liabilities) AS v FROM flagged JOIN axis a USING (year)
           WHERE ccn IS NOT NULL AND long_term_liabilities IS NOT NULL GROUP BY ccn, a.pos),
    jr AS (SELECT c.e, c.pos, (c.v - p.v) / p.v AS rate FROM jm c JOIN jm p ON p.e = c.e AND p.pos = c.pos - 1
           WHERE p.v <> 0),
    jb AS (SELECT e AS ccn, max(CASE WHEN rate > 0.25 THEN 1 ELSE 0 END) AS just_built FROM (
             SELECT *, row_number() OVER (PARTITION BY e ORDER BY pos DESC) AS rn FROM jr) WHERE rn <= 3
           GROUP BY e),
    rm AS (SELECT ccn, year, avg(long_term_liabilities) AS d, avg(ebitdar) AS e FROM flagged
           WHERE ccn IS NOT NULL GROUP BY ccn, year),
    rb AS (SELECT ccn, CASE WHEN d / e > 0 AND d / e < 0.25 THEN 1 ELSE 0 END AS ready_to_build FROM (
             SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY year DESC) AS rn FROM rm
             WHERE d IS NOT NULL AND e IS NOT NULL AND e <> 0) WHERE rn = 1)
SELECT l.ccn, l.report_id, l.year,
       l.flag_ebitdar + l.flag_low_debt + l.flag_positive_cash + l.flag_cash_65d + l.flag_margin_3pct
         + l.flag_assets_100d + l.flag_reimbursement + l.flag_receivables_88d AS flags_passed,
       coalesce(jb.just_built, 0) AS just_built, coalesce(rb.ready_to_build, 0) AS ready_to_build,
       coalesce(np.newly_positive, 0) AS newly_positive, s.eligible_for_cah
FROM latest l LEFT JOIN jb ON jb.ccn = l.ccn LEFT JOIN rb ON rb.ccn = l.ccn
LEFT JOIN np ON np.hospital_name = l.hospital_name LEFT JOIN screened s ON s.ccn = l.ccn"""
