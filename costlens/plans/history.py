"""History maintenance: recent years, per-delivery unions, year replacement, snapshots."""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens import catalog
from costlens.operators.grouping import top_per_key
from costlens.operators.reports import REPORT_COLUMNS, derive_reports
from costlens.operators.reshape import pivot_cells
from costlens.plans.reports import PIVOT_COLUMNS, kept_pivot, report_ctes_sql, reports
from costlens.session import output_dir
from costlens.sources import store
from costlens.sources.cells import (
    KINDS,
    catalog_filter,
    delivered_files,
    keep_files,
    latest_files,
    read_cell_table,
)


def recent_years(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The ``n`` most recent report years with their report and facility counts."""
    per_year = (
        reports(spark, folder)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("ccn").alias("facilities"))
        .where(F.col("year").isNotNull())
    )
    top = per_year.orderBy(F.col("year").desc()).limit(n)
    w = Window.orderBy(F.col("year").desc())
    return top.select("year", F.row_number().over(w).cast("int").alias("rank"), "reports", "facilities")


def _cells(spark: SparkSession, folder: str):
    return read_cell_table(spark, folder, "alpha"), read_cell_table(spark, folder, "nmrc")


def per_delivery_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports built from each delivery pair's cells alone, tagged with its ``landed_at``."""
    alpha, nmrc = _cells(spark, folder)
    return pivot_cells(alpha, nmrc, by_delivery=True)


def union_years(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery's reports, unioned by name, one copy of each distinct row."""
    return per_delivery_reports(spark, folder).select(*PIVOT_COLUMNS).distinct()


def dedupe_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One row per report key from the unioned deliveries, the latest-landed version."""
    picked = top_per_key(
        per_delivery_reports(spark, folder), ["report_id", "year"], ["landed_at"]
    )
    return picked.select(*PIVOT_COLUMNS)


def report_version_history(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Every version of each report with the time in which it was current; also written by year.

    A report is looked at each time a file of its year lands, with the cells of either kind that were
    current then. A year has few deliveries, so a report's rows are few.
    """
    cells = dict(zip(KINDS, _cells(spark, folder)))
    landed = {k: {(r["year"], r["landed_at"]) for r in delivered_files(c) if r["year"] is not None} for k, c in cells.items()}
    times: dict = {}
    for year, at in sorted(set.union(*landed.values())):
        times.setdefault(year, []).append(at)

    def states(kind: str) -> DataFrame:
        """The fields of one kind at each landing time of the year, from the newest file until then."""
        fields = catalog.fields_of(kind)
        rows = []
        for year, moments in times.items():
            current = None
            for step, (at, until) in enumerate(zip(moments, [*moments[1:], None])):
                current = at if (year, at) in landed[kind] else current
                rows.append((year, current, step, at, until))
        schema = "year int, landed_at timestamp_ntz, step int, at timestamp_ntz, until timestamp_ntz"
        steps = F.broadcast(spark.createDataFrame(rows, schema))  # a row for each delivery
        versions = pivot_cells(cells[kind], cells[kind], fields, by_delivery=True)
        return versions.join(steps, ["year", "landed_at"]).drop("landed_at")

    alpha, nmrc = (states(kind) for kind in KINDS)
    nmrc = nmrc.withColumnsRenamed({"at": "_at", "until": "_until"})
    both = alpha.join(nmrc, ["report_id", "year", "step"], "full")
    both = both.withColumns({"at": F.coalesce("at", "_at"), "until": F.coalesce("until", "_until")})
    names = [f.name for f in catalog.FIELDS]
    report = Window.partitionBy("report_id", "year").orderBy("step")
    state = F.struct("step", F.struct(*names).alias("fields"))
    before = F.lag(state).over(report)
    same = (before["step"] == F.col("step") - 1) & before["fields"].eqNullSafe(F.struct(*names))
    marked = both.withColumn("starts", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    numbered = marked.withColumn("version", F.sum("starts").over(report))
    versions = numbered.groupBy("report_id", "year", "version").agg(
        F.min("at").alias("valid_from"), F.max_by("until", "step").alias("valid_to"),
        *[F.max(name).alias(name) for name in names],  # all rows of a version have the same fields
    ).select("report_id", "year", "valid_from", "valid_to", *names)
    path = store.write_table(versions, out_root or output_dir(spark), "report_versions", partition_by=["year"])
    return spark.read.schema(versions.schema).parquet(path).select(*versions.columns)


def chosen_files(spark: SparkSession, folder: str, history_before_batch: bool):
    """The files of the newest-landed delivery and those of history, by kind, and the batch year.

    The delivered files of both kinds are listed once (one row per file). The batch is every file
    with the greatest landed_at; its year is the batch year. With ``history_before_batch`` each
    year's history is its latest delivery that landed before the batch, otherwise its latest one.
    """
    files = {k: delivered_files(c) for k, c in zip(KINDS, _cells(spark, folder))}
    dated = {k: [r for r in files[k] if r["year"] is not None] for k in KINDS}
    every = [r for k in KINDS for r in dated[k]]
    newest = max((r["landed_at"] for r in every), default=None)
    year = max((r["year"] for r in every if r["landed_at"] == newest), default=None)
    batch = {k: [r for r in dated[k] if r["landed_at"] == newest] for k in KINDS}
    history = {
        k: latest_files([r for r in dated[k] if not history_before_batch or r["landed_at"] < newest]) for k in KINDS
    }
    return batch, history, year


def all_deliveries(spark: SparkSession, folder: str) -> list[tuple]:
    """(landed_at, year, files by kind) of every delivered pair of files, in the order of landing."""
    pairs: dict = {}
    for kind, cells in zip(KINDS, _cells(spark, folder)):
        for file in delivered_files(cells):
            if file["year"] is not None:
                pairs.setdefault((file["landed_at"], file["year"]), {k: [] for k in KINDS})[kind].append(file)
    return [(*pair, pairs[pair]) for pair in sorted(pairs)]


def cells_of(spark: SparkSession, folder: str, files: dict) -> tuple[DataFrame, DataFrame]:
    """The text and the numeric cells of the given files of either kind."""
    alpha, nmrc = _cells(spark, folder)
    return keep_files(alpha, files["alpha"]), keep_files(nmrc, files["nmrc"])


def batch_and_history(spark: SparkSession, folder: str, history_before_batch: bool):
    """Cells of the newest-landed delivery pair, of every year's current delivery, and the batch year."""
    batch, history, year = chosen_files(spark, folder, history_before_batch)
    return cells_of(spark, folder, batch), cells_of(spark, folder, history), year


def reports_by_delivery(spark: SparkSession, folder: str, deliveries: list[tuple]) -> DataFrame:
    """The reports of each delivered pair as a monthly run builds them, with ``landed_at``, in one pass over the cells."""
    files = {k: [f for *_, of_kind in deliveries for f in of_kind[k]] for k in KINDS}
    pivoted = pivot_cells(*cells_of(spark, folder, files), keep_network_mark=True, by_delivery=True)
    rows = derive_reports(kept_pivot(pivoted), income_avg_keys=("landed_at", "year", "hospital_name"), keep_parts=True)
    return rows.select("landed_at", *REPORT_COLUMNS)


def made_from(files: dict, year: int) -> str:
    """The deliveries that a year's rows come from: kind, landing time and rows of each file."""
    return "; ".join(
        sorted(f"{k} {r['landed_at']} {r['file_name']} {r['rows']}" for k in KINDS for r in files[k] if r["year"] == year)
    )


def years_in(files: dict) -> set[int]:
    return {r["year"] for k in KINDS for r in files[k]}


def history_path(root: str, table: str, folder: str) -> str:
    """The lasting yearly table that belongs to one folder of cell tables."""
    return f"{root}/{table}-{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:12]}"


def keep_history(
    spark: SparkSession, folder: str, path: str, build: Callable[[DataFrame, DataFrame], DataFrame],
    history_before_batch: bool,
) -> int | None:
    """Bring the stored history up to the newest delivery and return the year of that batch.

    A year is built again only if its delivery is not the one that its stored rows were made from,
    so a monthly run builds the delivered year and leaves all other partitions as they are.
    """
    batch, history, year = chosen_files(spark, folder, history_before_batch)
    stored = store.year_sources(spark, path)
    for files in ({k: [r for r in history[k] if r["year"] not in years_in(batch)] for k in KINDS}, batch):
        new = {y: made_from(files, y) for y in years_in(files) if stored.get(y) != made_from(files, y)}
        if new:
            chosen = {k: [r for r in files[k] if r["year"] in new] for k in KINDS}
            store.replace_years(build(*cells_of(spark, folder, chosen)), path, new)
    return year


def files_of_year(files: dict, year: int | None) -> dict:
    return {k: [r for r in files[k] if r["year"] == year] for k in KINDS}


def newest_report_year(spark: SparkSession, folder: str, files: dict, exclude: int | None = None) -> int | None:
    """Greatest year having a report in the given files, from cells at catalog coordinates (no pivot needed).

    A (report, year) has a report row exactly when it has a catalog cell. Years are tried from the
    newest on, and each only until its first such cell.
    """
    for year in sorted(years_in(files) - {exclude}, reverse=True):
        alpha, nmrc = cells_of(spark, folder, files_of_year(files, year))
        found = catalog_filter(alpha, "alpha").select("year").unionByName(catalog_filter(nmrc, "nmrc").select("year"))
        if not found.isEmpty():
            return year
    return None


def replace_year(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Replace the newly delivered year in the stored history with that delivery's reports.

    The history is one lasting table; only partitions of years with another delivery than before
    are written. Applying the batch again changes nothing.
    """
    cols = ["report_id", "year", "ccn", "long_term_liabilities", "source_landed_at"]

    def build(alpha: DataFrame, nmrc: DataFrame) -> DataFrame:
        pivoted = pivot_cells(alpha, nmrc, keep_network_mark=True, keep_landed_at=True)
        return derive_reports(pivoted, keep_parts=True).withColumnRenamed("landed_at", "source_landed_at").select(*cols)

    path = history_path(out_root or output_dir(spark), "history", folder)
    if keep_history(spark, folder, path, build, history_before_batch=True) is None:
        return build(*batch_and_history(spark, folder, True)[0])
    return store.read_years(spark, path).select(*cols)


def clean_year_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the newest delivery: keep its year's rows that name a facility id or a name."""
    (ba, bn), _, year = batch_and_history(spark, folder, history_before_batch=True)
    batch = derive_reports(pivot_cells(ba, bn, keep_network_mark=True))
    filled = batch.withColumn("year", F.coalesce(F.col("year"), F.lit(year)))
    kept = filled.where(F.col("year") == F.lit(year)).where(
        F.col("ccn").isNotNull() | F.col("hospital_name").isNotNull()
    )
    return kept.select("report_id", "year", "ccn", "hospital_name")


def snapshot_from(
    history: DataFrame, batch: DataFrame, year: int | None, newest_history_year: int | None
) -> DataFrame:
    """One row per facility: the batch plus last year when history reaches it.

    When the newest history year is the year before the batch, both are
    combined and the newest report per facility wins; otherwise the batch
    alone is used and the smallest report id per facility wins.
    """
    if year is not None and newest_history_year == year - 1:
        pool = history.where(F.col("year") == year - 1).unionByName(batch)
        return top_per_key(pool, "ccn", ["year", "report_id"])
    return top_per_key(batch, "ccn", ["report_id"], smallest=True)


def monthly_reports(alpha: DataFrame, nmrc: DataFrame) -> DataFrame:
    """Reports as a monthly run builds them: average net income per year and hospital name."""
    pivoted = kept_pivot(pivot_cells(alpha, nmrc, keep_network_mark=True))
    return derive_reports(pivoted, income_avg_keys=("year", "hospital_name"))


def monthly_parts(spark: SparkSession, folder: str):
    """(reports of the year before the batch, batch reports, batch year, newest year of history before it).

    The batch is the newest-landed delivery pair; the year before comes from its latest delivery. A
    snapshot takes no other year, so the cells of older deliveries are not read.
    """
    batch, history, year = chosen_files(spark, folder, history_before_batch=False)
    last = files_of_year(history, None if year is None else year - 1)
    newest = newest_report_year(spark, folder, history, exclude=year)
    return monthly_reports(*cells_of(spark, folder, last)), monthly_reports(*cells_of(spark, folder, batch)), year, newest


def current_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One report row per facility for this month (not written)."""
    history, batch, year, newest = monthly_parts(spark, folder)
    return snapshot_from(history, batch, year, newest).select(*REPORT_COLUMNS)


def monthly_snapshot(
    spark: SparkSession,
    folder: str,
    out_root: str | None = None,
    run_date: _dt.date | None = None,
) -> DataFrame:
    """Month-end step: replace the batch year in history, keep a dated copy, build the snapshot.

    The history is one lasting table of which only the delivered year is replaced. Its dated copy is
    named by the run month (``history_MM_YYYY``); copy and snapshot are written anew each time.
    """
    root = out_root or output_dir(spark)
    run_date = run_date or _dt.date.today()
    path = history_path(root, "monthly_history", folder)
    year = keep_history(spark, folder, path, monthly_reports, history_before_batch=False)
    if year is None:
        return current_snapshot(spark, folder)
    history = store.read_years(spark, path).select(*REPORT_COLUMNS)
    copy = store.write_table(history, root, f"history_{run_date:%m_%Y}", partition_by=["year"])
    snapshot = snapshot_of(spark.read.parquet(copy).select(*REPORT_COLUMNS), year)
    return spark.read.parquet(store.write_table(snapshot, root, "snapshot"))


def snapshot_of(history: DataFrame, year: int) -> DataFrame:
    """The snapshot of a history that already holds the batch of ``year``."""
    others = history.where(F.col("year") != year)
    newest = others.agg(F.max("year")).first()[0]
    return snapshot_from(others, history.where(F.col("year") == year), year, newest)


__all__ = [
    "recent_years", "union_years", "dedupe_reports", "replace_year", "clean_year_batch",
    "monthly_snapshot", "snapshot_from", "current_snapshot", "monthly_parts", "batch_and_history", "per_delivery_reports",
]


# Reference SQL (DuckDB) for the snapshot: the batch and history report tables
# are built separately and the snapshot rule is written as two guarded branches.


SNAPSHOT_CTES_SQL = (
    report_ctes_sql("batch", "b_", avg_by_year=True) + ",\n"
    + report_ctes_sql("current", "h_", avg_by_year=True) + """,
    batch_year AS (SELECT max(year) AS y FROM b_flagged),
    hist AS (SELECT * FROM h_flagged WHERE year <> (SELECT y FROM batch_year)),
    joined_mode AS (SELECT (SELECT max(year) FROM hist) = (SELECT y FROM batch_year) - 1 AS j),
    snap AS (
      SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY year DESC, report_id DESC) AS rn
        FROM (SELECT * FROM hist WHERE year = (SELECT y FROM batch_year) - 1 UNION ALL SELECT * FROM b_flagged)
        WHERE ccn IS NOT NULL AND (SELECT j FROM joined_mode)) WHERE rn = 1
      UNION ALL
      SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY report_id) AS rn
        FROM b_flagged WHERE ccn IS NOT NULL AND NOT coalesce((SELECT j FROM joined_mode), false))
      WHERE rn = 1)"""
)

MONTHLY_SNAPSHOT_SQL = f"WITH {SNAPSHOT_CTES_SQL}\nSELECT {', '.join(REPORT_COLUMNS)} FROM snap"

RECENT_YEARS_SQL = f"""WITH {report_ctes_sql()},
    y AS (SELECT year, count(*) AS reports, count(DISTINCT ccn) AS facilities FROM flagged
          WHERE year IS NOT NULL GROUP BY year)
SELECT year, CAST(row_number() OVER (ORDER BY year DESC) AS INTEGER) AS rank, reports, facilities
FROM y ORDER BY year DESC LIMIT 2"""

CLEAN_YEAR_BATCH_SQL = f"""WITH {report_ctes_sql("batch", "b_")}
SELECT report_id, year, ccn, hospital_name FROM b_flagged
WHERE year = (SELECT max(year) FROM b_flagged) AND (ccn IS NOT NULL OR hospital_name IS NOT NULL)"""


def _per_delivery_sql() -> str:
    """CTE ``dwide``: one row per (report_id, year, landed_at) built from that delivery's cells alone."""
    year = ("TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_name, '[^/]*$'), "
            "'(?i)hosp10_([0-9]{4})', 1), '') AS INTEGER)")
    col5 = "CASE WHEN length(col) < 5 THEN lpad(col, 5, '0') ELSE col END"
    cells = f"""dcells AS (
      SELECT 'alpha' AS kind, report_id, {year} AS year, landed_at, worksheet, line, {col5} AS col,
             value AS tv, CAST(NULL AS DOUBLE) AS nv FROM cost_alpha
      UNION ALL
      SELECT 'nmrc', report_id, {year}, landed_at, worksheet, line, {col5}, CAST(NULL AS VARCHAR),
             CASE WHEN isnan(value) THEN NULL ELSE value END FROM cost_nmrc)"""
    hits = " OR ".join(
        f"(kind = '{f.kind}' AND worksheet = '{f.worksheet}' AND line = {f.line} AND col = '{f.col}')"
        for f in catalog.FIELDS
    )
    fields = ", ".join(
        f"max({'tv' if f.kind == 'alpha' else 'nv'}) FILTER (WHERE kind = '{f.kind}' AND worksheet = '{f.worksheet}' "
        f"AND line = {f.line} AND col = '{f.col}') AS {f.name}"
        for f in catalog.FIELDS
    )
    return f"""{cells},
    dwide AS (SELECT report_id, year, landed_at, {fields} FROM dcells
              WHERE year IS NOT NULL AND ({hits}) GROUP BY report_id, year, landed_at)"""


UNION_YEARS_SQL = f"WITH {_per_delivery_sql()}\nSELECT DISTINCT {', '.join(PIVOT_COLUMNS)} FROM dwide"

DEDUPE_REPORTS_SQL = f"""WITH {_per_delivery_sql()}
SELECT {', '.join(PIVOT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id, year ORDER BY landed_at DESC) AS rn FROM dwide)
WHERE rn = 1"""


def _replace_year_sql() -> str:
    def hits(kind):
        return " OR ".join(
            f"(worksheet = '{f.worksheet}' AND line = {f.line} AND col = '{f.col}')" for f in catalog.fields_of(kind)
        )

    def landed(p):
        return f"""{p}landed AS (SELECT report_id, year, max(landed_at) AS source_landed_at FROM (
          SELECT report_id, year, landed_at FROM {p}alpha_cur WHERE {hits('alpha')}
          UNION ALL SELECT report_id, year, landed_at FROM {p}nmrc_cur WHERE {hits('nmrc')}) GROUP BY report_id, year)"""

    return f"""WITH {report_ctes_sql("batch", "b_")}, {report_ctes_sql("before", "h_")},
    {landed("b_")}, {landed("h_")},
    y AS (SELECT max(year) AS y FROM b_flagged)
SELECT f.report_id, f.year, f.ccn, f.long_term_liabilities, l.source_landed_at
FROM h_flagged f JOIN h_landed l USING (report_id, year) WHERE f.year <> (SELECT y FROM y)
UNION ALL
SELECT f.report_id, f.year, f.ccn, f.long_term_liabilities, l.source_landed_at
FROM b_flagged f JOIN b_landed l USING (report_id, year)"""


REPLACE_YEAR_SQL = _replace_year_sql()
