"""Report-table jobs: pivot, full refresh and the latest screens per facility."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import catalog
from costlens.functions import finance
from costlens.operators.grouping import top_per_key
from costlens.operators.reports import REPORT_COLUMNS, derive_reports
from costlens.operators.reshape import NETWORK_MARK, pivot_cells
from costlens.session import output_dir
from costlens.sources import store
from costlens.sources.archives import read_records
from costlens.sources.cells import current_cells, delivered_files, read_cell_table

log = logging.getLogger(__name__)

PIVOT_COLUMNS = ("report_id", "year") + tuple(f.name for f in catalog.FIELDS)
FIRST_YEAR = 2015


def current_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog fields of every report in each year's latest delivery, with the network mark."""
    alpha = current_cells(read_cell_table(spark, folder, "alpha"))
    nmrc = current_cells(read_cell_table(spark, folder, "nmrc"))
    return pivot_cells(alpha, nmrc, keep_network_mark=True)


def pivot_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per report with the 31 catalog fields as stored."""
    return current_pivot(spark, folder).select(*PIVOT_COLUMNS)


def kept_pivot(pivoted: DataFrame) -> DataFrame:
    """``pivoted`` read back from a new table, so that cells are scanned once.

    Reports join their own averages, and most jobs use them several times over.
    """
    spark = pivoted.sparkSession
    path = store.write_table(pivoted, output_dir(spark), "pivoted_reports")
    return spark.read.schema(pivoted.schema).parquet(path)


def reports(spark: SparkSession, folder: str, keep_parts: bool = False) -> DataFrame:
    """The report table: labels, measures, average income and flags, over a pivot that is written first."""
    return derive_reports(kept_pivot(current_pivot(spark, folder)), keep_parts=keep_parts)


def missing_years(alpha: DataFrame, nmrc: DataFrame, first_year: int = FIRST_YEAR) -> list[int]:
    """Years from ``first_year`` to the newest delivered that lack a file of either kind.

    Read from the per-file delivery listing (one row per file), not the cells.
    """
    found = [{r["year"] for r in delivered_files(cells) if r["year"] is not None} for cells in (alpha, nmrc)]
    newest = max(found[0] | found[1], default=first_year - 1)
    return [y for y in range(first_year, newest + 1) if y not in found[0] & found[1]]


def write_reports(alpha: DataFrame, nmrc: DataFrame, root: str) -> DataFrame:
    """Build the report table from every year's current cells and write it by year.

    The returned frame reads the written table, so later steps start from the files instead of
    recomputing the pivot. Years without a file of both kinds are logged.
    """
    spark = alpha.sparkSession
    gaps = missing_years(alpha, nmrc)
    if gaps:
        log.warning("no cell file of one or both kinds for years %s", gaps)
    spark.sparkContext.setJobDescription(f"report table, missing years {gaps}")
    pivoted = pivot_cells(current_cells(alpha), current_cells(nmrc), keep_network_mark=True)
    built = derive_reports(kept_pivot(pivoted))
    path = store.write_table(built, root, "reports", partition_by=["year"])
    return spark.read.schema(built.schema).parquet(path).select(*REPORT_COLUMNS)


def full_refresh(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Build the report table from the cell tables and write it by year (see :func:`write_reports`)."""
    alpha, nmrc = (read_cell_table(spark, folder, kind) for kind in ("alpha", "nmrc"))
    return write_reports(alpha, nmrc, out_root or output_dir(spark))


def refresh_from_files(spark: SparkSession, landing: str, out_root: str | None = None) -> DataFrame:
    """Build the report table straight from landed cell files, zipped or plain CSV, and write it by year.

    All records are written once, by kind, with rejected ones in a partition of their own that keeps
    their file names. Empty text counts as null, since CSV files don't tell them apart.
    """
    root = out_root or output_dir(spark)
    records = read_records(spark, landing).withColumn("is_cell", F.col("rejected").isNull())
    path = store.write_table(records, root, "landed_records", partition_by=["is_cell", "kind"])
    landed = spark.read.schema(records.schema).parquet(path)
    rejected = landed.where("NOT is_cell").groupBy("file_name").count().collect()  # at most one row for each file
    for row in rejected:
        log.warning("%s: %s records are no cells and stand in %s", row["file_name"], row["count"], path)
    value = F.when(F.col("value") != "", F.col("value"))

    def cells(kind: str, value: Column) -> DataFrame:
        columns = ["report_id", "worksheet", "line", "col", value.alias("value"), "file_name", "landed_at"]
        return landed.where(F.col("is_cell") & (F.col("kind") == kind)).select(*columns)

    return write_reports(cells("alpha", value), cells("nmrc", value.try_cast("double")), root)


def latest_reports(rep: DataFrame) -> DataFrame:
    """Per non-null ccn the report greatest by (year, report_id)."""
    return top_per_key(rep, "ccn", ["year", "report_id"])


def financial_screen_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Which facilities pass the screens in their latest report, and how many."""
    cols = ["ccn", "report_id", "year", "hospital_name", *finance.FLAGS]
    latest = latest_reports(reports(spark, folder).select(*cols))
    return latest.select(*cols, finance.flags_passed().alias("flags_passed"))


def latest_per_facility(spark: SparkSession, folder: str) -> DataFrame:
    """The newest report of each facility across the whole history."""
    cols = ["ccn", "report_id", "year", "hospital_name", "long_term_liabilities"]
    return latest_reports(reports(spark, folder).select(*cols))


__all__ = [
    "current_pivot", "pivot_reports", "reports", "full_refresh", "missing_years",
    "latest_reports", "financial_screen_latest", "latest_per_facility", "NETWORK_MARK",
]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for testing the jobs above. It is written in another
# shape on purpose: a window picks each year's current file, and every catalog
# field is a separate aggregate joined onto the set of report keys.


def _cell_sql(kind: str, select: str = "current", p: str = "") -> str:
    """Cells of one kind: each year's current file, the newest-landed batch, or history without it."""
    table = "cost_alpha" if kind == "alpha" else "cost_nmrc"
    value = "value" if kind == "alpha" else "CASE WHEN isnan(value) THEN NULL ELSE value END"
    keyed = f"""
    {p}{kind}_keyed AS (
      SELECT report_id, worksheet, line,
             CASE WHEN length(col) < 5 THEN lpad(col, 5, '0') ELSE col END AS col,
             {value} AS value, landed_at,
             TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_name, '[^/]*$'),
                                            '(?i)hosp10_([0-9]{{4}})', 1), '') AS INTEGER) AS year
      FROM {table}),"""
    newest = "(SELECT max(landed_at) FROM (SELECT landed_at FROM cost_alpha UNION ALL SELECT landed_at FROM cost_nmrc))"
    if select == "batch":
        return keyed + f"""
    {p}{kind}_cur AS (SELECT * FROM {p}{kind}_keyed WHERE year IS NOT NULL AND landed_at = {newest})"""
    before = f"AND landed_at < {newest}" if select == "before" else ""
    return keyed + f"""
    {p}{kind}_cur AS (
      SELECT * FROM (
        SELECT *, max(landed_at) OVER (PARTITION BY year) AS newest FROM {p}{kind}_keyed
        WHERE year IS NOT NULL {before}) WHERE landed_at = newest)"""


def _pivot_sql(p: str = "") -> str:
    keys = " UNION ".join(
        f"SELECT report_id, year FROM {p}{f.kind}_cur WHERE worksheet = '{f.worksheet}' "
        f"AND line = {f.line} AND col = '{f.col}'"
        for f in catalog.FIELDS
    )
    parts = []
    joins = []
    for i, f in enumerate(catalog.FIELDS):
        parts.append(f"f{i}.v AS {f.name}")
        joins.append(
            f"LEFT JOIN (SELECT report_id, year, max(value) AS v, count(*) AS n FROM {p}{f.kind}_cur "
            f"WHERE worksheet = '{f.worksheet}' AND line = {f.line} AND col = '{f.col}' "
            f"GROUP BY report_id, year) f{i} ON f{i}.report_id = k.report_id AND f{i}.year = k.year"
        )
    net = catalog.FIELDS.index(catalog.field("network"))
    return f"""
    {p}report_keys AS ({keys}),
    {p}wide AS (
      SELECT k.report_id, k.year, {', '.join(parts)}, f{net}.n AS network_cells
      FROM {p}report_keys k {' '.join(joins)})"""


def _any(cols):
    return " OR ".join(f"{c} IS NOT NULL" for c in cols)


def _sum0(cols, signs=None):
    signs = signs or [1] * len(cols)
    return " ".join(
        f"{'+' if s > 0 else '-'} coalesce({c}, 0)" for c, s in zip(cols, signs)
    ).lstrip("+ ")


_RECV = ["notes_receivable", "accounts_receivable", "other_receivables", "allowances"]


def report_ctes_sql(select: str = "current", p: str = "", avg_by_year: bool = False) -> str:
    """CTEs ending in ``{p}flagged``: the report table over the chosen cells."""
    avg_keys = "year, hospital_name" if avg_by_year else "hospital_name"
    return (
        _cell_sql("alpha", select, p) + "," + _cell_sql("nmrc", select, p) + "," + _pivot_sql(p) + f""",
    {p}typed AS (
      SELECT w.*,
        CASE WHEN length(regexp_replace(trim(ccn), '\\.0$', '')) < 6
             THEN lpad(regexp_replace(trim(ccn), '\\.0$', ''), 6, '0')
             ELSE regexp_replace(trim(ccn), '\\.0$', '') END AS ccn_n,
        TRY_CAST(trim(control_code) AS DOUBLE) AS control_d
      FROM {p}wide w),
    {p}reports AS (
      SELECT report_id, year, ccn_n AS ccn, hospital_name, street, city, state, zip_code,
        report_start_date,
        CASE WHEN substring(ccn_n, 3, 2) = '13' THEN 'CAH' END AS facility_type,
        CASE WHEN control_d <> floor(control_d) THEN NULL
             WHEN control_d BETWEEN 1 AND 2 THEN 'Non-Profit'
             WHEN control_d BETWEEN 3 AND 6 THEN 'Private'
             WHEN control_d BETWEEN 7 AND 13 THEN 'Government' END AS control_type,
        CASE WHEN network_cells > 0 THEN 'Part of Network' END AS network,
        CASE WHEN rural_code = 1 THEN 'Urban' WHEN rural_code = 2 THEN 'Rural' END AS rural_urban,
        beds, discharges, charity_cost, uncompensated_cost, net_income,
        current_liabilities, long_term_liabilities, cash, operating_expense, other_expense,
        gov_reimbursements, current_assets,
        CASE WHEN {_any(finance.EBITDAR_PARTS)} THEN {_sum0(finance.EBITDAR_PARTS)} END AS ebitdar,
        CASE WHEN {_any(_RECV)} THEN {_sum0(_RECV, [1, 1, 1, -1])} END AS net_receivables,
        CASE WHEN hospital_name IS NOT NULL
             THEN avg(net_income) OVER (PARTITION BY {avg_keys}) END AS net_income_avg,
        current_liabilities + long_term_liabilities AS total_debt,
        operating_expense + other_expense AS total_expenses,
        {', '.join(c for c in ('interest', 'taxes', 'depreciation', 'rent', 'notes_receivable',
                                'accounts_receivable', 'other_receivables', 'allowances',
                                'provider_type', 'control_code', 'rural_code'))}
      FROM {p}typed),
    {p}flagged AS (
      SELECT *,
        CASE WHEN ebitdar > 400000 THEN 1 ELSE 0 END AS flag_ebitdar,
        CASE WHEN total_debt < 5000000 OR total_debt < 5 * net_income_avg THEN 1 ELSE 0 END
          AS flag_low_debt,
        CASE WHEN cash > 0 THEN 1 ELSE 0 END AS flag_positive_cash,
        CASE WHEN cash > operating_expense / 365 * 65 THEN 1 ELSE 0 END AS flag_cash_65d,
        CASE WHEN net_income > 0.03 * total_expenses THEN 1 ELSE 0 END AS flag_margin_3pct,
        CASE WHEN current_assets > operating_expense / 365 * 100 THEN 1 ELSE 0 END
          AS flag_assets_100d,
        CASE WHEN gov_reimbursements > 100000 THEN 1 ELSE 0 END AS flag_reimbursement,
        CASE WHEN net_receivables > operating_expense / 365 * 88 THEN 1 ELSE 0 END
          AS flag_receivables_88d
      FROM {p}reports)"""
    )


REPORT_CTES_SQL = report_ctes_sql()

PIVOT_REPORTS_SQL = (
    "WITH " + _cell_sql("alpha") + "," + _cell_sql("nmrc") + "," + _pivot_sql()
    + f"\nSELECT {', '.join(PIVOT_COLUMNS)} FROM wide"
)

FULL_REFRESH_SQL = f"WITH {REPORT_CTES_SQL}\nSELECT {', '.join(REPORT_COLUMNS)} FROM flagged"

FINANCIAL_SCREEN_LATEST_SQL = f"""WITH {REPORT_CTES_SQL},
    ranked AS (
      SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY year DESC, report_id DESC) AS rn
      FROM flagged WHERE ccn IS NOT NULL)
SELECT ccn, report_id, year, hospital_name, {', '.join(finance.FLAGS)},
       {' + '.join(finance.FLAGS)} AS flags_passed
FROM ranked WHERE rn = 1"""

LATEST_PER_FACILITY_SQL = f"""WITH {REPORT_CTES_SQL},
    ranked AS (
      SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY year DESC, report_id DESC) AS rn
      FROM flagged WHERE ccn IS NOT NULL)
SELECT ccn, report_id, year, hospital_name, long_term_liabilities FROM ranked WHERE rn = 1"""
