"""Field-cleaning and per-report measure jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions import finance, ids, labels
from costlens.plans.reports import REPORT_CTES_SQL, pivot_reports, reports
from costlens.sources.cells import read_cell_table, table_path

CCN_SOURCES = (
    ("geocode_store", ("ccn",)),
    ("geocode_replies", ("ccn",)),
    ("geocode_patches", ("ccn",)),
    ("geocode_calls", ("ccn",)),
    ("distance_store", ("ccn1", "ccn2")),
)


def _alpha_at(spark: SparkSession, folder: str, worksheet: str, line: int, col: str) -> DataFrame:
    cells = read_cell_table(spark, folder, "alpha")
    return cells.where(
        (F.col("worksheet") == worksheet) & (F.col("line") == line)
        & (F.when(F.length("col") < 5, F.lpad("col", 5, "0")).otherwise(F.col("col")) == col)
    ).select(F.col("value").alias("raw"))


def normalize_ccn(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw facility-id spelling across the tables, with its normalized form."""
    raws = _alpha_at(spark, folder, "S200001", 300, "00200")
    for table, cols in CCN_SOURCES:
        df = spark.read.parquet(table_path(folder, table))
        for c in cols:
            raws = raws.unionByName(df.select(F.col(c).alias("raw")))
    distinct = raws.where(F.col("raw").isNotNull()).distinct()
    return distinct.select("raw", ids.normalize_ccn(F.col("raw")).alias("ccn"))


def clean_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw ZIP text, cleaned to five digits under two rules."""
    raws = _alpha_at(spark, folder, "S200001", 200, "00300").distinct()
    return raws.select("raw", ids.zip5(F.col("raw")).alias("zip5"), ids.zip_padded(F.col("raw")).alias("zip_padded"))


def full_address(spark: SparkSession, folder: str) -> DataFrame:
    """The one-line geocoding query and city/state match key of each report."""
    rep = reports(spark, folder)
    return rep.select(
        "report_id", "year",
        ids.full_address(F.col("street"), F.col("city"), F.col("state"), F.col("zip_code")).alias("full_address"),
        ids.match_key(F.col("city"), F.col("state")).alias("match_key"),
    )


def validate_coords(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-edited coordinates read as numbers, out-of-range halves nulled."""
    p = spark.read.parquet(table_path(folder, "geocode_patches"))
    return p.select(
        "patch_id",
        ids.normalize_ccn(F.col("ccn")).alias("ccn"),
        ids.valid_latitude(ids.parse_number(F.col("latitude"))).alias("latitude"),
        ids.valid_longitude(ids.parse_number(F.col("longitude"))).alias("longitude"),
    )


def control_type_detailed(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's control code with the detailed ownership label."""
    piv = pivot_reports(spark, folder)
    return piv.select(
        "report_id", "year",
        labels.whole_number(F.col("control_code")).alias("code"),
        labels.control_type_detail(F.col("control_code")).alias("control_type_detail"),
    )


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Rural status and detailed control type as ordinal numbers."""
    rep = reports(spark, folder, keep_parts=True)
    detail = labels.control_type_detail(F.col("control_code"))
    return rep.select(
        "report_id", "year",
        labels.rural_ordinal(F.col("rural_urban")).cast("int").alias("rural_ord"),
        labels.control_ordinal(detail).cast("int").alias("control_ord"),
    )


def backfill_ebitdar(spark: SparkSession, folder: str) -> DataFrame:
    """EBITDA and EBITDAR from their parts under both null policies."""
    piv = pivot_reports(spark, folder)
    parts = [F.col(c) for c in finance.EBITDAR_PARTS]
    present = sum(F.when(p.isNotNull(), 1).otherwise(0) for p in parts)
    return piv.select(
        "report_id", "year",
        present.cast("int").alias("parts_present"),
        finance.total(parts[:4], "skip").alias("ebitda"),
        finance.total(parts, "skip").alias("ebitdar"),
        finance.total(parts, "zero").alias("ebitdar_zero"),
    )


def debt_expense_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total debt and expenses under the live, zero-fill and skip-null rules."""
    piv = pivot_reports(spark, folder)
    return piv.select(
        "report_id", "year",
        finance.total_debt("live").alias("total_debt_live"),
        finance.total_debt("zero").alias("total_debt_zero"),
        finance.total_debt("skip").alias("total_debt_skip"),
        finance.total_expenses("live").alias("total_expenses_live"),
        finance.total_expenses("skip").alias("total_expenses_skip"),
    )


DESCRIPTORS = ("rural_urban", "control_type", "beds")


def propagate_descriptors(spark: SparkSession, folder: str) -> DataFrame:
    """Copy rural status, control type and beds by facility into a table that lacks them.

    The target is the report table with the three columns wholly null, which
    is when copying happens; each value comes from the facility's newest
    report having it.
    """
    from costlens.operators.grouping import propagate_columns

    rep = reports(spark, folder)
    target = rep.select("report_id", "year", "ccn", *[F.lit(None).cast(rep.schema[c].dataType).alias(c)
                                                       for c in DESCRIPTORS])
    filled = propagate_columns(target, rep, list(DESCRIPTORS))
    return filled.select("report_id", "year", "ccn", *DESCRIPTORS)


_NORM = ("CASE WHEN length(regexp_replace(trim({c}), '\\.0$', '')) < 6 "
         "THEN lpad(regexp_replace(trim({c}), '\\.0$', ''), 6, '0') "
         "ELSE regexp_replace(trim({c}), '\\.0$', '') END")

NORMALIZE_CCN_SQL = f"""WITH raws AS (
  SELECT value AS raw FROM cost_alpha WHERE worksheet = 'S200001' AND line = 300
    AND CASE WHEN length(col) < 5 THEN lpad(col, 5, '0') ELSE col END = '00200'
  UNION SELECT ccn FROM geocode_store UNION SELECT ccn FROM geocode_replies
  UNION SELECT ccn FROM geocode_patches UNION SELECT ccn FROM geocode_calls
  UNION SELECT ccn1 FROM distance_store UNION SELECT ccn2 FROM distance_store)
SELECT raw, {_NORM.format(c='raw')} AS ccn FROM raws WHERE raw IS NOT NULL"""

CLEAN_ZIP_SQL = """WITH raws AS (
  SELECT DISTINCT value AS raw FROM cost_alpha WHERE worksheet = 'S200001' AND line = 200
    AND CASE WHEN length(col) < 5 THEN lpad(col, 5, '0') ELSE col END = '00300')
SELECT raw,
  CASE WHEN regexp_extract(raw, '([0-9]{5})', 1) = '00000' THEN '' ELSE regexp_extract(raw, '([0-9]{5})', 1) END
    AS zip5,
  CASE WHEN length(trim(split_part(raw, '-', 1))) < 5 THEN lpad(trim(split_part(raw, '-', 1)), 5, '0')
       ELSE trim(split_part(raw, '-', 1)) END AS zip_padded
FROM raws"""


def _part(c, cut=None):
    t = f"trim({c})" if cut is None else f"left(trim({c}), {cut})"
    return f"CASE WHEN {t} <> '' AND lower({t}) NOT IN ('nan', 'none', 'null') THEN {t} END"


FULL_ADDRESS_SQL = f"""WITH {REPORT_CTES_SQL},
    p AS (SELECT report_id, year, {_part('street')} AS s, {_part('city')} AS c, {_part('state')} AS st,
                 {_part('zip_code', 10)} AS z FROM flagged)
SELECT report_id, year, NULLIF(concat_ws(', ', s, c, st, z), '') AS full_address,
       CASE WHEN c IS NOT NULL AND st IS NOT NULL THEN lower(c) || '|' || upper(st) END AS match_key
FROM p"""

VALIDATE_COORDS_SQL = f"""WITH p AS (
  SELECT patch_id, {_NORM.format(c='ccn')} AS ccn,
         TRY_CAST(trim(latitude) AS DOUBLE) AS lat, TRY_CAST(trim(longitude) AS DOUBLE) AS lon
  FROM geocode_patches)
SELECT patch_id, ccn, CASE WHEN lat BETWEEN 18 AND 72 THEN lat END AS latitude,
       CASE WHEN lon BETWEEN -172 AND -50 THEN lon END AS longitude FROM p"""

_DETAIL = ("CASE WHEN d <> floor(d) THEN NULL WHEN d IN (1, 2) THEN 'Non-Profit' "
           "WHEN d BETWEEN 3 AND 6 THEN 'Private' WHEN d = 7 THEN 'Government - Federal' "
           "WHEN d = 8 THEN 'Government - City-County' WHEN d = 9 THEN 'Government - County' "
           "WHEN d = 10 THEN 'Government - State' WHEN d IN (11, 13) THEN 'Government' "
           "WHEN d = 12 THEN 'Government - City' END")

CONTROL_TYPE_DETAILED_SQL = f"""WITH {REPORT_CTES_SQL},
    c AS (SELECT report_id, year, TRY_CAST(trim(control_code) AS DOUBLE) AS d FROM flagged)
SELECT report_id, year, CASE WHEN d = floor(d) THEN CAST(d AS INTEGER) END AS code,
       {_DETAIL} AS control_type_detail FROM c"""

ORDINAL_ENCODE_SQL = f"""WITH {REPORT_CTES_SQL},
    c AS (SELECT report_id, year, rural_urban, TRY_CAST(trim(control_code) AS DOUBLE) AS d FROM flagged),
    l AS (SELECT report_id, year, rural_urban, {_DETAIL} AS detail FROM c)
SELECT report_id, year,
  CASE rural_urban WHEN 'Rural' THEN 1 WHEN 'Urban' THEN 0 END AS rural_ord,
  CASE detail WHEN 'Non-Profit' THEN 1 WHEN 'Private' THEN 2 WHEN 'Government - Federal' THEN 3
    WHEN 'Government - City-County' THEN 4 WHEN 'Government - County' THEN 5
    WHEN 'Government - State' THEN 6 WHEN 'Government - City' THEN 7 WHEN 'Government' THEN 8 END
    AS control_ord
FROM l"""

BACKFILL_EBITDAR_SQL = f"""WITH {REPORT_CTES_SQL}
SELECT report_id, year,
  (CASE WHEN net_income IS NULL THEN 0 ELSE 1 END + CASE WHEN interest IS NULL THEN 0 ELSE 1 END
   + CASE WHEN taxes IS NULL THEN 0 ELSE 1 END + CASE WHEN depreciation IS NULL THEN 0 ELSE 1 END
   + CASE WHEN rent IS NULL THEN 0 ELSE 1 END) AS parts_present,
  CASE WHEN coalesce(net_income, interest, taxes, depreciation) IS NOT NULL THEN
    coalesce(net_income, 0) + coalesce(interest, 0) + coalesce(taxes, 0) + coalesce(depreciation, 0) END
    AS ebitda,
  CASE WHEN coalesce(net_income, interest, taxes, depreciation, rent) IS NOT NULL THEN
    coalesce(net_income, 0) + coalesce(interest, 0) + coalesce(taxes, 0) + coalesce(depreciation, 0)
    + coalesce(rent, 0) END AS ebitdar,
  coalesce(net_income, 0) + coalesce(interest, 0) + coalesce(taxes, 0) + coalesce(depreciation, 0)
    + coalesce(rent, 0) AS ebitdar_zero
FROM flagged"""

DEBT_EXPENSE_TOTALS_SQL = f"""WITH {REPORT_CTES_SQL}
SELECT report_id, year,
  current_liabilities + long_term_liabilities AS total_debt_live,
  coalesce(current_liabilities, 0) + coalesce(long_term_liabilities, 0) AS total_debt_zero,
  CASE WHEN coalesce(current_liabilities, long_term_liabilities) IS NOT NULL
       THEN coalesce(current_liabilities, 0) + coalesce(long_term_liabilities, 0) END AS total_debt_skip,
  operating_expense + other_expense AS total_expenses_live,
  CASE WHEN coalesce(operating_expense, other_expense) IS NOT NULL
       THEN coalesce(operating_expense, 0) + coalesce(other_expense, 0) END AS total_expenses_skip
FROM flagged"""

PROPAGATE_DESCRIPTORS_SQL = f"""WITH {REPORT_CTES_SQL},
    pick AS (SELECT ccn,
      arg_max(rural_urban, (year, report_id)) FILTER (WHERE rural_urban IS NOT NULL) AS rural_urban,
      arg_max(control_type, (year, report_id)) FILTER (WHERE control_type IS NOT NULL) AS control_type,
      arg_max(beds, (year, report_id)) FILTER (WHERE beds IS NOT NULL) AS beds
      FROM flagged WHERE ccn IS NOT NULL GROUP BY ccn)
SELECT f.report_id, f.year, f.ccn, p.rural_urban, p.control_type, p.beds
FROM flagged f LEFT JOIN pick p ON p.ccn = f.ccn"""
