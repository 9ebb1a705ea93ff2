"""Cell-level jobs: typed scans, delivery inventory and cell profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.operators.stats import exact_median
from costlens.sources.cells import (
    current_cells,
    deliveries,
    form_id,
    nan_to_null,
    read_cell_table,
    typed_cells,
    with_cell_keys,
)

FIRST_YEAR = 2015


def read_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Both raw cell tables as typed cells with year and form id; every row kept."""
    return typed_cells(read_cell_table(spark, folder, "alpha"), read_cell_table(spark, folder, "nmrc"))


def read_cell_years(spark: SparkSession, folder: str, first_year: int = FIRST_YEAR) -> DataFrame:
    """Inventory of yearly deliveries per kind from ``first_year`` to the newest year.

    The per-file aggregate is tiny, so the year spine is built from it with
    ``sequence``/``explode`` and joined back without touching the cells again.
    """
    per_kind = []
    for kind in ("alpha", "nmrc"):
        d = deliveries(read_cell_table(spark, folder, kind)).where(F.col("year").isNotNull())
        per_kind.append(d.withColumn("kind", F.lit(kind)))
    dels = per_kind[0].unionByName(per_kind[1])
    summary = dels.groupBy("kind", "year").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max(F.struct("landed_at", "file_name", "rows")).alias("cur"),
    )
    top = dels.agg(F.max("year").alias("max_year"))
    spine = top.select(
        F.explode(
            F.when(
                F.col("max_year") >= first_year,
                F.sequence(F.lit(first_year), F.col("max_year")),
            ).otherwise(F.array().cast("array<int>"))
        ).alias("year")
    ).select(F.explode(F.array(F.lit("alpha"), F.lit("nmrc"))).alias("kind"), "year")
    joined = spine.join(summary, ["kind", "year"], "left")
    return joined.select(
        "kind",
        F.col("year").cast("int").alias("year"),
        F.coalesce(F.col("deliveries"), F.lit(0)).cast("long").alias("deliveries"),
        F.col("cur.file_name").alias("current_file"),
        F.col("cur.landed_at").alias("current_landed_at"),
        F.col("cur.rows").cast("long").alias("current_rows"),
        F.when(F.coalesce(F.col("deliveries"), F.lit(0)) > 0, 1).otherwise(0).alias("present"),
    )


def cell_rows_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Current cells and the reports they describe, per kind and year."""
    frames = []
    for kind in ("alpha", "nmrc"):
        cur = current_cells(read_cell_table(spark, folder, kind))
        frames.append(
            cur.groupBy("year")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("report_id").alias("reports"))
            .select(F.lit(kind).alias("kind"), "year", "rows", "reports")
        )
    return frames[0].unionByName(frames[1])


def current_numeric_cells(spark: SparkSession, folder: str) -> DataFrame:
    cur = current_cells(read_cell_table(spark, folder, "nmrc"))
    return cur.select(
        "report_id", "year", "worksheet",
        form_id(F.col("worksheet"), F.col("line"), F.col("col")).alias("form_id"),
        nan_to_null(F.col("value")).alias("value"),
    )


def cell_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the current numeric cells."""
    cells = current_numeric_cells(spark, folder)
    counts = cells.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("year").alias("years"),
        F.count_distinct("report_id").alias("reports"),
        F.count_distinct("worksheet").alias("worksheets"),
        F.count_distinct("form_id").alias("form_ids"),
        F.avg("value").alias("value_mean"),
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    ).withColumn("_one", F.lit(1))
    median = exact_median(cells, [], "value", "value_median").withColumn("_one", F.lit(1))
    counts = counts.join(median, "_one", "left")
    return counts.select(
        "rows", "years", "reports", "worksheets", "form_ids",
        "value_mean", "value_median", "value_min", "value_max", "null_values",
    )


def top_worksheets(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` worksheet codes with the most current numeric cells (ties by code)."""
    cells = current_cells(read_cell_table(spark, folder, "nmrc")).select("worksheet")
    counted = cells.groupBy("worksheet").agg(F.count(F.lit(1)).alias("cells"))
    top = counted.orderBy(F.col("cells").desc(), F.col("worksheet").asc()).limit(k)
    # the ranking window sees at most k rows
    w = Window.orderBy(F.col("cells").desc(), F.col("worksheet").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "worksheet", "cells")


__all__ = [
    "read_cells", "read_cell_years", "cell_rows_by_year", "cell_profile", "top_worksheets",
    "with_cell_keys",
]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the same results from plain scans, windows and unions.

def _reference_sql():
    from costlens.plans.reports import _cell_sql

    year = ("TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_name, '[^/]*$'), "
            "'(?i)hosp10_([0-9]{4})', 1), '') AS INTEGER)")
    col5 = "CASE WHEN length(col) < 5 THEN lpad(col, 5, '0') ELSE col END"
    read_cells = f"""
SELECT 'alpha' AS kind, report_id, {year} AS year, worksheet, line, {col5} AS col, value AS text_value,
       CAST(NULL AS DOUBLE) AS num_value, worksheet || ',' || CAST(line AS VARCHAR) || ',' || {col5} AS form_id,
       file_name, landed_at FROM cost_alpha
UNION ALL
SELECT 'nmrc', report_id, {year}, worksheet, line, {col5}, CAST(NULL AS VARCHAR),
       CASE WHEN isnan(value) THEN NULL ELSE value END, worksheet || ',' || CAST(line AS VARCHAR) || ',' || {col5},
       file_name, landed_at FROM cost_nmrc"""
    current = "WITH " + _cell_sql("alpha") + "," + _cell_sql("nmrc")
    rows_by_year = f"""{current}
SELECT 'alpha' AS kind, year, count(*) AS rows, count(DISTINCT report_id) AS reports FROM alpha_cur GROUP BY year
UNION ALL
SELECT 'nmrc', year, count(*), count(DISTINCT report_id) FROM nmrc_cur GROUP BY year"""
    profile = f"""{current}
SELECT count(*) AS rows, count(DISTINCT year) AS years, count(DISTINCT report_id) AS reports,
  count(DISTINCT worksheet) AS worksheets,
  count(DISTINCT worksheet || ',' || CAST(line AS VARCHAR) || ',' || col) AS form_ids,
  avg(value) AS value_mean, median(value) AS value_median, min(value) AS value_min, max(value) AS value_max,
  count(*) FILTER (WHERE value IS NULL) AS null_values
FROM nmrc_cur"""
    top = f"""{current},
    c AS (SELECT worksheet, count(*) AS cells FROM nmrc_cur GROUP BY worksheet)
SELECT CAST(row_number() OVER (ORDER BY cells DESC, worksheet) AS INTEGER) AS rank, worksheet, cells
FROM c ORDER BY cells DESC, worksheet LIMIT 10"""
    years = f"""WITH d AS (
  SELECT 'alpha' AS kind, {year} AS year, file_name, landed_at, count(*) AS n FROM cost_alpha GROUP BY ALL
  UNION ALL
  SELECT 'nmrc', {year}, file_name, landed_at, count(*) FROM cost_nmrc GROUP BY ALL),
d2 AS (SELECT * FROM d WHERE year IS NOT NULL),
spine AS (SELECT k.kind, y.year FROM (VALUES ('alpha'), ('nmrc')) k(kind),
          (SELECT unnest(range({FIRST_YEAR}, (SELECT max(year) FROM d2) + 1)) AS year) y),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kind, year
          ORDER BY landed_at DESC, file_name DESC, n DESC) AS rn FROM d2) WHERE rn = 1),
cnt AS (SELECT kind, year, count(*) AS deliveries FROM d2 GROUP BY kind, year)
SELECT s.kind, CAST(s.year AS INTEGER) AS year, coalesce(c.deliveries, 0) AS deliveries,
  cur.file_name AS current_file, cur.landed_at AS current_landed_at, cur.n AS current_rows,
  CASE WHEN coalesce(c.deliveries, 0) > 0 THEN 1 ELSE 0 END AS present
FROM spine s LEFT JOIN cnt c USING (kind, year) LEFT JOIN cur USING (kind, year)"""
    return read_cells, rows_by_year, profile, top, years


READ_CELLS_SQL, CELL_ROWS_BY_YEAR_SQL, CELL_PROFILE_SQL, TOP_WORKSHEETS_SQL, READ_CELL_YEARS_SQL = _reference_sql()
