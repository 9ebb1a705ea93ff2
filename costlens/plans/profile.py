"""Profiling jobs: summary statistics, distributions and approximate sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions import labels
from costlens.operators.stats import approx_quantiles, exact_median
from costlens.plans.reports import REPORT_CTES_SQL, pivot_reports, reports
from costlens.plans.trends import _EBITDA, with_ebitda

PROFILED_MEASURES = (
    "current_liabilities", "long_term_liabilities", "operating_expense", "other_expense",
    "current_assets", "gov_reimbursements", "net_receivables", "cash",
)
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def _long(rep: DataFrame, measures, keys=()) -> DataFrame:
    """(keys..., metric, value) over non-null values, one pass over the rows."""
    stacked = rep.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                            for m in measures])).alias("kv"),
    )
    return stacked.select(*keys, "kv.metric", "kv.value")


def earnings_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, median, sample deviation, min, max and sum of EBITDA and EBITDAR."""
    rep = with_ebitda(reports(spark, folder, keep_parts=True))
    vals = _long(rep, ["ebitda", "ebitdar"]).where(F.col("value").isNotNull())
    metrics = spark.createDataFrame([("ebitda",), ("ebitdar",)], "metric string")
    stats = vals.groupBy("metric").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.sum("value").alias("sum"),
    ).join(exact_median(vals, ["metric"], "value"), "metric", "left")
    out = metrics.join(stats, "metric", "left")
    return out.select(
        "metric", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean", "median", "stddev", "min", "max", "sum",
    )


def earnings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, median, sum and count of EBITDA per report year."""
    rep = with_ebitda(reports(spark, folder, keep_parts=True)).where(F.col("ebitda").isNotNull())
    stats = rep.groupBy("year").agg(
        F.count("ebitda").alias("count"), F.avg("ebitda").alias("mean"), F.sum("ebitda").alias("sum"),
    )
    med = exact_median(rep, ["year"], "ebitda")
    return stats.join(med, "year", "left").select("year", "count", "mean", "median", "sum")


def metric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, median and sum of the eight balance-sheet and expense measures."""
    vals = _long(reports(spark, folder), PROFILED_MEASURES).where(F.col("value").isNotNull())
    names = spark.createDataFrame([(m,) for m in PROFILED_MEASURES], "metric string")
    stats = vals.groupBy("metric").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.sum("value").alias("sum"),
    ).join(exact_median(vals, ["metric"], "value"), "metric", "left")
    return names.join(stats, "metric", "left").select(
        "metric", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean", "median", "sum",
    )


def approx_metric_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles, 90th and 99th percentiles of the profiled measures.

    ``percentile_approx`` merges fixed-size sketches, so no task ever holds a
    measure's values; each result's rank is within n / ``accuracy`` of exact.
    """
    vals = _long(reports(spark, folder), PROFILED_MEASURES).where(F.col("value").isNotNull())
    names = spark.createDataFrame([(m,) for m in PROFILED_MEASURES], "metric string")
    stats = vals.groupBy("metric").agg(
        F.count("value").alias("n"), approx_quantiles(F.col("value"), list(QUANTILES), accuracy).alias("q")
    )
    out = names.join(stats, "metric", "left")
    cols = [F.col("q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)]
    return out.select("metric", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), *cols)


def approx_distinct_facilities(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Reports and an estimate of distinct facilities per year and state (HyperLogLog++)."""
    rep = reports(spark, folder).withColumn("state", F.upper(F.trim(F.col("state"))))
    return rep.groupBy("year", "state").agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct("ccn", rsd).alias("facilities"),
    )


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of provider type, rural status and hospital name, with distinct counts."""
    piv = pivot_reports(spark, folder)
    whole = labels.whole_number(F.col("provider_type"))
    ptype = F.when(whole.isNotNull(), whole.cast("string")).otherwise(F.col("provider_type").cast("string"))
    rep = piv.select(
        "report_id", "year", ptype.alias("provider_type"),
        labels.rural_urban(F.col("rural_code")).alias("rural_urban"), "hospital_name",
    )
    stacked = rep.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("value"))
                            for c in ("provider_type", "rural_urban", "hospital_name")])).alias("kv")
    ).select("kv.category", "kv.value").where(F.col("value").isNotNull())
    counts = stacked.groupBy("category", "value").agg(F.count(F.lit(1)).alias("reports"))
    distinct = counts.groupBy("category").agg(F.count(F.lit(1)).alias("distinct_values"))
    return counts.join(distinct, "category").select("category", "value", "reports", "distinct_values")


def _profile_sql(measures, extra=""):
    parts = " UNION ALL ".join(f"SELECT '{m}' AS metric, {m} AS value FROM flagged" for m in measures)
    return parts


EARNINGS_SUMMARY_SQL = f"""WITH {REPORT_CTES_SQL},
    v AS (SELECT 'ebitda' AS metric, {_EBITDA} AS value FROM flagged
          UNION ALL SELECT 'ebitdar', ebitdar FROM flagged),
    names AS (SELECT * FROM (VALUES ('ebitda'), ('ebitdar')) t(metric))
SELECT names.metric, count(value) AS count, avg(value) AS mean, median(value) AS median,
       stddev_samp(value) AS stddev, min(value) AS min, max(value) AS max, sum(value) AS sum
FROM names LEFT JOIN v ON v.metric = names.metric AND v.value IS NOT NULL GROUP BY names.metric"""

EARNINGS_BY_YEAR_SQL = f"""WITH {REPORT_CTES_SQL},
    v AS (SELECT year, {_EBITDA} AS e FROM flagged)
SELECT year, count(e) AS count, avg(e) AS mean, median(e) AS median, sum(e) AS sum
FROM v WHERE e IS NOT NULL GROUP BY year"""

METRIC_PROFILE_SQL = f"""WITH {REPORT_CTES_SQL},
    v AS ({_profile_sql(PROFILED_MEASURES)}),
    names AS (SELECT * FROM (VALUES {', '.join(f"('{m}')" for m in PROFILED_MEASURES)}) t(metric))
SELECT names.metric, count(value) AS count, avg(value) AS mean, median(value) AS median,
       sum(value) AS sum
FROM names LEFT JOIN v ON v.metric = names.metric AND v.value IS NOT NULL GROUP BY names.metric"""

CATEGORY_DISTRIBUTION_SQL = f"""WITH {REPORT_CTES_SQL},
    v AS (SELECT 'provider_type' AS category,
                 CASE WHEN provider_type = floor(provider_type)
                      THEN CAST(CAST(provider_type AS BIGINT) AS VARCHAR) END AS value FROM flagged
          UNION ALL SELECT 'rural_urban', rural_urban FROM flagged
          UNION ALL SELECT 'hospital_name', hospital_name FROM flagged),
    c AS (SELECT category, value, count(*) AS reports FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT category, value, reports, count(*) OVER (PARTITION BY category) AS distinct_values FROM c"""
