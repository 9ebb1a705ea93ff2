"""Trend-signal jobs over the report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions import finance
from costlens.operators import trends as T
from costlens.plans.reports import REPORT_CTES_SQL, reports

MATRICES = (("net_income", "hospital_name"), ("long_term_liabilities", "ccn"))


def entity_year_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Mean net income per hospital name and year, and mean liabilities per facility and year."""
    rep = reports(spark, folder)
    frames = [
        T.entity_year_means(rep, entity, measure).select(
            F.lit(measure).alias("measure"), F.col(entity).alias("entity"), "year",
            F.col("mean").alias("mean_value"),
        )
        for measure, entity in MATRICES
    ]
    return frames[0].unionByName(frames[1])


def newly_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital name: a turn to positive net income after two losing axis years."""
    return T.newly_positive(reports(spark, folder))


def just_built(spark: SparkSession, folder: str) -> DataFrame:
    """Per facility: a jump of over 25% in liabilities among its last three valid rates."""
    return T.just_built(reports(spark, folder))


def ready_to_build(spark: SparkSession, folder: str) -> DataFrame:
    """Per facility: liabilities under a quarter of earnings in the latest year with both."""
    return T.ready_to_build(reports(spark, folder))


def forward_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each report labeled by the next report's rise in long-term liabilities."""
    cols = ["report_id", "year", "ccn", "long_term_liabilities"]
    return T.forward_label(reports(spark, folder).select(*cols)).select(
        *cols, "ltl_next", "built_10m", "built_20m"
    )


def with_ebitda(rep: DataFrame) -> DataFrame:
    return rep.withColumn("ebitda", finance.ebitda())


def yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year percent growth of summed EBITDA across successive report years."""
    rep = with_ebitda(reports(spark, folder, keep_parts=True))
    return T.yearly_growth(rep, "ebitda").select(
        "year", F.col("total").alias("ebitda_sum"), "growth_pct"
    )


_AXIS = """
    axis AS (SELECT year, dense_rank() OVER (ORDER BY year) AS pos
             FROM (SELECT DISTINCT year FROM flagged WHERE year IS NOT NULL))"""

ENTITY_YEAR_MATRIX_SQL = f"""WITH {REPORT_CTES_SQL}
SELECT 'net_income' AS measure, hospital_name AS entity, year, avg(net_income) AS mean_value
FROM flagged WHERE hospital_name IS NOT NULL AND net_income IS NOT NULL GROUP BY hospital_name, year
UNION ALL
SELECT 'long_term_liabilities', ccn, year, avg(long_term_liabilities)
FROM flagged WHERE ccn IS NOT NULL AND long_term_liabilities IS NOT NULL GROUP BY ccn, year"""

NEWLY_POSITIVE_SQL = f"""WITH {REPORT_CTES_SQL}, {_AXIS},
    m AS (SELECT hospital_name AS e, a.pos, avg(net_income) AS v FROM flagged f JOIN axis a USING (year)
          WHERE hospital_name IS NOT NULL AND net_income IS NOT NULL GROUP BY hospital_name, a.pos),
    last AS (SELECT e, max(pos) AS pos FROM m GROUP BY e),
    names AS (SELECT DISTINCT hospital_name AS e FROM flagged WHERE hospital_name IS NOT NULL)
SELECT n.e AS hospital_name,
       CASE WHEN cur.v > 0 AND b1.v < 0 AND b2.v < 0 THEN 1 ELSE 0 END AS newly_positive
FROM names n
LEFT JOIN last l ON l.e = n.e
LEFT JOIN m cur ON cur.e = n.e AND cur.pos = l.pos
LEFT JOIN m b1 ON b1.e = n.e AND b1.pos = l.pos - 1
LEFT JOIN m b2 ON b2.e = n.e AND b2.pos = l.pos - 2"""

JUST_BUILT_SQL = f"""WITH {REPORT_CTES_SQL}, {_AXIS},
    m AS (SELECT ccn AS e, a.pos, avg(long_term_liabilities) AS v FROM flagged f JOIN axis a USING (year)
          WHERE ccn IS NOT NULL AND long_term_liabilities IS NOT NULL GROUP BY ccn, a.pos),
    r AS (SELECT c.e, c.pos, (c.v - p.v) / p.v AS rate FROM m c JOIN m p ON p.e = c.e AND p.pos = c.pos - 1
          WHERE p.v <> 0),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY pos DESC) AS rn FROM r),
    ents AS (SELECT DISTINCT ccn AS e FROM flagged WHERE ccn IS NOT NULL)
SELECT ents.e AS ccn,
       CASE WHEN EXISTS (SELECT 1 FROM ranked WHERE ranked.e = ents.e AND rn <= 3 AND rate > 0.25)
            THEN 1 ELSE 0 END AS just_built
FROM ents"""

READY_TO_BUILD_SQL = f"""WITH {REPORT_CTES_SQL},
    m AS (SELECT ccn, year, avg(long_term_liabilities) AS d, avg(ebitdar) AS e FROM flagged
          WHERE ccn IS NOT NULL GROUP BY ccn, year),
    ok AS (SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY year DESC) AS rn FROM m
           WHERE d IS NOT NULL AND e IS NOT NULL AND e <> 0),
    ents AS (SELECT DISTINCT ccn FROM flagged WHERE ccn IS NOT NULL)
SELECT ents.ccn, ok.d / ok.e AS ratio,
       CASE WHEN ok.d / ok.e > 0 AND ok.d / ok.e < 0.25 THEN 1 ELSE 0 END AS ready_to_build
FROM ents LEFT JOIN ok ON ok.ccn = ents.ccn AND ok.rn = 1"""

FORWARD_LABEL_SQL = f"""WITH {REPORT_CTES_SQL},
    seq AS (SELECT report_id, year, ccn, long_term_liabilities,
                   lead(long_term_liabilities) OVER (PARTITION BY ccn ORDER BY year, report_id) AS ltl_next
            FROM flagged WHERE ccn IS NOT NULL)
SELECT report_id, year, ccn, long_term_liabilities, ltl_next,
       CASE WHEN ltl_next - long_term_liabilities >= 10000000 THEN 1 ELSE 0 END AS built_10m,
       CASE WHEN ltl_next - long_term_liabilities >= 20000000 THEN 1 ELSE 0 END AS built_20m
FROM seq WHERE ltl_next IS NOT NULL"""

_EBITDA = ("CASE WHEN net_income IS NOT NULL OR interest IS NOT NULL OR taxes IS NOT NULL OR "
           "depreciation IS NOT NULL THEN coalesce(net_income, 0) + coalesce(interest, 0) + "
           "coalesce(taxes, 0) + coalesce(depreciation, 0) END")

YOY_GROWTH_SQL = f"""WITH {REPORT_CTES_SQL},
    s AS (SELECT year, sum({_EBITDA}) AS ebitda_sum FROM flagged WHERE year IS NOT NULL GROUP BY year),
    p AS (SELECT year, ebitda_sum, lag(ebitda_sum) OVER (ORDER BY year) AS prev FROM s)
SELECT year, ebitda_sum,
       CASE WHEN prev <> 0 THEN (ebitda_sum - prev) / abs(prev) * 100 END AS growth_pct
FROM p"""
