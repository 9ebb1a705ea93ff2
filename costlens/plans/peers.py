"""Comparisons across reports: facilities among their peers, and worksheet cells as signs of later debt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import catalog
from costlens.operators.stats import totals_below
from costlens.plans.history import SNAPSHOT_CTES_SQL, current_snapshot
from costlens.plans.trends import FORWARD_LABEL_SQL, forward_label
from costlens.session import output_dir
from costlens.sources import store
from costlens.sources.cells import current_cells, nan_to_null, pad_left, read_cell_table

# The ratios behind the financial screens: what is divided, and by what.
_DAY = "operating_expense / 365"
MEASURES = {
    "days_cash": ("cash", _DAY),
    "days_assets": ("current_assets", _DAY),
    "days_receivables": ("net_receivables", _DAY),
    "margin": ("net_income", "total_expenses"),
}


def peer_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Each current facility's place among those of its kind and area, by the ratios behind the screens.

    A peer group may hold most facilities, so equal values are counted first and the counts are summed
    in sorted ranges; a group is never sorted in one task.
    """
    ratios = [
        F.struct(F.lit(name).alias("measure"), F.when(F.expr(part) > 0, F.expr(f"{whole} / ({part})")).alias("value"))
        for name, (whole, part) in MEASURES.items()
    ]
    peers = F.concat_ws("|", "m.measure", F.coalesce("rural_urban", F.lit("")), F.coalesce("facility_type", F.lit("")))
    rows = current_snapshot(spark, folder).withColumn("m", F.explode(F.array(*ratios)))
    rows = rows.select("ccn", "m.*", peers.alias("peer_group")).where(F.col("value").isNotNull())
    rows = spark.read.parquet(store.write_table(rows, output_dir(spark), "screen_ratios"))
    counts = rows.groupBy("peer_group", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = totals_below(counts, ["peer_group"], "value", ["n"])
    placed = spark.read.parquet(store.write_table(placed, output_dir(spark), "screen_ratio_ranks"))
    sizes = placed.groupBy("peer_group").agg(F.sum("n").alias("peers"))  # at most 4 x 3 x 2 groups
    upto = F.col("below_n") + F.col("n")
    middle = placed.join(F.broadcast(sizes), "peer_group").groupBy("peer_group", "peers").agg(
        F.min(F.when(upto >= F.floor((F.col("peers") + 1) / 2), F.col("value"))).alias("low"),
        F.min(F.when(upto >= F.floor(F.col("peers") / 2) + 1, F.col("value"))).alias("high"),
    )
    ranked = rows.join(placed.drop("n"), ["peer_group", "value"]).join(F.broadcast(middle), "peer_group")
    return ranked.select(
        "ccn", "measure", "value", "peers", ((F.col("low") + F.col("high")) / 2).alias("peer_median"),
        F.when(F.col("peers") > 1, 100 * F.col("below_n") / (F.col("peers") - 1)).alias("percentile"),
    )


def cell_feature_scan(spark: SparkSession, folder: str) -> DataFrame:
    """How well the values at each numeric worksheet coordinate tell reports before a jump in debt apart.

    Cells move once, by report; from there on only counts of equal values at a coordinate do. On the
    way a number stands for the coordinate, of which there are far fewer than cells.
    """
    built = forward_label(spark, folder).select("report_id", "year", "built_10m")
    raw = read_cell_table(spark, folder, "nmrc")
    place = ["worksheet", "line", "col"]
    places = raw.select("worksheet", "line", pad_left(F.col("col"), 5).alias("col")).distinct()
    places = places.withColumn("place", F.monotonically_increasing_id())
    places = spark.read.parquet(store.write_table(places, output_dir(spark), "cell_places"))
    cells = current_cells(raw).withColumn("value", nan_to_null(F.col("value"))).where(F.col("value").isNotNull())
    values = cells.join(places, place).select("report_id", "year", "place", "value").join(built, ["report_id", "year"])
    values = values.groupBy("report_id", "year", "place", "built_10m").agg(F.max("value").alias("value"))
    counts = values.groupBy("place", "value").agg(
        F.count_if(F.col("built_10m") == 1).alias("pos"), F.count_if(F.col("built_10m") == 0).alias("neg")
    )
    won = F.col("pos") * (F.col("below_neg") + F.col("neg") / 2)
    scanned = totals_below(counts, ["place"], "value", ["neg"]).groupBy("place").agg(
        F.sum(F.col("pos") + F.col("neg")).alias("reports"), F.sum("pos").alias("positives"), F.sum(won).alias("won")
    ).join(places, "place")
    known = F.struct(*place).isin([
        F.struct(F.lit(f.worksheet), F.lit(f.line), F.lit(f.col)) for f in catalog.fields_of("nmrc")
    ])
    pairs = F.col("positives") * (F.col("reports") - F.col("positives"))
    return scanned.select(
        *place, "reports", "positives", F.when(pairs > 0, F.col("won") / pairs).alias("roc_auc"),
        F.coalesce(known, F.lit(False)).cast("int").alias("in_catalog"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): every row meets its peers.

_RATIOS_SQL = " UNION ALL ".join(
    f"SELECT ccn, '{name}' AS measure, {whole} / ({part}) AS value, rural_urban, facility_type FROM snap WHERE {part} > 0"
    for name, (whole, part) in MEASURES.items()
)

PEER_BENCHMARKS_SQL = f"""WITH {SNAPSHOT_CTES_SQL},
    ratios AS (SELECT * FROM ({_RATIOS_SQL}) WHERE value IS NOT NULL)
SELECT a.ccn, a.measure, a.value, count(*) AS peers, median(b.value) AS peer_median,
       CASE WHEN count(*) > 1 THEN 100.0 * count(*) FILTER (WHERE b.value < a.value) / (count(*) - 1) END AS percentile
FROM ratios a JOIN ratios b ON a.measure = b.measure AND a.rural_urban IS NOT DISTINCT FROM b.rural_urban
     AND a.facility_type IS NOT DISTINCT FROM b.facility_type
GROUP BY a.ccn, a.measure, a.value"""

_COORDINATES_SQL = ", ".join(f"('{f.worksheet}', {f.line}, '{f.col}')" for f in catalog.fields_of("nmrc"))

CELL_FEATURE_SCAN_SQL = FORWARD_LABEL_SQL.replace("\nSELECT", ",\n    labeled AS (SELECT", 1) + f"""),
    v AS (SELECT worksheet, line, col, c.report_id, c.year, built_10m AS y, max(value) AS value
          FROM nmrc_cur c JOIN labeled l ON l.report_id = c.report_id AND l.year = c.year
          WHERE value IS NOT NULL GROUP BY ALL),
    r AS (SELECT *, rank() OVER (PARTITION BY worksheet, line, col ORDER BY value)
                  + (count(*) OVER (PARTITION BY worksheet, line, col, value) - 1) / 2.0 AS rk FROM v),
    s AS (SELECT worksheet, line, col, count(*) AS reports, sum(y)::BIGINT AS positives, sum(rk) FILTER (WHERE y = 1) AS ranks
          FROM r GROUP BY ALL)
SELECT worksheet, line, col, reports, positives,
       CASE WHEN positives > 0 AND positives < reports
            THEN (ranks - positives * (positives + 1) / 2.0) / (positives * (reports - positives)) END AS roc_auc,
       CASE WHEN (worksheet, line, col) IN ({_COORDINATES_SQL}) THEN 1 ELSE 0 END AS in_catalog
FROM s"""
