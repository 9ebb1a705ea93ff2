"""Multi-year trend signals over an entity × year matrix.

The matrix holds one mean per (entity, year), so every window below is bounded
by the number of years an entity reports, however many raw rows it had. The
year axis is the sorted set of years present anywhere; neighbours on the axis
are positions, not calendar years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.operators.grouping import next_in_order


def year_axis(rows: DataFrame) -> DataFrame:
    """(year, pos): position of each year present anywhere, from 1.

    Years are four-digit numbers, so the axis has at most 10,000 rows and is
    safe to broadcast.
    """
    years = rows.select("year").where(F.col("year").isNotNull()).distinct()
    return years.select("year", F.dense_rank().over(Window.orderBy("year")).alias("pos"))


def entity_year_means(rows: DataFrame, entity: str, value: str) -> DataFrame:
    """(entity, year, mean) over non-null values; null entities excluded."""
    return (
        rows.where(F.col(entity).isNotNull() & F.col(value).isNotNull())
        .groupBy(entity, "year")
        .agg(F.avg(value).alias("mean"))
    )


def on_axis(means: DataFrame, axis: DataFrame) -> DataFrame:
    return means.join(F.broadcast(axis), "year")


def newly_positive(rows: DataFrame, entity: str = "hospital_name", value: str = "net_income") -> DataFrame:
    """1 when the entity's latest mean is > 0 after two negative means on the two axis years before."""
    m = on_axis(entity_year_means(rows, entity, value), year_axis(rows))
    w = Window.partitionBy(entity).orderBy("pos")
    lagged = m.select(
        entity, "pos", "mean",
        F.lag("pos", 1).over(w).alias("p1"), F.lag("mean", 1).over(w).alias("m1"),
        F.lag("pos", 2).over(w).alias("p2"), F.lag("mean", 2).over(w).alias("m2"),
        F.max("pos").over(Window.partitionBy(entity)).alias("last"),
    ).where(F.col("pos") == F.col("last"))
    hit = (
        (F.col("mean") > 0)
        & (F.col("p1") == F.col("pos") - 1) & (F.col("m1") < 0)
        & (F.col("p2") == F.col("pos") - 2) & (F.col("m2") < 0)
    )
    flags = lagged.select(entity, F.when(F.coalesce(hit, F.lit(False)), 1).otherwise(0).alias("newly_positive"))
    names = rows.select(entity).where(F.col(entity).isNotNull()).distinct()
    return names.join(flags, entity, "left").select(
        entity, F.coalesce(F.col("newly_positive"), F.lit(0)).cast("int").alias("newly_positive")
    )


def just_built(
    rows: DataFrame, entity: str = "ccn", value: str = "long_term_liabilities",
    threshold: float = 0.25, last_n: int = 3,
) -> DataFrame:
    """1 when any of the last ``last_n`` valid growth rates between adjacent axis years exceeds ``threshold``."""
    m = on_axis(entity_year_means(rows, entity, value), year_axis(rows))
    w = Window.partitionBy(entity).orderBy("pos")
    rates = m.select(
        entity, "pos",
        F.when(
            (F.lag("pos", 1).over(w) == F.col("pos") - 1) & (F.lag("mean", 1).over(w) != 0),
            (F.col("mean") - F.lag("mean", 1).over(w)) / F.lag("mean", 1).over(w),
        ).alias("rate"),
    ).where(F.col("rate").isNotNull())
    recent = rates.select(
        entity, "rate", F.row_number().over(Window.partitionBy(entity).orderBy(F.col("pos").desc())).alias("rn")
    ).where(F.col("rn") <= last_n)
    flags = recent.groupBy(entity).agg(F.max(F.when(F.col("rate") > threshold, 1).otherwise(0)).alias("just_built"))
    ents = rows.select(entity).where(F.col(entity).isNotNull()).distinct()
    return ents.join(flags, entity, "left").select(
        entity, F.coalesce(F.col("just_built"), F.lit(0)).cast("int").alias("just_built")
    )


def ready_to_build(
    rows: DataFrame, entity: str = "ccn", debt: str = "long_term_liabilities",
    earnings: str = "ebitdar", upper: float = 0.25,
) -> DataFrame:
    """Debt / earnings in the latest year where both means exist and earnings ≠ 0; flag 0 < ratio < upper."""
    d = entity_year_means(rows, entity, debt).withColumnRenamed("mean", "d")
    e = entity_year_means(rows, entity, earnings).withColumnRenamed("mean", "e")
    both = d.join(e, [entity, "year"]).where(F.col("e") != 0)
    latest = both.groupBy(entity).agg(F.max(F.struct("year", (F.col("d") / F.col("e")).alias("ratio"))).alias("t"))
    ents = rows.select(entity).where(F.col(entity).isNotNull()).distinct()
    out = ents.join(latest, entity, "left").select(entity, F.col("t.ratio").alias("ratio"))
    flag = F.when((F.col("ratio") > 0) & (F.col("ratio") < upper), 1).otherwise(0)
    return out.select(entity, "ratio", flag.cast("int").alias("ready_to_build"))


def forward_label(
    rows: DataFrame, thresholds: dict[str, float] | None = None,
    entity: str = "ccn", value: str = "long_term_liabilities", keep_next_year: bool = False,
) -> DataFrame:
    """Label rows by the next row's rise in ``value`` (same entity, by year then report id).

    Rows without a next row or with a null next value are dropped; a null
    current value gives 0. ``keep_next_year`` adds the next row's year as ``year_next``.
    """
    thresholds = thresholds or {"built_10m": 10_000_000.0, "built_20m": 20_000_000.0}
    if keep_next_year:
        seen = rows.withColumn("_seen", F.struct(F.col(value).alias("value"), F.col("year").alias("in_year")))
        nxt = next_in_order(seen, entity, ["year", "report_id"], "_seen", "_next")
        nxt = nxt.withColumns({"ltl_next": F.col("_next.value"), "year_next": F.col("_next.in_year")})
        nxt = nxt.drop("_seen", "_next")
    else:
        nxt = next_in_order(rows, entity, ["year", "report_id"], value, "ltl_next")
    nxt = nxt.where(F.col("ltl_next").isNotNull())
    for name, t in thresholds.items():
        rise = F.col("ltl_next") - F.col(value) >= t
        nxt = nxt.withColumn(name, F.when(F.coalesce(rise, F.lit(False)), 1).otherwise(0))
    return nxt


def yearly_growth(rows: DataFrame, value: str) -> DataFrame:
    """Sum of ``value`` per year present, and the percent change from the previous year present."""
    sums = rows.where(F.col("year").isNotNull()).groupBy("year").agg(F.sum(value).alias("total"))
    prev = F.lag("total").over(Window.orderBy("year"))
    growth = F.when(prev != 0, (F.col("total") - prev) / F.abs(prev) * 100)
    return sums.select("year", "total", growth.alias("growth_pct"))
