"""Aggregate statistics that stay exact without pulling a whole group into one task.

Spark's exact ``median`` keeps a value→count map for each group and merges it
in the single task that finalizes the group, so a group of a billion rows
lands in one task. :func:`exact_median` instead brackets the middle of each
group with approximate quantiles, then ranks only the values inside the
bracket. :func:`running_totals` computes exact cumulative sums in value order
over range buckets with per-bucket offsets, never in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.session import output_dir
from costlens.sources import store

# Rank accuracy of the bracketing quantiles: the bracket holds about
# 4 * n / BRACKET_ACCURACY values of an n-value group.
BRACKET_ACCURACY = 10_000


def approx_quantiles(c: Column, probabilities: list[float], accuracy: int = 10000) -> Column:
    """Greenwald-Khanna quantiles: each result's rank is within n / accuracy of the exact rank."""
    return F.percentile_approx(c, probabilities, accuracy)


def exact_median(
    df: DataFrame, keys: list[str], value: str, name: str = "median",
    accuracy: int = BRACKET_ACCURACY,
) -> DataFrame:
    """Exact median of the non-null ``value`` per ``keys`` group (no keys: one row overall).

    The middle value, or the mean of the two middle values for an even count;
    groups without a non-null value are absent. Three passes, all map-side
    combined: counts and bracketing quantiles per group; the count below the
    bracket and per-distinct-value counts inside it; a rank over the (small)
    bracket. The approximate quantile at rank fraction 1/2 - 2/accuracy lies at
    or below the lower middle value and the one at 1/2 + 2/accuracy at or above
    the upper one, so the bracket always contains both.
    """
    whole = not keys
    keys = list(keys) or ["_whole"]
    v = F.col(value).cast("double")
    src = df.withColumn("_whole", F.lit(0)) if whole else df
    vals = src.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    eps = 2.0 / accuracy
    lo_p, hi_p = max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)
    small = F.col("_n") <= F.lit(4 * accuracy)
    bounds = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [lo_p, hi_p], accuracy).alias("_q"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"),
    ).select(
        # A small group is its own bracket; a large one has n / accuracy >= 4,
        # so the quantile rank guarantee puts both middle values inside.
        *keys, "_n",
        F.when(small, F.col("_min")).otherwise(F.col("_q")[0]).alias("_lo"),
        F.when(small, F.col("_max")).otherwise(F.col("_q")[1]).alias("_hi"),
    )
    # One bounds row per group; a single group is broadcast so the values never shuffle.
    j = vals.join(F.broadcast(bounds) if whole else bounds, keys)
    below = j.groupBy(*keys).agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"))
    inside = (
        j.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("_upto", F.sum("_c").over(w))
    ranked = ranked.join(bounds.join(below, keys), keys)
    # 1-based ranks of the two middle values, relative to the bracket start.
    k1 = F.floor((F.col("_n") + 1) / 2) - F.col("_below")
    k2 = F.floor(F.col("_n") / 2) + 1 - F.col("_below")
    picked = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("_upto") >= k1, F.struct("_upto", "_v"))).alias("_m1"),
        F.min(F.when(F.col("_upto") >= k2, F.struct("_upto", "_v"))).alias("_m2"),
    )
    out = picked.select(*keys, ((F.col("_m1._v") + F.col("_m2._v")) / 2).alias(name))
    return out.drop("_whole") if whole else out


def running_totals(
    df: DataFrame, order: str, sums: list[str], descending: bool = False, buckets: int = 64,
) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows at or before each row in ``order``.

    ``df`` should hold one row per distinct ``order`` value (aggregate first).
    Rows are cut into value ranges at approximate quantiles of ``order``; each
    range sums its rows, a tiny table of range totals gives each range its
    offset, and the running sum inside a range adds that offset. No task
    sees more than one range.
    """
    key = F.col(order)
    sort_key = -key if descending else key
    keyed = df.withColumn("_k", sort_key.cast("double"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = keyed.agg(F.percentile_approx("_k", probs, 10000).alias("c")).first()["c"] or []
    cuts = sorted(set(x for x in cuts if x is not None))
    arr = F.array(*[F.lit(float(x)) for x in cuts]) if cuts else F.array().cast("array<double>")
    bucket = F.size(F.filter(arr, lambda x: x < F.col("_k")))
    keyed = keyed.withColumn("_b", bucket)
    totals = keyed.groupBy("_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_b", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums]
    )
    within = Window.partitionBy("_b").orderBy("_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = keyed.join(F.broadcast(offsets), "_b")
    out = out.withColumns({f"cum_{c}": F.sum(c).over(within) + F.col(f"_o_{c}") for c in sums})
    return out.drop("_k", "_b", *[f"_o_{c}" for c in sums])


def totals_below(
    df: DataFrame, keys: list[str], order: str, sums: list[str], partitions: int | None = None
) -> DataFrame:
    """Add ``below_<c>`` = sum of ``c`` over the rows of the same ``keys`` group that come earlier in ``order``.

    ``df`` holds one row for each group and ``order`` value, none of them null (aggregate first). Rows
    are sorted in ranges over (keys, order), so a group that holds a third of all rows spreads over many
    tasks; one row for each range carries the sums of an unfinished group over its border.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys, order).withColumn("_range", F.spark_partition_id())
    ranged = spark.read.parquet(store.write_table(ranged, output_dir(spark), "sorted_ranges"))
    group = F.struct(*keys)
    parts = ranged.groupBy("_range", group.alias("_group")).agg(*[F.sum(c).alias(c) for c in sums])
    ends = parts.groupBy("_range").agg(F.max(F.struct("_group", *sums)).alias("_end")).select("_range", "_end.*")
    upto = Window.partitionBy("_group").orderBy("_range")
    ends = ends.select("_range", "_group", *[F.sum(c).over(upto).alias(c) for c in sums])
    before = F.lag(F.struct("_group", *sums)).over(Window.orderBy("_range"))
    carried = ends.select("_range", before.alias("_carried"))
    inside = Window.partitionBy("_range", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.select("*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"below_{c}") for c in sums])
    out = out.join(F.broadcast(carried), "_range")
    goes_on = F.coalesce(F.col("_carried._group") == group, F.lit(False))
    out = out.withColumns({
        f"below_{c}": F.col(f"below_{c}") + F.when(goes_on, F.col(f"_carried.{c}")).otherwise(0) for c in sums
    })
    return out.drop("_range", "_carried")
