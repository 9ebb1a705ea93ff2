"""Skew-safe per-key selection and group statistics.

"Keep the newest row per key" is written as a ``max`` over a struct whose
leading fields are the ordering, so Spark aggregates partially on every task
before the shuffle: a key that holds a third of all rows still sends only one
partial row per task. A ``row_number`` window would instead sort every row of
that key inside a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: list[str] | str,
    order: list[str],
    columns: list[str] | None = None,
    smallest: bool = False,
) -> DataFrame:
    """Per key, the row greatest (or smallest) by ``order`` with ``columns``.

    Remaining ties are broken by the other columns' values, so the pick never
    depends on input order. Rows with a null key are dropped.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    rest = [c for c in columns if c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_top")
    agg = F.min(packed) if smallest else F.max(packed)
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    picked = df.where(cond).groupBy(*keys).agg(agg.alias("_top"))
    return picked.select(*keys, *[F.col("_top." + c).alias(c) for c in columns])


def attach_group_mean(df: DataFrame, key: str | list[str], value: str, name: str) -> DataFrame:
    """Add the mean of ``value`` over rows with the same ``key`` (null key gives null).

    Aggregate-then-join instead of a window: the aggregate combines map-side.
    The join keeps the partitioning of the aggregate, so Spark does not split a
    skewed key there; write the means first where one key may hold most rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    means = df.where(_all_not_null(keys)).groupBy(*keys).agg(F.avg(value).alias(name))
    return df.join(means, keys, "left")


def _all_not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def propagate_columns(
    target: DataFrame,
    reference: DataFrame,
    columns: list[str],
    key: str = "ccn",
    order: list[str] | None = None,
) -> DataFrame:
    """Fill columns that are wholly null (or absent) in ``target`` from ``reference`` by ``key``.

    Per key and column the value comes from the reference row greatest by
    ``order`` among rows where that column is non-null; a null key gets null.
    Columns of ``target`` holding any value are left unchanged. One aggregate
    pass decides which columns are wholly null and one per-key aggregate (a
    partial aggregate, so skew-safe) picks the values.
    """
    order = order or ["year", "report_id"]
    present = [c for c in columns if c in target.columns]
    counts = target.agg(*[F.count(F.col(c)).alias(c) for c in present]).first() if present else {}
    todo = [c for c in columns if c not in present or counts[c] == 0]
    if not todo:
        return target
    picks = reference.where(F.col(key).isNotNull()).groupBy(key).agg(*[
        F.max(F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(c).alias("v")))).alias(c)
        for c in todo
    ]).select(key, *[F.col(f"{c}.v").alias(c) for c in todo])
    base = target.drop(*[c for c in todo if c in target.columns])
    return base.join(picks, key, "left")


def next_in_order(
    df: DataFrame, key: str, order: list[str], value: str, name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same ``key`` in ``order`` (null for the last).

    A skew-safe ``lead``: rows are range-partitioned by (key, order), so a key
    holding a third of all rows spreads over many tasks instead of one window
    partition. The next row is looked up inside each range; the last row of a
    range takes the first row of the next non-empty range when the key
    continues there (a table of one row per range, broadcast). The ranged rows
    are checkpointed to the shared folder so both uses see the same ranges.
    Rows with a null key are dropped.
    """
    from pyspark.sql import Window

    from costlens.session import work_dir

    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.where(F.col(key).isNotNull())
        .repartitionByRange(n, key, *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    firsts = ranged.groupBy("_range").agg(F.min(F.struct(key, *order, value)).alias("_first"))
    following = firsts.select(
        "_range", F.lead("_first").over(Window.orderBy("_range")).alias("_next_first")
    )
    within = Window.partitionBy("_range").orderBy(key, *order)
    step = ranged.withColumn("_after", F.lead(F.struct(F.col(key).alias("k"), F.col(value).alias("v"))).over(within))
    step = step.join(F.broadcast(following), "_range", "left")
    same_in_range = F.col("_after").isNotNull() & (F.col("_after.k") == F.col(key))
    last_in_range = F.col("_after").isNull() & (F.col(f"_next_first.{key}") == F.col(key))
    nxt = F.when(same_in_range, F.col("_after.v")).when(last_in_range, F.col(f"_next_first.{value}"))
    return step.withColumn(name, nxt).drop("_range", "_after", "_next_first")


def latest_before(
    df: DataFrame, key: str, order: list[str], values: dict[str, str], partitions: int | None = None
) -> DataFrame:
    """Add to each row the latest earlier non-null value of its key: an as-of join of mixed events.

    ``values`` maps new columns to the columns they look back on. Rows are sorted in ranges over
    (key, order), so a key that holds a third of all rows spreads over many tasks; each range looks
    back on its own rows, and one row for each range carries the last values over its border. The
    ranged rows are checkpointed to the shared folder so both uses see the same ranges. Rows with a
    null key are dropped.
    """
    from pyspark.sql import Window

    from costlens.session import work_dir

    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.where(F.col(key).isNotNull()).repartitionByRange(n, key, *order)
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)

    def keyed(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.struct(F.col(key).alias("k"), F.col(column).alias("v")))

    def earlier(by: Column) -> Column:
        return F.last(by, ignorenulls=True)

    inside = Window.partitionBy("_range").orderBy(key, *order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.groupBy("_range").agg(*[
        F.max_by(keyed(c), F.when(F.col(c).isNotNull(), F.struct(key, *order))).alias(name) for name, c in values.items()
    ])
    carried = ends.select("_range", *[earlier(F.col(name)).over(ranges).alias(f"_carried_{name}") for name in values])
    looked = ranged.select("*", *[earlier(keyed(c)).over(inside).alias(f"_inside_{name}") for name, c in values.items()])
    looked = looked.join(F.broadcast(carried), "_range", "left")
    found = {}
    for name in values:
        last = F.coalesce(f"_inside_{name}", f"_carried_{name}")
        found[name] = F.when(last["k"] == F.col(key), last["v"])
    helpers = [f"_{part}_{name}" for part in ("inside", "carried") for name in values]
    return looked.withColumns(found).drop("_range", *helpers)
