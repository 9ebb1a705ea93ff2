"""Long worksheet cells to one wide row per report.

Instead of one outer join per field, both cell kinds are filtered to the
catalog, unioned and aggregated once by report key: each task pre-aggregates
its cells (map-side combine), and the shuffle moves at most one partial row per
report and task. A report has a bounded number of catalog cells, so no report
key can become a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens import catalog
from costlens.sources.cells import catalog_filter, form_id, nan_to_null, place_of, with_cell_keys

REPORT_KEY = ("report_id", "year")
NETWORK_MARK = "_network_cell"


def pivot_cells(
    alpha: DataFrame,
    nmrc: DataFrame,
    fields=catalog.FIELDS,
    keep_network_mark: bool = False,
    by_delivery: bool = False,
    keep_landed_at: bool = False,
    keep_least: bool = False,
) -> DataFrame:
    """One row per (report_id, year) with a cell at any catalog coordinate.

    ``alpha`` and ``nmrc`` are the cells to use (already limited to the wanted
    deliveries). Several cells at one coordinate: the greatest value wins
    (text by code-point order); NaN and absent give null. With
    ``keep_network_mark`` a column records whether the network cell exists.
    ``by_delivery`` builds one row per report and delivery (``landed_at`` is
    then part of the key); ``keep_landed_at`` adds the latest ``landed_at`` of
    the cells a row came from; ``keep_least`` adds each field's smallest value as ``least_<field>``.
    """
    keys = list(REPORT_KEY) + (["landed_at"] if by_delivery else [])
    fields = tuple(fields)
    alpha_fields = catalog.fields_of("alpha", fields)
    nmrc_fields = catalog.fields_of("nmrc", fields)

    def side(cells: DataFrame, kind: str, kind_fields) -> DataFrame | None:
        if not kind_fields:
            return None
        # One short text says where a cell stands. Three comparisons for each field would make the loop
        # over all cells longer than what the JVM compiles.
        at = catalog_filter(with_cell_keys(cells), kind, fields)
        at = at.withColumn("_place", form_id(F.col("worksheet"), F.col("line"), F.col("col")))
        value = F.col("value") if kind == "alpha" else nan_to_null(F.col("value"))
        aggs = []
        for f in kind_fields:
            here = F.col("_place") == place_of(f)
            aggs.append(F.max(F.when(here, value)).alias(f.name))
            if keep_least:
                aggs.append(F.min(F.when(here, value)).alias(f"least_{f.name}"))
            if kind == "alpha" and keep_network_mark and f.name == "network":
                aggs.append(F.max(F.when(here, F.lit(1))).alias(NETWORK_MARK))
        if keep_landed_at and not by_delivery:
            aggs.append(F.max("landed_at").alias(f"_landed_{kind}"))
        return at.groupBy(*keys).agg(*aggs)

    # Numbers aggregate in a hash aggregate; text (a small share of the
    # cells) needs a sort-based one, so the two kinds are aggregated apart and
    # joined on the report key, which both sides are already partitioned by.
    a = side(alpha, "alpha", alpha_fields)
    n = side(nmrc, "nmrc", nmrc_fields)
    if a is None or n is None:
        wide = a if n is None else n
    else:
        wide = a.join(n, keys, "full")
    if keep_landed_at and not by_delivery:
        stamps = [F.col(c) for c in ("_landed_alpha", "_landed_nmrc") if c in wide.columns]
        wide = wide.withColumn("landed_at", F.greatest(*stamps) if len(stamps) > 1 else stamps[0])
    out = keys + [f.name for f in fields] + [f"least_{f.name}" for f in fields if keep_least]
    if keep_network_mark and "network" in {f.name for f in alpha_fields}:
        out.append(NETWORK_MARK)
    if keep_landed_at and not by_delivery:
        out.append("landed_at")
    return wide.select(*out)
