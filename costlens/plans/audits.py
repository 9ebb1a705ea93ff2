"""Audits: what deliveries changed, which reports are defective, who stopped filing, what lookups cost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens import catalog
from costlens.functions import finance, ids, labels
from costlens.operators.grouping import latest_before, top_per_key
from costlens.operators.reports import derive_reports
from costlens.operators.reshape import pivot_cells
from costlens.plans.geocode import stored_geocodes
from costlens.plans.history import _per_delivery_sql, cells_of, chosen_files, years_in
from costlens.plans.reports import latest_reports, report_ctes_sql, reports
from costlens.session import output_dir
from costlens.sources import store
from costlens.sources.cells import KINDS, current_cells, read_cell_table, table_path

REQUIRED = ("ccn", "hospital_name", "long_term_liabilities")


# ---------------------------------------------------------------------------
# What deliveries changed


def amended_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalog field whose value differs from the report's version in the delivery before.

    A report has one row for each delivery of its year, so the window that compares them is short.
    """

    def changes(kind: str) -> DataFrame:
        fields = catalog.fields_of(kind)
        cells = read_cell_table(spark, folder, kind)
        versions = pivot_cells(cells, cells, fields, by_delivery=True).where(F.col("year").isNotNull())
        values = F.struct(*[f.name for f in fields])
        before = Window.partitionBy("report_id", "year").orderBy("landed_at")
        pairs = versions.select(
            "report_id", "year", "landed_at", F.lag("landed_at").over(before).alias("previous_landed_at"),
            values.alias("new"), F.lag(values).over(before).alias("old"),
        ).where(F.col("previous_landed_at").isNotNull())
        each = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("field"), F.col("old")[f.name].alias("old"), F.col("new")[f.name].alias("new"))
            for f in fields
        ]))
        changed = pairs.select("report_id", "year", "landed_at", "previous_landed_at", each.alias("change"))
        changed = changed.where(~F.col("change.old").eqNullSafe(F.col("change.new")))
        none = F.lit(None)
        text, number = (("old", "new"), (none, none)) if kind == "alpha" else ((none, none), ("old", "new"))

        def column(value, kind: str, name: str):
            return (F.col(f"change.{value}") if isinstance(value, str) else value).cast(kind).alias(name)

        return changed.select(
            "report_id", "year", "change.field", "landed_at", "previous_landed_at",
            column(text[0], "string", "old_text"), column(text[1], "string", "new_text"),
            column(number[0], "double", "old_number"), column(number[1], "double", "new_number"),
        )

    return changes("alpha").unionByName(changes("nmrc"))


def delivery_impact(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Facilities that are new, gone, have another latest report or pass other screens by the newest delivery.

    Years that the delivery does not touch are pivoted once, for both sides; average incomes are
    taken over each whole side, so a change reaches all facilities of the same hospital name.
    """
    batch, before, _ = chosen_files(spark, folder, history_before_batch=True)
    after = chosen_files(spark, folder, history_before_batch=False)[1]
    touched = years_in(batch)

    def pivoted(files: dict, inside: bool) -> DataFrame:
        chosen = {k: [r for r in files[k] if (r["year"] in touched) == inside] for k in KINDS}
        return pivot_cells(*cells_of(spark, folder, chosen), keep_network_mark=True)

    root = out_root or output_dir(spark)
    others = spark.read.parquet(store.write_table(pivoted(after, inside=False), root, "untouched_years"))

    def screens(files: dict, side: str) -> DataFrame:
        found = latest_reports(derive_reports(others.unionByName(pivoted(files, inside=True))).select(
            "ccn", "report_id", "year", *finance.FLAGS
        ))
        return found.select(
            "ccn", F.struct("report_id", "year", finance.flags_passed().alias("flags_passed"), *finance.FLAGS).alias(side)
        )

    both = screens(before, "before").join(screens(after, "after"), "ccn", "full")
    old, new = F.col("before"), F.col("after")
    other_report = (old["report_id"] != new["report_id"]) | ~old["year"].eqNullSafe(new["year"])
    change = (
        F.when(old.isNull(), "new").when(new.isNull(), "gone").when(other_report, "new_report")
        .when(~old.eqNullSafe(new), "amended")
    )
    sides = [F.col(side)[c].alias(f"{c}_{side}") for c in ("report_id", "year", "flags_passed") for side in ("before", "after")]
    return both.select("ccn", change.alias("change"), *sides).where(F.col("change").isNotNull())


# ---------------------------------------------------------------------------
# Reports and facilities


def report_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Conflicting, missing, unmapped and malformed catalog fields of current reports, found in one pass."""
    alpha, nmrc = (current_cells(read_cell_table(spark, folder, kind)) for kind in KINDS)
    wide = pivot_cells(alpha, nmrc, keep_least=True)
    control, rural, zip_code = F.col("control_code"), F.col("rural_code"), F.col("zip_code")
    issues = [(f.name, "conflict", F.col(f"least_{f.name}") != F.col(f.name)) for f in catalog.FIELDS]
    issues += [(name, "missing", F.col(name).isNull()) for name in REQUIRED]
    issues += [
        ("control_code", "unmapped", control.isNotNull() & labels.control_type(control).isNull()),
        ("rural_code", "unmapped", rural.isNotNull() & ~rural.isin(1, 2)),
        ("zip_code", "bad_zip", zip_code.isNotNull() & (ids.zip5(zip_code) == "")),
    ]
    found = F.array(*[
        F.when(F.coalesce(holds, F.lit(False)), F.struct(F.lit(field).alias("field"), F.lit(issue).alias("issue")))
        for field, issue, holds in issues
    ])
    listed = wide.select("report_id", "year", ids.normalize_ccn(F.col("ccn")).alias("ccn"), F.explode(found).alias("defect"))
    return listed.where(F.col("defect").isNotNull()).select("report_id", "year", "defect.field", "defect.issue", "ccn")


def filing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per facility its first and last report year, the years missing between them, and the years since."""
    rep = reports(spark, folder).select("ccn", "year").distinct()
    newest = rep.agg(F.max("year")).first()[0]
    years = F.array_sort(F.collect_set("year"))  # as many as there are report years
    per = rep.where(F.col("ccn").isNotNull()).groupBy("ccn").agg(years.alias("years"))
    first, last = F.element_at("years", 1), F.element_at("years", -1)
    return per.select(
        "ccn", first.alias("first_year"), last.alias("last_year"), F.size("years").alias("years_reported"),
        F.array_except(F.sequence(first, last), "years").alias("missing_years"),
        (F.lit(newest) - last).cast("int").alias("years_silent"),
    )


def flag_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Which screening flags turned on or off between each facility's last two reports."""
    rep = reports(spark, folder).select("ccn", "year", "report_id", *finance.FLAGS)
    rep = rep.withColumn("version", F.struct("report_id", "year", *finance.FLAGS))
    paired = latest_before(rep, "ccn", ["year", "report_id"], {"previous": "version"})
    last = top_per_key(paired, "ccn", ["year", "report_id"], ["year", "report_id", "version", "previous"])
    changes = {
        f.replace("flag_", "change_"): (F.col("version")[f] - F.col("previous")[f]).cast("int") for f in finance.FLAGS
    }

    def count(value: int):
        return reduce(lambda a, b: a + b, [F.when(c == value, 1).otherwise(0) for c in changes.values()])

    return last.where(F.col("previous").isNotNull()).select(
        "ccn", "report_id", "year", F.col("previous.report_id").alias("previous_report_id"),
        F.col("previous.year").alias("previous_year"), *[c.alias(name) for name, c in changes.items()],
        count(1).alias("turned_on"), count(-1).alias("turned_off"),
    )


# ---------------------------------------------------------------------------
# Lookups


def lookup_spend_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and provider the calls made, failed, repeated after a success, and avoidable.

    Calls and cache rows of a facility stand in one order of time; looking back from a call gives the
    last success and the state of the cache at that moment.
    """
    calls = spark.read.parquet(table_path(folder, "geocode_calls")).dropDuplicates(["call_id"])
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    cached = stored_geocodes(spark, folder).groupBy("ccn", F.col("stored_at").alias("at")).agg(
        F.bool_or(both).alias("cached")
    )
    events = calls.select(
        ids.normalize_ccn(F.col("ccn")).alias("ccn"), F.col("called_at").alias("at"), "call_id", "provider",
        (F.col("outcome") == "ok").alias("ok"), F.when(F.col("outcome") == "ok", True).alias("success"),
    ).unionByName(cached, allowMissingColumns=True)
    # At equal times calls come first, since a row stored then was not there yet.
    events = events.withColumn("is_row", F.col("call_id").isNull())
    seen = latest_before(events, "ccn", ["at", "is_row", "call_id"], {"answered": "success", "located": "cached"})
    return seen.where(~F.col("is_row")).groupBy(F.date_format("at", "yyyyMM").alias("month"), "provider").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(~F.col("ok")).alias("failed"),
        F.count_if(F.col("answered")).alias("repeated"), F.count_if(F.col("located")).alias("avoidable"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): windows and correlated queries instead of the ranges and aggregates above.


def _amended_sql() -> str:
    parts = []
    for kind in KINDS:
        for f in catalog.fields_of(kind):
            texts = "old, new, NULL, NULL" if kind == "alpha" else "NULL, NULL, old, new"
            parts.append(f"""SELECT report_id, year, '{f.name}', landed_at, previous, {texts} FROM (
              SELECT report_id, year, landed_at, {f.name} AS new, lag({f.name}) OVER w AS old, lag(landed_at) OVER w AS previous
              FROM {kind}_versions WINDOW w AS (PARTITION BY report_id, year ORDER BY landed_at))
            WHERE previous IS NOT NULL AND old IS DISTINCT FROM new""")

    def versions(kind: str) -> str:
        hit = " OR ".join(
            f"(worksheet = '{f.worksheet}' AND line = {f.line} AND col = '{f.col}')" for f in catalog.fields_of(kind)
        )
        return f"""{kind}_versions AS (SELECT * FROM dwide SEMI JOIN (
          SELECT report_id, year, landed_at FROM dcells WHERE kind = '{kind}' AND ({hit})) USING (report_id, year, landed_at))"""

    return f"""WITH {_per_delivery_sql()}, {versions('alpha')}, {versions('nmrc')},
    changes(report_id, year, field, landed_at, previous_landed_at, old_text, new_text, old_number, new_number) AS (
      {' UNION ALL '.join(parts)})
SELECT * FROM changes"""


AMENDED_FIELDS_SQL = _amended_sql()


def _screens_sql(p: str) -> str:
    return f"""{p}last AS (SELECT *, {' + '.join(finance.FLAGS)} AS passed FROM (
      SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY year DESC, report_id DESC) AS rn
      FROM {p}flagged WHERE ccn IS NOT NULL) WHERE rn = 1)"""


DELIVERY_IMPACT_SQL = f"""WITH {report_ctes_sql("before", "b_")}, {report_ctes_sql("current", "a_")},
    {_screens_sql("b_")}, {_screens_sql("a_")}
SELECT coalesce(a.ccn, b.ccn) AS ccn,
  CASE WHEN b.ccn IS NULL THEN 'new' WHEN a.ccn IS NULL THEN 'gone'
       WHEN a.report_id <> b.report_id OR a.year <> b.year THEN 'new_report' ELSE 'amended' END AS change,
  b.report_id AS report_id_before, a.report_id AS report_id_after, b.year AS year_before, a.year AS year_after,
  b.passed AS flags_passed_before, a.passed AS flags_passed_after
FROM b_last b FULL JOIN a_last a ON a.ccn = b.ccn
WHERE a.ccn IS NULL OR b.ccn IS NULL OR a.report_id <> b.report_id OR a.year <> b.year
   OR {' OR '.join(f'a.{f} <> b.{f}' for f in finance.FLAGS)}"""


def _defects_sql() -> str:
    conflicts = [
        f"""SELECT report_id, year, '{f.name}' AS field, 'conflict' AS issue FROM {f.kind}_cur
        WHERE worksheet = '{f.worksheet}' AND line = {f.line} AND col = '{f.col}'
        GROUP BY report_id, year HAVING count(DISTINCT value) > 1"""
        for f in catalog.FIELDS
    ]
    missing = [
        f"SELECT report_id, year, '{name}', 'missing' FROM flagged WHERE {name} IS NULL"
        for name in ("hospital_name", "long_term_liabilities", "ccn")
    ]
    return f"""WITH {report_ctes_sql()}, defects AS ({' UNION ALL '.join(conflicts + missing)}
      UNION ALL SELECT report_id, year, 'control_code', 'unmapped' FROM flagged
        WHERE control_code IS NOT NULL AND control_type IS NULL
      UNION ALL SELECT report_id, year, 'rural_code', 'unmapped' FROM flagged WHERE rural_code NOT IN (1, 2)
      UNION ALL SELECT report_id, year, 'zip_code', 'bad_zip' FROM flagged
        WHERE regexp_extract(zip_code, '([0-9]{{5}})', 1) IN ('', '00000'))
SELECT d.*, f.ccn FROM defects d JOIN flagged f USING (report_id, year)"""


REPORT_DEFECTS_SQL = _defects_sql()

FILING_GAPS_SQL = f"""WITH {report_ctes_sql()},
    years AS (SELECT ccn, list(DISTINCT year) AS y FROM flagged WHERE ccn IS NOT NULL GROUP BY ccn)
SELECT ccn, list_min(y) AS first_year, list_max(y) AS last_year, len(y) AS years_reported,
       list_filter(range(list_min(y), list_max(y) + 1), lambda x: NOT list_contains(y, x)) AS missing_years,
       (SELECT max(year) FROM flagged) - list_max(y) AS years_silent
FROM years"""

FLAG_TRANSITIONS_SQL = f"""WITH {report_ctes_sql()},
    ranked AS (SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY year DESC, report_id DESC) AS rn
               FROM flagged WHERE ccn IS NOT NULL)
SELECT n.ccn, n.report_id, n.year, o.report_id AS previous_report_id, o.year AS previous_year,
  {', '.join(f"n.{f} - o.{f} AS {f.replace('flag_', 'change_')}" for f in finance.FLAGS)},
  {' + '.join(f'CAST(n.{f} > o.{f} AS INTEGER)' for f in finance.FLAGS)} AS turned_on,
  {' + '.join(f'CAST(n.{f} < o.{f} AS INTEGER)' for f in finance.FLAGS)} AS turned_off
FROM ranked n JOIN ranked o ON o.ccn = n.ccn AND n.rn = 1 AND o.rn = 2"""

_CCN = "lpad(regexp_replace(trim({c}), '\\.0$', ''), greatest(6, length(regexp_replace(trim({c}), '\\.0$', '')))::INTEGER, '0')"

LOOKUP_SPEND_AUDIT_SQL = f"""WITH
    calls AS (SELECT DISTINCT call_id, {_CCN.format(c='ccn')} AS ccn, provider, called_at, outcome FROM geocode_calls),
    cache AS (SELECT {_CCN.format(c='ccn')} AS ccn, stored_at,
                     bool_or(latitude IS NOT NULL AND longitude IS NOT NULL) AS located
              FROM geocode_store GROUP BY 1, 2)
SELECT strftime(called_at, '%Y%m') AS month, provider, count(*) AS calls,
  count(*) FILTER (WHERE outcome <> 'ok') AS failed,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM calls o WHERE o.ccn = c.ccn AND o.outcome = 'ok'
    AND (o.called_at < c.called_at OR (o.called_at = c.called_at AND o.call_id < c.call_id)))) AS repeated,
  count(*) FILTER (WHERE (SELECT arg_max(located, stored_at) FROM cache s
    WHERE s.ccn = c.ccn AND s.stored_at < c.called_at)) AS avoidable
FROM calls c GROUP BY 1, 2"""
