"""Geocoding jobs: reading replies, choosing work, budgeting, merging the cache.

The cache is a table keyed by facility (``geocode_store``) and every provider
answer is kept as a raw reply (``geocode_replies``). All the table work around
the paid lookup is plain DataFrame work; only the lookup itself
(:mod:`costlens.operators.geocode`) runs Python per batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions import geocode as G
from costlens.functions import ids
from costlens.operators.geocode import answer_in_batches
from costlens.operators.grouping import top_per_key
from costlens.plans.reports import latest_reports, reports
from costlens.session import output_dir
from costlens.sources import store
from costlens.sources.cells import table_path

MONTHLY_BUDGET = 10_000
# Source preference when merging the cache: a fresh provider answer beats a
# copied cache row, which beats anything else (manual edits, other tools).
SOURCE_RANK = {"provider": 3, "cache": 2}
POLICIES = ("newest", "coordinates", "priority")


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def replies(spark: SparkSession, folder: str) -> DataFrame:
    """Provider replies with normalized facility ids."""
    return _read(spark, folder, "geocode_replies").withColumn("ccn", ids.normalize_ccn(F.col("ccn")))


def parse_status_response(spark: SparkSession, folder: str) -> DataFrame:
    """Status, coordinates, place id, types and address of each status-style reply."""
    r = _read(spark, folder, "geocode_replies").where(F.col("provider") == "status")
    f = G.status_fields(G.parsed(F.col("body")))
    return r.select(
        "reply_id", f["status"].alias("status"), f["latitude"].alias("latitude"),
        f["longitude"].alias("longitude"), f["place_id"].alias("place_id"),
        f["types"].alias("types"), f["formatted_address"].alias("formatted_address"),
        f["ok"].alias("ok"),
    )


def parse_feature_response(spark: SparkSession, folder: str) -> DataFrame:
    """Relevance, types and accepted coordinates of each feature-style reply."""
    r = _read(spark, folder, "geocode_replies").where(F.col("provider") == "feature")
    f = G.feature_fields(G.parsed(F.col("body")))
    return r.select(
        "reply_id", f["relevance"].alias("relevance"), f["place_types"].alias("place_types"),
        f["latitude"].alias("latitude"), f["longitude"].alias("longitude"),
        f["accepted"].alias("accepted"),
    )


def answered_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Every reply with its coordinates (null unless it succeeded) and a success flag."""
    r = replies(spark, folder)
    c = G.reply_coordinates(F.col("provider"), F.col("body"))
    return r.select(
        "reply_id", "ccn", "provider", "query", "received_at",
        c["latitude"].alias("latitude"), c["longitude"].alias("longitude"),
        c["succeeded"].alias("succeeded"),
    )


def stored_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    """Cache rows with normalized facility ids."""
    return _read(spark, folder, "geocode_store").withColumn("ccn", ids.normalize_ccn(F.col("ccn")))


def latest_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Per facility the cache row with the latest ``stored_at``."""
    g = stored_geocodes(spark, folder).select(
        "ccn", "stored_at", "latitude", "longitude", "address", "source", "place_id"
    )
    return top_per_key(g, "ccn", ["stored_at"])


# ---------------------------------------------------------------------------
# Cache merge


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    stored = stored_geocodes(spark, folder).select(
        "ccn", "latitude", "longitude", "source", F.col("stored_at").alias("at")
    )
    answered = answered_replies(spark, folder).select(
        "ccn", "latitude", "longitude", F.lit("provider").alias("source"), F.col("received_at").alias("at")
    )
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    rank = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in SOURCE_RANK.items() for x in kv]), F.col("source")),
        F.lit(1),
    )
    return stored.unionByName(answered).where(F.col("ccn").isNotNull()).select(
        "*", F.when(both, 1).otherwise(0).alias("has_both"), rank.alias("source_rank"),
    )


def merge_geocodes(candidates: DataFrame, policy: str) -> DataFrame:
    """One cache row per facility under ``policy``.

    'newest' takes the latest row; 'coordinates' the latest row that has both
    coordinates, else the latest; 'priority' the best source, then the latest.
    Time ties go to the row with both coordinates, then the larger latitude.
    Each pick is a per-key maximum, so it aggregates map-side.
    """
    tail = ["at", "has_both", "latitude", "longitude", "source"]
    order = {
        "newest": tail,
        "coordinates": ["has_both", "at", "latitude", "longitude", "source"],
        "priority": ["source_rank"] + tail,
    }[policy]
    picked = top_per_key(candidates, "ccn", order, columns=order)
    return picked.select("ccn", F.lit(policy).alias("policy"), "latitude", "longitude", "source")


def merged_geocodes(spark: SparkSession, folder: str, policy: str) -> DataFrame:
    """The stored cache and all provider answers merged under one policy (not written)."""
    return merge_geocodes(_candidates(spark, folder), policy)


def upsert_geocodes(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Merge provider answers into the cache under the three policies.

    The merged cache is written as a new table version, never over the input
    that is being read; the result reads the written version.
    """
    root = out_root or output_dir(spark)
    cand = _candidates(spark, folder)
    merged = None
    for p in POLICIES:
        m = merge_geocodes(cand, p)
        merged = m if merged is None else merged.unionByName(m)
    path = store.write_table(merged, root, "geocode_cache")
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Work selection


def facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Latest report per facility with its one-line address query."""
    rep = reports(spark, folder).select(
        "ccn", "report_id", "year", "street", "city", "state", "zip_code"
    )
    latest = latest_reports(rep)
    addr = ids.full_address(F.col("street"), F.col("city"), F.col("state"), F.col("zip_code"))
    return latest.withColumn("full_address", addr)


def worklist(spark: SparkSession, folder: str, force: bool = False) -> DataFrame:
    """Facilities that need a lookup, with the reason (not written)."""
    fac = facilities(spark, folder).where(F.col("full_address").isNotNull())
    cache = latest_stored(spark, folder).select(
        "ccn", F.lit(1).alias("_cached"), F.col("latitude").alias("_lat"),
        F.col("longitude").alias("_lon"), F.col("address").alias("_addr"),
    )
    j = fac.join(cache, "ccn", "left")
    changed = F.col("_addr").isNotNull() & (
        F.lower(F.trim(F.col("_addr"))) != F.lower(F.trim(F.col("full_address")))
    )
    reason = (
        F.when(F.lit(force), F.lit("forced"))
        .when(F.col("_cached").isNull(), F.lit("missing"))
        .when(F.col("_lat").isNull() | F.col("_lon").isNull(), F.lit("no_coordinates"))
        .when(changed, F.lit("address_changed"))
    )
    return j.select("ccn", "full_address", reason.alias("reason")).where(F.col("reason").isNotNull())


def geocode_worklist(
    spark: SparkSession, folder: str, force: bool = False, out_root: str | None = None
) -> DataFrame:
    """Pick the facilities that need a lookup and write the work list."""
    root = out_root or output_dir(spark)
    path = store.write_table(worklist(spark, folder, force), root, "geocode_worklist")
    return spark.read.parquet(path)


def calls_used(spark: SparkSession, folder: str, month: str | None = None) -> tuple[str | None, int]:
    """The run month ('yyyyMM') and the distinct calls logged in it.

    The month defaults to that of the latest logged call. Repeated log rows
    share a call id and count once. Two one-row aggregates.
    """
    calls = _read(spark, folder, "geocode_calls").select(
        "call_id", F.date_format("called_at", "yyyyMM").alias("month")
    )
    if month is None:
        month = calls.agg(F.max("month")).first()[0]
    used = calls.where(F.col("month") == F.lit(month)).agg(F.count_distinct("call_id")).first()[0]
    return month, int(used or 0)


def geocode_budget(
    spark: SparkSession,
    folder: str,
    max_calls: int | None = None,
    month: str | None = None,
    budget: int = MONTHLY_BUDGET,
    dry_run: bool = False,
) -> DataFrame:
    """The work this run may send: the first ``remaining`` work rows in ccn order.

    ``remaining`` is what is left of the monthly budget, further capped by
    ``max_calls``. A dry run selects the same rows; neither variant calls the
    provider here (see :func:`geocode_lookup`).
    """
    _, used = calls_used(spark, folder, month)
    remaining = max(0, budget - used)
    if max_calls is not None:
        remaining = min(remaining, max_calls)
    work = worklist(spark, folder).select("ccn", "full_address")
    return work.orderBy("ccn").limit(remaining)


def drain_geocode_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Work rows whose facility has neither a cache row nor any reply yet."""
    keys = stored_geocodes(spark, folder).select("ccn").unionByName(replies(spark, folder).select("ccn"))
    return worklist(spark, folder).join(keys, "ccn", "left_anti").select("ccn", "full_address")


def latest_replies(spark: SparkSession, folder: str, provider: str | None = None) -> DataFrame:
    """Per facility its latest reply (ties: larger reply id), optionally of one provider."""
    r = answered_replies(spark, folder)
    if provider is not None:
        r = r.where(F.col("provider") == provider)
    return top_per_key(
        r.select("ccn", "received_at", "reply_id", "latitude", "longitude", "succeeded"),
        "ccn", ["received_at", "reply_id"],
    )


def geocode_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts for a geocoding run over the current tables (one row)."""
    fac = facilities(spark, folder).select("ccn", "full_address")
    work = worklist(spark, folder).select("ccn", F.lit(1).alias("work"))
    last = latest_replies(spark, folder).select("ccn", F.lit(1).alias("called"), "succeeded")
    per = fac.join(work, "ccn", "left").join(last, "ccn", "left")
    is_work = F.col("work") == 1
    counts = per.agg(
        F.count(F.lit(1)).alias("facilities"),
        F.count_if(F.col("full_address").isNull()).alias("skipped_empty"),
        F.count_if(F.col("full_address").isNotNull() & F.col("work").isNull()).alias("cache_hits"),
        F.count_if(is_work).alias("candidates"),
        F.count_if(is_work & (F.col("called") == 1)).alias("called"),
        F.count_if(is_work & (F.col("called") == 1) & F.col("succeeded")).alias("succeeded"),
    )
    cache_rows = _candidates(spark, folder).agg(F.count_distinct("ccn")).first()[0]
    return counts.select(
        "facilities", "skipped_empty", "cache_hits", "candidates", "called", "succeeded",
        (F.col("called") - F.col("succeeded")).alias("failed"), F.lit(cache_rows).cast("long").alias("cache_rows"),
    )


# ---------------------------------------------------------------------------
# Whole runs


def refresh_work(spark: SparkSession, folder: str, rep: DataFrame | None = None) -> DataFrame:
    """Facilities whose cached coordinates are missing or out of range and that have an address."""
    rep = (reports(spark, folder) if rep is None else rep).select("ccn", "report_id", "year", "street", "city", "state", "zip_code")
    fac = latest_reports(rep)
    blank = [F.coalesce(F.trim(F.col(c)), F.lit("")) == "" for c in ("street", "city", "state", "zip_code")]
    has_address = ~(blank[0] & blank[1] & blank[2] & blank[3])
    stored = latest_stored(spark, folder).select("ccn", "latitude", "longitude")
    usable = ids.usable_coordinates(F.col("latitude"), F.col("longitude"))
    j = fac.where(has_address).join(stored, "ccn", "left")
    return j.where(~F.coalesce(usable, F.lit(False))).select(
        "ccn", ids.full_address(F.col("street"), F.col("city"), F.col("state"), F.col("zip_code")).alias(
            "full_address"
        ),
    )


def geocode_refresh(
    spark: SparkSession, folder: str, out_root: str | None = None, rep: DataFrame | None = None
) -> DataFrame:
    """Standalone run: answer facilities without usable coordinates from recorded replies.

    Writes the work list, the replies used (once) and the merged cache as new
    table versions. Worked facilities with a status-style reply take its
    answer (null coordinates when it failed); the rest keep their stored row.
    ``rep`` is the report table if it is there already.
    """
    root = out_root or output_dir(spark)
    work_path = store.write_table(refresh_work(spark, folder, rep), root, "geocode_refresh_work")
    work = spark.read.parquet(work_path)
    status = _read(spark, folder, "geocode_replies").where(F.col("provider") == "status").withColumn(
        "ccn", ids.normalize_ccn(F.col("ccn"))
    )
    used = top_per_key(
        status.join(work.select("ccn"), "ccn", "left_semi"), "ccn", ["received_at", "reply_id"]
    )
    used_path = store.write_table(used, root, "geocode_replies_used")
    answers = spark.read.parquet(used_path)
    f = G.status_fields(G.parsed(F.col("body")))
    answers = answers.select(
        "ccn", f["latitude"].alias("a_lat"), f["longitude"].alias("a_lon"), F.lit(1).alias("answered")
    )
    stored = latest_stored(spark, folder).select("ccn", "latitude", "longitude", "source")
    keys = stored.select("ccn").unionByName(work.select("ccn")).distinct()
    j = keys.join(stored, "ccn", "left").join(answers, "ccn", "left")
    take = F.col("answered") == 1
    cache = j.select(
        "ccn",
        F.when(take, F.col("a_lat")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(take, F.col("a_lon")).otherwise(F.col("longitude")).alias("longitude"),
        F.when(take, F.lit("provider")).otherwise(F.col("source")).alias("source"),
    )
    path = store.write_table(cache, root, "refreshed_geocodes")
    return spark.read.parquet(path)


def resumed_lookup_run(
    spark: SparkSession, folder: str, size: int = 250, out_root: str | None = None
) -> DataFrame:
    """Answer the work list in saved batches, stopped half way and resumed, then merge the answers.

    Each facility's latest status-style reply is its answer; a missing or failed one gives nulls. The
    merged cache is written as a new version.
    """
    root = out_root or output_dir(spark)
    path = f"{root}/lookup_runs/v={store.new_version()}"
    replies_ = latest_replies(spark, folder, "status").select("ccn", "latitude", "longitude")

    def answer(batch: DataFrame) -> DataFrame:
        return batch.join(replies_, "ccn", "left")

    work = spark.read.parquet(store.write_table(worklist(spark, folder), root, "geocode_worklist"))
    batches = -(-work.count() // size)
    answer_in_batches(work, answer, path, size, most_batches=-(-batches // 2))
    calls = answer_in_batches(work, answer, path, size)
    result = calls.groupBy("ccn").agg(
        F.min("batch").alias("batch"), F.min("run_no").alias("run_no"), F.count(F.lit(1)).alias("calls"),
        F.max("latitude").alias("latitude"), F.max("longitude").alias("longitude"),
    )
    kept = latest_stored(spark, folder).select("ccn", "latitude", "longitude", "source")
    answered = result.select("ccn", "latitude", "longitude", F.lit("provider").alias("source"))
    store.write_table(kept.join(answered, "ccn", "left_anti").unionByName(answered), root, "geocode_cache")
    return result


def valid_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Hand edits read as numbers, range-checked, both halves present; first edit per facility."""
    p = _read(spark, folder, "geocode_patches")
    lat = ids.valid_latitude(ids.parse_number(F.col("latitude")))
    lon = ids.valid_longitude(ids.parse_number(F.col("longitude")))
    cleaned = p.select(
        ids.normalize_ccn(F.col("ccn")).alias("ccn"), "patch_id", lat.alias("p_lat"), lon.alias("p_lon")
    ).where(F.col("p_lat").isNotNull() & F.col("p_lon").isNotNull())
    return top_per_key(cleaned, "ccn", ["patch_id"], smallest=True)


def manual_patch_run(
    spark: SparkSession, folder: str, force: bool = False, out_root: str | None = None
) -> DataFrame:
    """Apply hand-edited coordinates to the cache.

    Without ``force`` only rows missing a coordinate take the patch; with it
    every patched facility does. The base is backed up before the patched
    base is written; both are new table versions.
    """
    root = out_root or output_dir(spark)
    base = latest_stored(spark, folder).select("ccn", "latitude", "longitude", "source", "stored_at")
    store.write_table(base, root, "geocode_base_backup")
    j = base.join(valid_patches(spark, folder), "ccn", "left")
    has_patch = F.col("patch_id").isNotNull()
    gap = F.col("latitude").isNull() | F.col("longitude").isNull()
    take = has_patch & (F.lit(True) if force else gap)
    patched = j.select(
        "ccn",
        F.when(take, F.col("p_lat")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(take, F.col("p_lon")).otherwise(F.col("longitude")).alias("longitude"),
        F.when(take, 1).otherwise(0).alias("patched"),
    )
    path = store.write_table(patched, root, "geocode_patched")
    return spark.read.parquet(path)


def fill_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing current coordinates from older cache rows, by pair and by each half.

    One aggregate per facility: the latest row, the latest row with both
    coordinates and the latest non-null value of each half.
    """
    g = stored_geocodes(spark, folder).where(F.col("ccn").isNotNull())
    lat, lon, at = F.col("latitude"), F.col("longitude"), F.col("stored_at")
    both = lat.isNotNull() & lon.isNotNull()
    agg = g.groupBy("ccn").agg(
        F.max(F.struct(at, lat, lon)).alias("cur"),
        F.max(F.when(both, F.struct(at, lat, lon))).alias("pair"),
        F.max(F.when(lat.isNotNull(), F.struct(at, lat))).alias("lat_last"),
        F.max(F.when(lon.isNotNull(), F.struct(at, lon))).alias("lon_last"),
    )
    cur_gap = F.col("cur.latitude").isNull() | F.col("cur.longitude").isNull()
    return agg.select(
        "ccn",
        F.when(cur_gap, F.col("pair.latitude")).otherwise(F.col("cur.latitude")).alias("lat_pair"),
        F.when(cur_gap, F.col("pair.longitude")).otherwise(F.col("cur.longitude")).alias("lon_pair"),
        F.coalesce(F.col("cur.latitude"), F.col("lat_last.latitude")).alias("lat_each"),
        F.coalesce(F.col("cur.longitude"), F.col("lon_last.longitude")).alias("lon_each"),
    )


def run_month(day: _dt.date | None = None) -> str:
    return (day or _dt.date.today()).strftime("%Y%m")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). JSON is read with DuckDB's own JSON functions behind a
# validity check; picks are written as windows rather than per-key maxima.

_NORM = ("CASE WHEN length(regexp_replace(trim({c}), '\\.0$', '')) < 6 "
         "THEN lpad(regexp_replace(trim({c}), '\\.0$', ''), 6, '0') "
         "ELSE regexp_replace(trim({c}), '\\.0$', '') END")


def _j(path: str, kind: str = "str") -> str:
    fn = "json_extract_string" if kind == "str" else "json_extract"
    return f"CASE WHEN json_valid(body) THEN {fn}(body, '{path}') END"


_STATUS_CTE = f"""st AS (
  SELECT reply_id, {_NORM.format(c='ccn')} AS ccn, received_at, {_j('$.status')} AS status,
         CASE WHEN json_valid(body) THEN json_array_length(body, '$.results') END AS n_results,
         TRY_CAST({_j('$.results[0].geometry.location.lat')} AS DOUBLE) AS lat0,
         TRY_CAST({_j('$.results[0].geometry.location.lng')} AS DOUBLE) AS lng0,
         {_j('$.results[0].place_id')} AS place_id0,
         CASE WHEN json_valid(body) THEN array_to_string(json_extract_string(body, '$.results[0].types[*]'), ';')
              END AS types0,
         {_j('$.results[0].formatted_address')} AS addr0
  FROM geocode_replies WHERE provider = 'status'),
st_ok AS (
  SELECT *, status = 'OK' AND coalesce(n_results, 0) > 0 AS good FROM st)"""

_FEATURE_CTE = f"""ft AS (
  SELECT reply_id, {_NORM.format(c='ccn')} AS ccn, received_at,
         TRY_CAST({_j('$.features[0].relevance')} AS DOUBLE) AS relevance,
         CASE WHEN json_valid(body) AND json_extract(body, '$.features[0].place_type') IS NOT NULL
              THEN json_extract_string(body, '$.features[0].place_type[*]') END AS types,
         CASE WHEN json_valid(body) THEN json_array_length(body, '$.features[0].center') END AS n_center,
         TRY_CAST({_j('$.features[0].center[0]')} AS DOUBLE) AS c0,
         TRY_CAST({_j('$.features[0].center[1]')} AS DOUBLE) AS c1
  FROM geocode_replies WHERE provider = 'feature'),
ft_ok AS (
  SELECT *, coalesce(relevance >= 0.8, false)
            AND coalesce(list_has_any(types, ['address', 'poi', 'place']), false)
            AND coalesce(n_center = 2 AND c0 IS NOT NULL AND c1 IS NOT NULL, false) AS accepted
  FROM ft)"""

PARSE_STATUS_RESPONSE_SQL = f"""WITH {_STATUS_CTE}
SELECT reply_id, status,
  CASE WHEN good THEN lat0 END AS latitude, CASE WHEN good THEN lng0 END AS longitude,
  CASE WHEN good THEN place_id0 END AS place_id, CASE WHEN good THEN types0 END AS types,
  CASE WHEN good THEN addr0 END AS formatted_address,
  CASE WHEN good AND lat0 IS NOT NULL AND lng0 IS NOT NULL THEN 1 ELSE 0 END AS ok
FROM st_ok"""

PARSE_FEATURE_RESPONSE_SQL = f"""WITH {_FEATURE_CTE}
SELECT reply_id, relevance, array_to_string(types, ';') AS place_types,
  CASE WHEN accepted THEN c1 END AS latitude, CASE WHEN accepted THEN c0 END AS longitude,
  CASE WHEN accepted THEN 1 ELSE 0 END AS accepted
FROM ft_ok"""

_ANSWERS_CTE = f"""{_STATUS_CTE}, {_FEATURE_CTE},
answers AS (
  SELECT reply_id, ccn, received_at, CASE WHEN good AND lat0 IS NOT NULL AND lng0 IS NOT NULL THEN lat0 END AS lat,
         CASE WHEN good AND lat0 IS NOT NULL AND lng0 IS NOT NULL THEN lng0 END AS lon,
         coalesce(good AND lat0 IS NOT NULL AND lng0 IS NOT NULL, false) AS succeeded
  FROM st_ok
  UNION ALL
  SELECT reply_id, ccn, received_at, CASE WHEN accepted THEN c1 END, CASE WHEN accepted THEN c0 END, accepted
  FROM ft_ok),
stored AS (SELECT {_NORM.format(c='ccn')} AS ccn, latitude, longitude, address, source, stored_at FROM geocode_store),
cand AS (
  SELECT ccn, latitude, longitude, source, stored_at AS ts FROM stored
  UNION ALL SELECT ccn, lat, lon, 'provider', received_at FROM answers),
cand2 AS (
  SELECT *, CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 1 ELSE 0 END AS has_both,
         CASE source WHEN 'provider' THEN 3 WHEN 'cache' THEN 2 ELSE 1 END AS rnk
  FROM cand WHERE ccn IS NOT NULL)"""

_TIE = "ts DESC, has_both DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST, source DESC NULLS LAST"

UPSERT_GEOCODES_SQL = f"""WITH {_ANSWERS_CTE},
picks AS (
  SELECT ccn, 'newest' AS policy, latitude, longitude, source,
         row_number() OVER (PARTITION BY ccn ORDER BY {_TIE}) AS rn FROM cand2
  UNION ALL
  SELECT ccn, 'coordinates', latitude, longitude, source,
         row_number() OVER (PARTITION BY ccn ORDER BY has_both DESC, {_TIE}) FROM cand2
  UNION ALL
  SELECT ccn, 'priority', latitude, longitude, source,
         row_number() OVER (PARTITION BY ccn ORDER BY rnk DESC, {_TIE}) FROM cand2)
SELECT ccn, policy, latitude, longitude, source FROM picks WHERE rn = 1"""


def _worklist_ctes(force: bool = False) -> str:
    from costlens.plans.fields import _part
    from costlens.plans.reports import REPORT_CTES_SQL

    forced = "true" if force else "false"
    return f"""{REPORT_CTES_SQL},
fac AS (
  SELECT ccn, NULLIF(concat_ws(', ', {_part('street')}, {_part('city')}, {_part('state')},
                                {_part('zip_code', 10)}), '') AS full_address
  FROM (SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY year DESC, report_id DESC) AS rn
        FROM flagged WHERE ccn IS NOT NULL) WHERE rn = 1),
gs AS (SELECT {_NORM.format(c='ccn')} AS ccn, latitude, longitude, address, stored_at FROM geocode_store),
cache AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY stored_at DESC,
            latitude DESC NULLS LAST, longitude DESC NULLS LAST, address DESC NULLS LAST) AS rn FROM gs
          WHERE ccn IS NOT NULL) WHERE rn = 1),
work AS (
  SELECT f.ccn, f.full_address,
    CASE WHEN {forced} THEN 'forced'
         WHEN c.ccn IS NULL THEN 'missing'
         WHEN c.latitude IS NULL OR c.longitude IS NULL THEN 'no_coordinates'
         WHEN c.address IS NOT NULL AND lower(trim(c.address)) <> lower(trim(f.full_address))
           THEN 'address_changed' END AS reason
  FROM fac f LEFT JOIN cache c ON c.ccn = f.ccn
  WHERE f.full_address IS NOT NULL)"""


GEOCODE_WORKLIST_SQL = f"""WITH {_worklist_ctes()}
SELECT ccn, full_address, reason FROM work WHERE reason IS NOT NULL"""

GEOCODE_BUDGET_SQL = f"""WITH {_worklist_ctes()},
calls AS (SELECT DISTINCT call_id, strftime(called_at, '%Y%m') AS month FROM geocode_calls),
used AS (SELECT count(DISTINCT call_id) AS n FROM calls
         WHERE month = (SELECT max(strftime(called_at, '%Y%m')) FROM geocode_calls)),
ranked AS (SELECT ccn, full_address, row_number() OVER (ORDER BY ccn) AS pos FROM work WHERE reason IS NOT NULL)
SELECT ccn, full_address FROM ranked WHERE pos <= greatest(0, {MONTHLY_BUDGET} - (SELECT n FROM used))"""

DRAIN_GEOCODE_QUEUE_SQL = f"""WITH {_worklist_ctes()}
SELECT ccn, full_address FROM work WHERE reason IS NOT NULL
  AND ccn NOT IN (SELECT {_NORM.format(c='ccn')} FROM geocode_store WHERE ccn IS NOT NULL
                  UNION SELECT {_NORM.format(c='ccn')} FROM geocode_replies WHERE ccn IS NOT NULL)"""

GEOCODE_SUMMARY_SQL = f"""WITH {_worklist_ctes()}, {_ANSWERS_CTE},
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY received_at DESC, reply_id DESC)
                        AS rn FROM answers WHERE ccn IS NOT NULL) WHERE rn = 1),
w AS (SELECT * FROM work WHERE reason IS NOT NULL)
SELECT (SELECT count(*) FROM fac) AS facilities,
  (SELECT count(*) FROM fac WHERE full_address IS NULL) AS skipped_empty,
  (SELECT count(*) FROM fac WHERE full_address IS NOT NULL AND ccn NOT IN (SELECT ccn FROM w)) AS cache_hits,
  (SELECT count(*) FROM w) AS candidates,
  (SELECT count(*) FROM w JOIN last USING (ccn)) AS called,
  (SELECT count(*) FROM w JOIN last USING (ccn) WHERE last.succeeded) AS succeeded,
  (SELECT count(*) FROM w JOIN last USING (ccn) WHERE NOT last.succeeded) AS failed,
  (SELECT count(DISTINCT ccn) FROM cand2) AS cache_rows"""


def _refresh_sql() -> str:
    from costlens.plans.fields import _part
    from costlens.plans.reports import REPORT_CTES_SQL

    blank = " AND ".join(f"coalesce(trim({c}), '') = ''" for c in ("street", "city", "state", "zip_code"))
    return f"""WITH {REPORT_CTES_SQL}, {_STATUS_CTE},
fac AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY year DESC, report_id DESC) AS rn
        FROM flagged WHERE ccn IS NOT NULL) WHERE rn = 1),
gs AS (SELECT {_NORM.format(c='ccn')} AS ccn, latitude, longitude, address, source, stored_at FROM geocode_store),
cache AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY stored_at DESC,
            latitude DESC NULLS LAST, longitude DESC NULLS LAST, address DESC NULLS LAST) AS rn FROM gs
          WHERE ccn IS NOT NULL) WHERE rn = 1),
work AS (SELECT f.ccn FROM fac f LEFT JOIN cache c ON c.ccn = f.ccn
         WHERE NOT ({blank})
           AND NOT coalesce(c.latitude BETWEEN 18 AND 72 AND c.longitude BETWEEN -172 AND -50, false)),
ans AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY received_at DESC, reply_id DESC)
        AS rn FROM st_ok WHERE ccn IN (SELECT ccn FROM work)) WHERE rn = 1),
keys AS (SELECT ccn FROM cache UNION SELECT ccn FROM work)
SELECT k.ccn,
  CASE WHEN a.ccn IS NOT NULL THEN CASE WHEN a.good THEN a.lat0 END ELSE c.latitude END AS latitude,
  CASE WHEN a.ccn IS NOT NULL THEN CASE WHEN a.good THEN a.lng0 END ELSE c.longitude END AS longitude,
  CASE WHEN a.ccn IS NOT NULL THEN 'provider' ELSE c.source END AS source
FROM keys k LEFT JOIN cache c ON c.ccn = k.ccn LEFT JOIN ans a ON a.ccn = k.ccn"""


GEOCODE_REFRESH_SQL = _refresh_sql()


def _patch_sql(force: bool = False) -> str:
    take = "p.ccn IS NOT NULL" if force else "p.ccn IS NOT NULL AND (b.latitude IS NULL OR b.longitude IS NULL)"
    return f"""WITH gs AS (SELECT {_NORM.format(c='ccn')} AS ccn, latitude, longitude, source, stored_at
            FROM geocode_store),
base AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY stored_at DESC,
           latitude DESC NULLS LAST, longitude DESC NULLS LAST, source DESC NULLS LAST) AS rn FROM gs
         WHERE ccn IS NOT NULL) WHERE rn = 1),
pt AS (SELECT patch_id, {_NORM.format(c='ccn')} AS ccn,
         CASE WHEN TRY_CAST(trim(latitude) AS DOUBLE) BETWEEN 18 AND 72 THEN TRY_CAST(trim(latitude) AS DOUBLE) END
           AS lat,
         CASE WHEN TRY_CAST(trim(longitude) AS DOUBLE) BETWEEN -172 AND -50
              THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon
       FROM geocode_patches),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY patch_id) AS rn FROM pt
      WHERE lat IS NOT NULL AND lon IS NOT NULL) WHERE rn = 1)
SELECT b.ccn, CASE WHEN {take} THEN p.lat ELSE b.latitude END AS latitude,
  CASE WHEN {take} THEN p.lon ELSE b.longitude END AS longitude,
  CASE WHEN {take} THEN 1 ELSE 0 END AS patched
FROM base b LEFT JOIN p ON p.ccn = b.ccn"""


MANUAL_PATCH_RUN_SQL = _patch_sql()

FILL_COORDINATES_SQL = f"""WITH gs AS (SELECT {_NORM.format(c='ccn')} AS ccn, latitude, longitude, stored_at
            FROM geocode_store WHERE ccn IS NOT NULL),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY stored_at DESC,
          latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn FROM gs) WHERE rn = 1),
pair AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY stored_at DESC, latitude DESC,
           longitude DESC) AS rn FROM gs WHERE latitude IS NOT NULL AND longitude IS NOT NULL) WHERE rn = 1),
la AS (SELECT ccn, arg_max(latitude, stored_at) AS v FROM gs WHERE latitude IS NOT NULL GROUP BY ccn),
lo AS (SELECT ccn, arg_max(longitude, stored_at) AS v FROM gs WHERE longitude IS NOT NULL GROUP BY ccn)
SELECT c.ccn,
  CASE WHEN c.latitude IS NULL OR c.longitude IS NULL THEN pair.latitude ELSE c.latitude END AS lat_pair,
  CASE WHEN c.latitude IS NULL OR c.longitude IS NULL THEN pair.longitude ELSE c.longitude END AS lon_pair,
  coalesce(c.latitude, la.v) AS lat_each, coalesce(c.longitude, lo.v) AS lon_each
FROM cur c LEFT JOIN pair ON pair.ccn = c.ccn LEFT JOIN la ON la.ccn = c.ccn LEFT JOIN lo ON lo.ccn = c.ccn"""
