"""Spatial jobs: coordinates, pair distances, nearest neighbours and CAH eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions import geo, ids, labels
from costlens.functions.geo import EARTH_RADIUS_ARCHIVED, EARTH_RADIUS_LIVE, round_tenth
from costlens.operators import spatial as S
from costlens.operators.grouping import top_per_key
from costlens.plans.fields import VALIDATE_COORDS_SQL, validate_coords
from costlens.plans.geocode import PARSE_FEATURE_RESPONSE_SQL, PARSE_STATUS_RESPONSE_SQL, answered_replies
from costlens.plans.history import SNAPSHOT_CTES_SQL, current_snapshot
from costlens.plans.reports import latest_reports, report_ctes_sql, reports
from costlens.session import output_dir
from costlens.sources import store
from costlens.sources.cells import table_path

NO_NEIGHBOR = 9999.0
ISOLATION_MILES = 35.0
CAH_BEDS_LIMIT = 25


def geocode_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stored geocode rows with normalized facility ids."""
    g = spark.read.parquet(table_path(folder, "geocode_store"))
    return g.withColumn("ccn", ids.normalize_ccn(F.col("ccn")))


def latest_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalized ccn, the stored row with the latest stored_at."""
    g = geocode_store(spark, folder)
    return top_per_key(
        g.select("ccn", "stored_at", "latitude", "longitude", "address", "source", "place_id"),
        "ccn", ["stored_at"],
    )


def with_coordinates(facilities: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Left-join each facility's latest stored coordinates by ccn (null ids never match)."""
    geo = latest_geocodes(spark, folder).select("ccn", "latitude", "longitude")
    return facilities.join(geo, "ccn", "left")


def facility_points(
    spark: SparkSession, folder: str, columns=("report_id", "year"), rep: DataFrame | None = None
) -> DataFrame:
    """Latest report per facility with its latest stored coordinates; ``rep`` is the report table if it is there already."""
    rep = (reports(spark, folder) if rep is None else rep).select("ccn", *columns)
    return with_coordinates(latest_reports(rep), spark, folder)


def attach_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each facility's latest report with cached coordinates and radian columns."""
    pts = facility_points(spark, folder)
    return pts.select(
        "ccn", "report_id", "year", "latitude", "longitude",
        F.radians("latitude").alias("lat_rad"), F.radians("longitude").alias("lon_rad"),
    )


def _pairs_out(pairs: DataFrame, radius: float, rounded: bool, name: str = "distance") -> DataFrame:
    d = F.col("angle") * F.lit(radius)
    d = round_tenth(d) if rounded else d
    return pairs.select(F.col("id").alias("ccn1"), F.col("id2").alias("ccn2"), d.alias(name))


def pair_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Every unordered pair of distinct located facilities, rounded to 0.1 mile."""
    pts = S.located(facility_points(spark, folder)).cache()
    return _pairs_out(S.all_pairs(pts), EARTH_RADIUS_LIVE, rounded=True)


def stored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pairs with normalized, ordered ids; the least stored distance per pair."""
    d = spark.read.parquet(table_path(folder, "distance_store"))
    a, b = ids.normalize_ccn(F.col("ccn1")), ids.normalize_ccn(F.col("ccn2"))
    return (
        d.select(F.least(a, b).alias("ccn1"), F.greatest(a, b).alias("ccn2"), "distance")
        .groupBy("ccn1", "ccn2").agg(F.min("distance").alias("distance"))
    )


def haversine_miles(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pair distances next to distances recomputed from current coordinates."""
    pts = facility_points(spark, folder).select("ccn", "latitude", "longitude")
    p1 = pts.select(F.col("ccn").alias("ccn1"), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"))
    p2 = pts.select(F.col("ccn").alias("ccn2"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"))
    st = stored_pairs(spark, folder).withColumnRenamed("distance", "stored_distance")
    j = st.join(p1, "ccn1", "left").join(p2, "ccn2", "left")
    now = round_tenth(geo.haversine_miles(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")))
    return j.select("ccn1", "ccn2", "stored_distance", now.alias("distance_now"))


def update_pair_distances(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Keep stored pairs and add only the missing ones, written as a new table version."""
    root = out_root or output_dir(spark)
    stored = stored_pairs(spark, folder).select("ccn1", "ccn2", "distance", F.lit(0).alias("computed"))
    pts = S.located(facility_points(spark, folder)).cache()
    pairs = S.all_pairs(pts, without=stored.select(F.col("ccn1").alias("id"), F.col("ccn2").alias("id2")))
    new = _pairs_out(pairs, EARTH_RADIUS_LIVE, rounded=True).withColumn("computed", F.lit(1))
    path = store.write_table(stored.unionByName(new), root, "pair_distances")
    return spark.read.parquet(path)


def pairs_within_radius(
    spark: SparkSession, folder: str, min_miles: float = 1.0, max_miles: float = ISOLATION_MILES,
    rep: DataFrame | None = None,
) -> DataFrame:
    """Pairs of located facilities between ``min_miles`` and ``max_miles`` apart (unrounded)."""
    pts = S.located(facility_points(spark, folder, rep=rep))
    pairs = S.pairs_within(pts, max_miles, EARTH_RADIUS_LIVE)
    out = _pairs_out(pairs, EARTH_RADIUS_LIVE, rounded=False)
    return out.where(F.col("distance") >= min_miles)


def nearest_neighbor(spark: SparkSession, folder: str) -> DataFrame:
    """Each located facility's nearest other facility under the live and archived rules."""
    pts = S.located(facility_points(spark, folder))
    nn = S.nearest(pts, (S.LIVE_RULE, S.ARCHIVED_RULE))
    return nn.select(
        F.col("id").alias("ccn"), "nearest_live", "distance_live", "nearest_archived", "distance_archived",
        F.when(F.col("distance_live").isNotNull(), 1).otherwise(0).alias("has_neighbors"),
    )


def isolation_clusters(spark: SparkSession, folder: str, link_miles: float = ISOLATION_MILES) -> DataFrame:
    """Clusters of located facilities linked by chains of neighbours within ``link_miles``."""
    pts = S.located(facility_points(spark, folder)).cache()
    edges = S.pairs_within(pts, link_miles, EARTH_RADIUS_LIVE).select(F.col("id").alias("u"), F.col("id2").alias("v"))
    comp = S.connected_components(pts.select("id"), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("ccn"), F.col("component").alias("cluster_ccn"), "cluster_size"
    )


def screen_snapshot(
    snapshot: DataFrame, spark: SparkSession, folder: str, coordinates: DataFrame | None = None
) -> DataFrame:
    """Snapshot facilities with coordinates, nearest-neighbour distance and CAH eligibility (live rule).

    Unlocated facilities and those without a counting neighbour get the 9999
    sentinel distance, so unlocated rural non-CAH facilities qualify.
    """
    if coordinates is None:
        snap = with_coordinates(snapshot, spark, folder)
    else:
        snap = snapshot.join(coordinates.select("ccn", "latitude", "longitude"), "ccn", "left")
    # The search and the result both read it, and it is built from cells.
    snap = spark.read.parquet(store.write_table(snap, output_dir(spark), "located_snapshot"))
    nn = S.nearest(S.located(snap), (S.LIVE_RULE,)).select(
        F.col("id").alias("ccn"), F.col("distance_live").alias("_d")
    )
    out = snap.join(nn, "ccn", "left")
    dist = F.coalesce(F.col("_d"), F.lit(NO_NEIGHBOR))
    eligible = (dist > ISOLATION_MILES) & labels.not_cah(F.col("facility_type")) & labels.is_rural(F.col("rural_urban"))
    return out.withColumns({
        "min_neighbor_distance": dist,
        "has_neighbors": F.when(F.col("_d").isNotNull(), 1).otherwise(0),
        "eligible_for_cah": F.when(eligible, 1).otherwise(0),
    }).drop("_d")


def eligible_facilities(snapshot: DataFrame, coordinates: DataFrame) -> DataFrame:
    """The facilities that :func:`screen_snapshot` flags as eligible, without their distances."""
    fits = labels.not_cah(F.col("facility_type")) & labels.is_rural(F.col("rural_urban"))
    close = S.close_neighbors(S.located(snapshot.select("ccn").join(coordinates, "ccn")), ISOLATION_MILES)
    return snapshot.where(fits).join(close.withColumnRenamed("id", "ccn"), "ccn", "left_anti")


SCREEN_COLUMNS = ["ccn", "report_id", "year", "latitude", "longitude", "min_neighbor_distance",
                  "has_neighbors", "eligible_for_cah"]


def cah_screening_run(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Attach coordinates to the current snapshot, find nearest neighbours, flag CAH eligibility.

    The screened snapshot (report columns plus spatial columns) is written as
    a new table version; the result reads it back.
    """
    root = out_root or output_dir(spark)
    screened = screen_snapshot(current_snapshot(spark, folder), spark, folder)
    path = store.write_table(screened, root, "snapshot_screened")
    return spark.read.parquet(path).select(*SCREEN_COLUMNS)


def closure_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Rural hospitals whose only close neighbour keeps them from being eligible.

    Two searches in the widening grid find the nearest and the second nearest counting neighbour; the
    second one only asks facilities whose nearest is close.
    """
    snap = with_coordinates(current_snapshot(spark, folder), spark, folder).select(
        "ccn", "facility_type", "rural_urban", "latitude", "longitude"
    )
    snap = spark.read.parquet(store.write_table(snap, output_dir(spark), "located_snapshot"))
    points = S.located(snap)
    asked = snap.where(labels.not_cah(F.col("facility_type")) & labels.is_rural(F.col("rural_urban")))
    first = S.nearest(points, (S.LIVE_RULE,), asked=asked.select(F.col("ccn").alias("id")))
    close = first.where(F.col("distance_live") <= ISOLATION_MILES).select(
        "id", F.col("nearest_live").alias("skip"), F.col("distance_live").alias("neighbor_distance")
    )
    close = spark.read.parquet(store.write_table(close, output_dir(spark), "close_neighbors"))
    second = S.nearest(points, (S.LIVE_RULE,), asked=close.select("id", "skip")).select(
        "id", F.coalesce("distance_live", F.lit(NO_NEIGHBOR)).alias("next_distance")
    )
    return close.join(second, "id").where(F.col("next_distance") > ISOLATION_MILES).select(
        F.col("id").alias("ccn"), F.col("skip").alias("neighbor_ccn"), "neighbor_distance", "next_distance"
    )


def known_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct valid position that the cache, provider replies or hand edits ever gave a facility."""
    stored = geocode_store(spark, folder).select("ccn", "latitude", "longitude")
    answered = answered_replies(spark, folder).where("succeeded").select("ccn", "latitude", "longitude")
    edited = validate_coords(spark, folder).select("ccn", "latitude", "longitude")
    positions = stored.unionByName(answered).unionByName(edited).select(
        "ccn", ids.valid_latitude(F.col("latitude")).alias("latitude"),
        ids.valid_longitude(F.col("longitude")).alias("longitude"),
    )
    return positions.dropna().distinct()


def eligibility_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """At how many of its known positions each rural hospital would be eligible, and how isolated it is there.

    All positions are looked up in one search among the current positions of the other facilities.
    """
    root = output_dir(spark)
    snap = screen_snapshot(current_snapshot(spark, folder), spark, folder).select(
        "ccn", "facility_type", "rural_urban", "latitude", "longitude", "eligible_for_cah"
    )
    snap = spark.read.parquet(store.write_table(snap, root, "screened_facilities"))
    asked = snap.where(labels.not_cah(F.col("facility_type")) & labels.is_rural(F.col("rural_urban")))
    asked = asked.select("ccn", "eligible_for_cah")
    places = known_positions(spark, folder).join(asked.select("ccn"), "ccn", "left_semi")
    places = places.withColumn("place", F.concat_ws(" ", "ccn", "latitude", "longitude"))
    places = spark.read.parquet(store.write_table(places, root, "known_positions"))
    found = S.nearest(
        S.located(snap), (S.LIVE_RULE,), asked=places.select(F.col("place").alias("id"), F.col("ccn").alias("skip")),
        places=S.located(places, "place"),
    )
    distance = F.coalesce("distance_live", F.lit(NO_NEIGHBOR))
    tried = places.select("ccn", F.col("place").alias("id")).join(found, "id").groupBy("ccn").agg(
        F.count(F.lit(1)).alias("positions"), F.count_if(distance > ISOLATION_MILES).alias("eligible_positions"),
        F.min(distance).alias("least_distance"), F.max(distance).alias("greatest_distance"),
    )
    return asked.join(tried, "ccn", "left").select(
        "ccn", "eligible_for_cah", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("positions", "eligible_positions")],
        "least_distance", "greatest_distance",
    )


def state_eligibility_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities screened, located, rural, isolated and eligible in each state and snapshot year."""
    screened = screen_snapshot(current_snapshot(spark, folder), spark, folder)
    state = F.upper(F.trim("state"))
    return screened.groupBy(F.when(state != "", state).alias("state"), "year").agg(
        F.count(F.lit(1)).alias("screened"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("located"),
        F.count_if(F.col("rural_urban") == "Rural").alias("rural"),
        F.count_if(F.col("min_neighbor_distance") > ISOLATION_MILES).alias("isolated"),
        F.count_if(F.col("eligible_for_cah") == 1).alias("eligible"),
    )


def cah_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot eligibility under the live rule and the archived rule."""
    screened = screen_snapshot(current_snapshot(spark, folder), spark, folder)
    located = S.located(screened)
    arch = S.nearest(located, (S.ARCHIVED_RULE,)).select(F.col("id").alias("ccn"), "distance_archived")
    j = screened.join(arch, "ccn", "left")
    is_located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ok = (
        (F.col("distance_archived") > ISOLATION_MILES)
        & labels.not_cah(F.col("facility_type")) & labels.is_rural(F.col("rural_urban"))
    )
    arch_flag = (
        F.when(~is_located, F.lit(None))
        .when(F.col("distance_archived").isNull(), F.lit(0))
        .when(ok, F.lit(1)).otherwise(F.lit(0))
    )
    return j.select("ccn", F.col("eligible_for_cah").alias("eligible_live"), arch_flag.cast("int").alias("eligible_archived"))


def recent_scope(
    spark: SparkSession, folder: str, columns=("report_id", "year"), rep: DataFrame | None = None
) -> DataFrame:
    """Latest report per facility among the two most recent years, with stored coordinates."""
    rep = reports(spark, folder) if rep is None else rep
    years = [r[0] for r in rep.select("year").where(F.col("year").isNotNull()).distinct()
             .orderBy(F.col("year").desc()).limit(2).collect()]
    scoped = rep.where(F.col("year").isin(years)).select("ccn", *columns)
    return with_coordinates(latest_reports(scoped), spark, folder)


def distance_matrix_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Both-direction named distances between located facilities reporting in the two latest years."""
    scope = recent_scope(spark, folder, ("report_id", "year", "hospital_name"))
    # The name travels with the id, so that the pairs, of which there are most by far, are never shuffled.
    named = F.struct("ccn", F.coalesce("hospital_name", "ccn").alias("label"))
    pts = S.located(scope.where(F.col("ccn").isNotNull()).withColumn("named", named), "named").cache()
    pairs = S.all_pairs(pts).select(F.col("id.label").alias("label"), F.col("id2.label").alias("label2"), "angle")
    d = F.col("angle") * F.lit(EARTH_RADIUS_ARCHIVED)
    both = pairs.select(
        F.explode(F.array(
            F.struct(F.col("label").alias("h1"), F.col("label2").alias("h2")),
            F.struct(F.col("label2").alias("h1"), F.col("label").alias("h2")),
        )).alias("p"), d.alias("distance_miles"),
    )
    return both.select(F.col("p.h1").alias("hospital_1"), F.col("p.h2").alias("hospital_2"), "distance_miles").where(
        F.col("hospital_1") != F.col("hospital_2")
    )


def cah_candidates(
    spark: SparkSession, folder: str, distance: float = ISOLATION_MILES, beds_limit: float = CAH_BEDS_LIMIT,
    rep: DataFrame | None = None,
) -> DataFrame:
    """Archived candidate rule: small, isolated, rural non-CAH hospitals in the recent scope."""
    scope = recent_scope(spark, folder, ("report_id", "year", "beds", "facility_type", "rural_urban"), rep)
    nn = S.nearest(S.located(scope), (S.CANDIDATE_RULE,)).select(
        F.col("id").alias("ccn"), F.col("distance_candidates").alias("min_neighbor_distance")
    )
    j = scope.join(nn, "ccn", "left")
    is_located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ok = (
        labels.is_rural(F.col("rural_urban")) & labels.not_cah(F.col("facility_type"))
        & F.coalesce(F.col("beds") <= beds_limit, F.lit(False))
        & (F.col("min_neighbor_distance") >= distance)
    )
    flag = (
        F.when(~is_located | F.col("min_neighbor_distance").isNull(), F.lit(None))
        .when(ok, F.lit(1)).otherwise(F.lit(0))
    )
    return j.select(
        "ccn", "report_id", "year", "beds",
        F.when(is_located, F.col("min_neighbor_distance")).alias("min_neighbor_distance"),
        flag.cast("int").alias("potential_cah"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): brute force over every pair, no grid.

def _hav(a: str, b: str, radius: float) -> str:
    present = f"{a}.lat IS NOT NULL AND {a}.lon IS NOT NULL AND {b}.lat IS NOT NULL AND {b}.lon IS NOT NULL"
    return (
        f"CASE WHEN {present} THEN "
        f"2 * {radius} * asin(least(1, sqrt(pow(sin((radians({b}.lat) - radians({a}.lat)) / 2), 2) "
        f"+ cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin((radians({b}.lon) - radians({a}.lon)) / 2), 2))))"
        " END"
    )


_NORM_CCN = ("CASE WHEN length(regexp_replace(trim(ccn), '\\.0$', '')) < 6 "
             "THEN lpad(regexp_replace(trim(ccn), '\\.0$', ''), 6, '0') "
             "ELSE regexp_replace(trim(ccn), '\\.0$', '') END")

_GEO_CTE = f"""
    geo AS (SELECT * FROM (
      SELECT {_NORM_CCN} AS ccn, latitude, longitude,
             row_number() OVER (PARTITION BY {_NORM_CCN} ORDER BY stored_at DESC) AS rn
      FROM geocode_store) WHERE rn = 1)"""

POINTS_CTES_SQL = f"""{report_ctes_sql()}, {_GEO_CTE},
    latest AS (SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY year DESC, report_id DESC) AS rn
      FROM flagged WHERE ccn IS NOT NULL) WHERE rn = 1),
    points AS (SELECT l.ccn, l.report_id, l.year, g.latitude, g.longitude
               FROM latest l LEFT JOIN geo g ON g.ccn = l.ccn),
    loc AS (SELECT ccn, latitude AS lat, longitude AS lon FROM points
            WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""

ATTACH_GEOCODES_SQL = f"""WITH {POINTS_CTES_SQL}
SELECT ccn, report_id, year, latitude, longitude, radians(latitude) AS lat_rad, radians(longitude) AS lon_rad
FROM points"""

PAIR_DISTANCES_SQL = f"""WITH {POINTS_CTES_SQL}
SELECT a.ccn AS ccn1, b.ccn AS ccn2, round_even({_hav('a', 'b', EARTH_RADIUS_LIVE)} * 10, 0) / 10 AS distance
FROM loc a JOIN loc b ON a.ccn < b.ccn"""

PAIRS_WITHIN_RADIUS_SQL = f"""WITH {POINTS_CTES_SQL},
    d AS (SELECT a.ccn AS ccn1, b.ccn AS ccn2, {_hav('a', 'b', EARTH_RADIUS_LIVE)} AS distance
          FROM loc a JOIN loc b ON a.ccn < b.ccn)
SELECT * FROM d WHERE distance BETWEEN 1 AND 35"""

HAVERSINE_MILES_SQL = f"""WITH {POINTS_CTES_SQL},
    st AS (SELECT least({_NORM_CCN.replace('ccn', 'ccn1')}, {_NORM_CCN.replace('ccn', 'ccn2')}) AS ccn1,
                  greatest({_NORM_CCN.replace('ccn', 'ccn1')}, {_NORM_CCN.replace('ccn', 'ccn2')}) AS ccn2,
                  distance FROM distance_store),
    s AS (SELECT ccn1, ccn2, min(distance) AS stored_distance FROM st GROUP BY ccn1, ccn2)
SELECT s.ccn1, s.ccn2, s.stored_distance,
       round_even({_hav('a', 'b', EARTH_RADIUS_LIVE)} * 10, 0) / 10 AS distance_now
FROM s LEFT JOIN (SELECT ccn, latitude AS lat, longitude AS lon FROM points) a ON a.ccn = s.ccn1
       LEFT JOIN (SELECT ccn, latitude AS lat, longitude AS lon FROM points) b ON b.ccn = s.ccn2"""

NEAREST_NEIGHBOR_SQL = f"""WITH {POINTS_CTES_SQL},
    d AS (SELECT a.ccn, b.ccn AS other,
                 round_even({_hav('a', 'b', EARTH_RADIUS_LIVE)} * 10, 0) / 10 AS live,
                 {_hav('a', 'b', EARTH_RADIUS_ARCHIVED)} AS arch
          FROM loc a JOIN loc b ON a.ccn <> b.ccn),
    l AS (SELECT ccn, arg_min(other, (live, other)) AS nearest_live, min(live) AS distance_live
          FROM d WHERE live > 1 GROUP BY ccn),
    r AS (SELECT ccn, arg_min(other, (arch, other)) AS nearest_archived, min(arch) AS distance_archived
          FROM d WHERE arch >= 1 GROUP BY ccn)
SELECT loc.ccn, l.nearest_live, l.distance_live, r.nearest_archived, r.distance_archived,
       CASE WHEN l.distance_live IS NOT NULL THEN 1 ELSE 0 END AS has_neighbors
FROM loc LEFT JOIN l USING (ccn) LEFT JOIN r USING (ccn)"""

ISOLATION_CLUSTERS_SQL = f"""WITH RECURSIVE {POINTS_CTES_SQL},
    e AS (SELECT a.ccn AS a, b.ccn AS b FROM loc a JOIN loc b ON a.ccn <> b.ccn
          WHERE {_hav('a', 'b', EARTH_RADIUS_LIVE)} <= 35),
    reach(id, c) AS (SELECT ccn, ccn FROM loc UNION SELECT e.b, reach.c FROM reach JOIN e ON e.a = reach.id),
    lab AS (SELECT id AS ccn, min(c) AS cluster_ccn FROM reach GROUP BY id)
SELECT ccn, cluster_ccn, count(*) OVER (PARTITION BY cluster_ccn) AS cluster_size FROM lab"""

_SNAP_POINTS = f"""{SNAPSHOT_CTES_SQL}, {_GEO_CTE},
    sp AS (SELECT s.*, g.latitude, g.longitude FROM snap s LEFT JOIN geo g ON g.ccn = s.ccn),
    sloc AS (SELECT ccn, latitude AS lat, longitude AS lon FROM sp
             WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
    sd AS (SELECT a.ccn, round_even({_hav('a', 'b', EARTH_RADIUS_LIVE)} * 10, 0) / 10 AS live,
                  {_hav('a', 'b', EARTH_RADIUS_ARCHIVED)} AS arch
           FROM sloc a JOIN sloc b ON a.ccn <> b.ccn),
    sl AS (SELECT ccn, min(live) AS d FROM sd WHERE live > 1 GROUP BY ccn),
    sa AS (SELECT ccn, min(arch) AS d FROM sd WHERE arch >= 1 GROUP BY ccn),
    screened AS (
      SELECT sp.*, coalesce(sl.d, 9999) AS min_neighbor_distance,
             CASE WHEN sl.d IS NOT NULL THEN 1 ELSE 0 END AS has_neighbors,
             CASE WHEN coalesce(sl.d, 9999) > 35 AND facility_type IS DISTINCT FROM 'CAH'
                   AND lower(rural_urban) = 'rural' THEN 1 ELSE 0 END AS eligible_for_cah,
             sa.d AS arch_d
      FROM sp LEFT JOIN sl USING (ccn) LEFT JOIN sa USING (ccn))"""

CAH_SCREENING_RUN_SQL = f"""WITH {_SNAP_POINTS}
SELECT ccn, report_id, year, latitude, longitude, min_neighbor_distance, has_neighbors, eligible_for_cah
FROM screened"""

CAH_ELIGIBILITY_SQL = f"""WITH {_SNAP_POINTS}
SELECT ccn, eligible_for_cah AS eligible_live,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN NULL WHEN arch_d IS NULL THEN 0
            WHEN arch_d > 35 AND facility_type IS DISTINCT FROM 'CAH' AND lower(rural_urban) = 'rural'
            THEN 1 ELSE 0 END AS eligible_archived
FROM screened"""

CLOSURE_IMPACT_SQL = f"""WITH {_SNAP_POINTS},
    near AS (SELECT a.ccn, b.ccn AS other, round_even({_hav('a', 'b', EARTH_RADIUS_LIVE)} * 10, 0) / 10 AS d
             FROM sloc a JOIN sloc b ON a.ccn <> b.ccn)
SELECT n.ccn, min(other) FILTER (WHERE d <= 35) AS neighbor_ccn, min(d) AS neighbor_distance,
       coalesce(min(d) FILTER (WHERE d > 35), 9999) AS next_distance
FROM near n JOIN sp USING (ccn)
WHERE d > 1 AND lower(rural_urban) = 'rural' AND facility_type IS DISTINCT FROM 'CAH'
GROUP BY n.ccn HAVING count(*) FILTER (WHERE d <= 35) = 1"""

ELIGIBILITY_EVIDENCE_SQL = f"""WITH {_SNAP_POINTS},
    replied AS (SELECT reply_id, latitude, longitude FROM ({PARSE_STATUS_RESPONSE_SQL}) WHERE ok = 1
      UNION ALL SELECT reply_id, latitude, longitude FROM ({PARSE_FEATURE_RESPONSE_SQL}) WHERE accepted = 1),
    known AS (
      SELECT {_NORM_CCN} AS ccn, latitude AS lat, longitude AS lon FROM geocode_store
      UNION SELECT {_NORM_CCN}, p.latitude, p.longitude FROM geocode_replies JOIN replied p USING (reply_id)
      UNION SELECT ccn, latitude, longitude FROM ({VALIDATE_COORDS_SQL})),
    tried AS (
      SELECT k.ccn, k.lat, k.lon, coalesce(min(d) FILTER (WHERE d > 1), 9999) AS d FROM (
        SELECT a.*, round_even({_hav('a', 'b', EARTH_RADIUS_LIVE)} * 10, 0) / 10 AS d
        FROM known a LEFT JOIN sloc b ON a.ccn <> b.ccn
        WHERE a.lat BETWEEN 18 AND 72 AND a.lon BETWEEN -172 AND -50) k GROUP BY ALL)
SELECT s.ccn, eligible_for_cah, count(t.ccn) AS positions, count(*) FILTER (WHERE t.d > 35) AS eligible_positions,
       min(t.d) AS least_distance, max(t.d) AS greatest_distance
FROM screened s LEFT JOIN tried t ON t.ccn = s.ccn
WHERE lower(rural_urban) = 'rural' AND facility_type IS DISTINCT FROM 'CAH' GROUP BY s.ccn, eligible_for_cah"""

STATE_ELIGIBILITY_SUMMARY_SQL = f"""WITH {_SNAP_POINTS}
SELECT NULLIF(upper(trim(state)), '') AS state, year, count(*) AS screened,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located,
       count(*) FILTER (WHERE rural_urban = 'Rural') AS rural,
       count(*) FILTER (WHERE min_neighbor_distance > 35) AS isolated, sum(eligible_for_cah) AS eligible
FROM screened GROUP BY 1, 2"""

_RECENT = f"""{report_ctes_sql()}, {_GEO_CTE},
    yrs AS (SELECT DISTINCT year FROM flagged WHERE year IS NOT NULL ORDER BY year DESC LIMIT 2),
    rl AS (SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY year DESC, report_id DESC) AS rn
      FROM flagged WHERE ccn IS NOT NULL AND year IN (SELECT year FROM yrs)) WHERE rn = 1),
    rp AS (SELECT rl.*, g.latitude AS lat, g.longitude AS lon FROM rl LEFT JOIN geo g ON g.ccn = rl.ccn),
    rloc AS (SELECT * FROM rp WHERE lat IS NOT NULL AND lon IS NOT NULL)"""

DISTANCE_MATRIX_RECENT_SQL = f"""WITH {_RECENT}
SELECT coalesce(a.hospital_name, a.ccn) AS hospital_1, coalesce(b.hospital_name, b.ccn) AS hospital_2,
       {_hav('a', 'b', EARTH_RADIUS_ARCHIVED)} AS distance_miles
FROM rloc a JOIN rloc b ON a.ccn <> b.ccn
WHERE coalesce(a.hospital_name, a.ccn) <> coalesce(b.hospital_name, b.ccn)"""

CAH_CANDIDATES_SQL = f"""WITH {_RECENT},
    nd AS (SELECT a.ccn, min({_hav('a', 'b', 3958.7613)}) AS d FROM rloc a JOIN rloc b ON a.ccn <> b.ccn
           WHERE {_hav('a', 'b', 3958.7613)} >= 1 GROUP BY a.ccn)
SELECT rp.ccn, rp.report_id, rp.year, rp.beds,
       CASE WHEN rp.lat IS NOT NULL AND rp.lon IS NOT NULL THEN nd.d END AS min_neighbor_distance,
       CASE WHEN rp.lat IS NULL OR rp.lon IS NULL OR nd.d IS NULL THEN NULL
            WHEN lower(rural_urban) = 'rural' AND facility_type IS DISTINCT FROM 'CAH' AND beds <= 25
                 AND nd.d >= 35 THEN 1 ELSE 0 END AS potential_cah
FROM rp LEFT JOIN nd USING (ccn)"""
