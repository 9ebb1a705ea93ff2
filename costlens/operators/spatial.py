"""Spatial joins over facility points without quadratic scans.

Points are mapped to the unit sphere and bucketed in cubes whose side is the
chord of the search angle; any point within that angle lies in one of the 27
cubes around another, including at the poles and across the date line. The
neighbour search therefore is an equi-join on cube ids plus an exact filter.

* ``pairs_within`` — one grid round at a fixed radius.
* ``nearest`` — widening rounds: only points still without a provable nearest
  neighbour go on to the next, larger radius, until the whole sphere is covered.
  Dense areas resolve in small cubes, so no cube holds much more than its
  neighbourhood.
* ``all_pairs`` — the outputs that are quadratic by definition, spread over
  balanced block pairs instead of one nested loop.
* ``connected_components`` — alternating large-star / small-star rounds
  (Kiveris et al., 2014) over an edge list.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.geo import (
    EARTH_RADIUS_LIVE,
    central_angle,
    chord_for_angle,
    round_tenth,
    unit_xyz,
)
from costlens.session import work_dir


@dataclass(frozen=True)
class NeighborRule:
    """Which other facilities count as neighbours, and how distance is measured."""

    name: str
    radius: float = EARTH_RADIUS_LIVE
    rounded: bool = True  # round to 0.1 mile before comparing
    min_distance: float = 1.0  # closer pairs (same campus) never count
    inclusive: bool = False  # count distance == min_distance

    def distance(self, angle):
        d = angle * F.lit(self.radius)
        return round_tenth(d) if self.rounded else d

    def counts(self, d):
        return d >= self.min_distance if self.inclusive else d > self.min_distance


LIVE_RULE = NeighborRule("live")
ARCHIVED_RULE = NeighborRule("archived", radius=3958.795, rounded=False, inclusive=True)
CANDIDATE_RULE = NeighborRule("candidates", radius=3958.7613, rounded=False, inclusive=True)

# First search radius of the nearest-neighbour rounds: just above the 35-mile
# isolation test for up to SPARSE_POINTS points, shrinking with density beyond.
SPARSE_START_MILES = 36.0
SPARSE_POINTS = 2000
MIN_START_MILES = 0.5

MOST_PAIR_TASKS = 5000  # a pair of blocks each, or a few of them

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def located(points: DataFrame, id_col: str = "ccn", lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """(id, lat, lon, x, y, z) of points with both coordinates."""
    xyz = unit_xyz(F.col(lat), F.col(lon))
    return points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"),
        xyz[0].alias("x"), xyz[1].alias("y"), xyz[2].alias("z"),
    )


def _cells(df: DataFrame, side: float) -> list:
    return [F.floor(F.col(c) / F.lit(side)).alias("c" + c) for c in ("x", "y", "z")]


def grid_candidates(query: DataFrame, target: DataFrame, angle: float) -> DataFrame:
    """(id, id2, angle) for every pair within ``angle`` radians (and some farther ones).

    ``query`` and ``target`` come from ``located``. The query side is copied
    into its 27 neighbouring cubes; the target side stays in its own.
    """
    side = chord_for_angle(angle) * (1 + 1e-9)
    t = target.select(
        F.col("id").alias("id2"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), *_cells(target, side)
    )
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in _OFFSETS])
    q = query.select("id", "lat", "lon", *_cells(query, side)).select(
        "id", "lat", "lon", "cx", "cy", "cz", F.explode(offsets).alias("o")
    ).select(
        "id", "lat", "lon",
        (F.col("cx") + F.col("o.a")).alias("cx"),
        (F.col("cy") + F.col("o.b")).alias("cy"),
        (F.col("cz") + F.col("o.c")).alias("cz"),
    )
    pairs = q.join(t, ["cx", "cy", "cz"]).where(F.col("id") != F.col("id2"))
    return pairs.select(
        "id", "id2", central_angle(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")).alias("angle")
    )


def pairs_within(points: DataFrame, max_miles: float, radius: float = EARTH_RADIUS_LIVE) -> DataFrame:
    """(id, id2, angle) with id < id2 for every pair at most ``max_miles`` apart."""
    angle = max_miles / radius
    cand = grid_candidates(points, points, angle)
    return cand.where((F.col("id") < F.col("id2")) & (F.col("angle") * radius <= max_miles))


def close_neighbors(points: DataFrame, max_miles: float, rule: NeighborRule = LIVE_RULE) -> DataFrame:
    """The ``id`` of every point with a counting neighbour at most ``max_miles`` away, in one grid round."""
    slack = 0.1 if rule.rounded else 0.0
    near = grid_candidates(points, points, (max_miles + slack) / rule.radius)
    distance = rule.distance(F.col("angle"))
    return near.where(rule.counts(distance) & (distance <= max_miles)).select("id").distinct()


def nearest(
    points: DataFrame,
    rules: tuple[NeighborRule, ...] = (LIVE_RULE,),
    start_miles: float | None = None,
    growth: float = 8.0,
    asked: DataFrame | None = None,
    places: DataFrame | None = None,
) -> DataFrame:
    """Per located point and rule: nearest counting neighbour and its distance.

    Output columns: ``id`` and, per rule, ``nearest_<name>`` and
    ``distance_<name>`` (null when no other point counts). Ties go to the
    smallest id. A point is settled for a rule once its best candidate is
    provably nearer than anything outside the searched radius.

    The first radius shrinks as points get denser, so a cube never holds
    much more than a point's neighbourhood: up to ``SPARSE_POINTS`` points it
    sits just above the 35-mile isolation test (most points settle in one
    round), and it falls with the square root of the point count beyond.

    ``asked`` limits the search to its points (``id``); each may name another in ``skip`` that does not
    count, so asking again with the nearest one skipped finds the second nearest.

    ``places``, also from :func:`located`, are searched from in place of the points themselves: a place
    has an ``id`` of its own and finds the nearest point to it.
    """
    spark = points.sparkSession
    work_dir(spark)
    pts = points.cache()
    if start_miles is None:
        n = pts.count()
        start_miles = max(MIN_START_MILES, SPARSE_START_MILES * math.sqrt(SPARSE_POINTS / max(n, SPARSE_POINTS)))
    origins = pts if places is None else places
    query = origins if asked is None else origins.join(asked.select("id"), "id", "left_semi")
    skips = asked is not None and "skip" in asked.columns
    radius_ref = max(r.radius for r in rules)
    angle = start_miles / radius_ref
    rounds = []
    while True:
        final = angle >= math.pi
        cand = grid_candidates(query, pts, min(angle, math.pi))
        if skips:
            cand = cand.join(asked, "id").where(F.col("id2") != F.col("skip"))
        aggs = []
        for r in rules:
            d = r.distance(F.col("angle"))
            aggs.append(F.min(F.when(r.counts(d), F.struct(d.alias("d"), F.col("id2").alias("n")))).alias(r.name))
        best = cand.groupBy("id").agg(*aggs)
        res = query.select("id").join(best, "id", "left")
        flags = []
        for r in rules:
            bound = angle * r.radius
            slack = 0.1 if r.rounded else 0.0
            ok = F.lit(True) if final else F.coalesce(F.col(r.name + ".d") + slack <= bound, F.lit(False))
            flags.append(ok.alias("ok_" + r.name))
        res = res.select("id", *[r.name for r in rules], *flags).checkpoint(eager=True)
        rounds.append(res)
        if final:
            break
        all_ok = F.lit(True)
        for r in rules:
            all_ok = all_ok & F.col("ok_" + r.name)
        pending = res.where(~all_ok).select("id")
        if pending.isEmpty():
            break
        query = origins.join(pending, "id", "left_semi")
        angle *= growth
    merged = rounds[0]
    for r_df in rounds[1:]:
        merged = merged.unionByName(r_df)
    aggs = []
    for r in rules:
        aggs.append(F.max(F.when(F.col("ok_" + r.name), F.col(r.name))).alias(r.name))
    out = merged.groupBy("id").agg(*aggs)
    cols = ["id"]
    for r in rules:
        cols += [F.col(r.name + ".n").alias("nearest_" + r.name), F.col(r.name + ".d").alias("distance_" + r.name)]
    pts.unpersist()
    return out.select(*cols)


def all_pairs(
    points: DataFrame, n_points: int | None = None, block_rows: int = 2000, without: DataFrame | None = None
) -> DataFrame:
    """(id, id2, angle) with id < id2 for every pair of points — quadratic by definition.

    Points are hashed into B blocks and each pair of blocks (i ≤ j) meets in
    one task, so work is spread evenly however large the output.

    Pairs in ``without`` (id, id2 in any order) are left out. A point carries them along as one bit for
    each point of the other block, so points are shuffled but never their pairs.
    """
    n = n_points if n_points is not None else points.count()
    blocks = max(1, math.ceil(n / block_rows))

    def block(c) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(blocks)).cast("int")

    base = points.select("id", "lat", "lon", block("id").alias("b"))
    idx = F.sequence(F.lit(0), F.lit(blocks - 1))
    left = base.select("id", "lat", "lon", F.col("b").alias("bi"), F.explode(idx).alias("bj")).where("bj >= bi")
    place = []
    if without is not None:
        place = ["word", "bit"]
        number = F.row_number().over(Window.partitionBy("b").orderBy("id"))
        base = base.withColumns({"word": F.floor(number / 64).cast("int"), "bit": number % 64})
        ends = [F.struct(block(c).alias("b"), F.col(c).alias("id")) for c in ("id", "id2")]
        known = without.select(F.least(*ends).alias("one"), F.greatest(*ends).alias("other"))
        known = known.select(F.col("one.id").alias("from"), F.col("other.id").alias("id")).join(base, "id")
        known = known.groupBy(F.col("from").alias("id"), F.col("b").alias("bj"), "word").agg(
            F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")
        )
        known = known.groupBy("id", "bj").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("known"))
        left = left.join(known, ["id", "bj"], "left")
    right = base.select(
        F.col("id").alias("id2"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), *place,
        F.explode(idx).alias("bi"), F.col("b").alias("bj"),
    ).where("bi <= bj")
    # By number, since the few points of a task say nothing of how many pairs they make.
    tasks = min(blocks * (blocks + 1) // 2, MOST_PAIR_TASKS)
    pairs = left.repartition(tasks, "bi", "bj").join(right.repartition(tasks, "bi", "bj"), ["bi", "bj"])
    pairs = pairs.where((F.col("bi") != F.col("bj")) | (F.col("id") < F.col("id2")))
    if without is not None:
        pairs = pairs.where(F.coalesce(F.getbit(F.col("known")[F.col("word")], F.col("bit")), F.lit(0)) == 0)
    lo = F.least("id", "id2")
    angle = central_angle(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
    return pairs.select(lo.alias("id"), F.greatest("id", "id2").alias("id2"), angle.alias("angle"))


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("u") != F.col("v")).select(
        F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
    ).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = d.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _undirected(out)


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    out = d.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    out = out.unionByName(m.select("u", F.col("m").alias("v")))
    return _undirected(out)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) where component is the smallest id connected to ``id``.

    ``nodes`` has column ``id``; ``edges`` has ``u`` and ``v``. Runs until nothing changes; each round's
    edge list is checkpointed, so lineage stays short however many rounds run.
    """
    work_dir(nodes.sparkSession)
    e = _undirected(edges).checkpoint(eager=True)
    while True:
        nxt = _small_star(_large_star(e)).checkpoint(eager=True)
        if nxt.exceptAll(e).isEmpty() and e.exceptAll(nxt).isEmpty():
            e = nxt
            break
        e = nxt
    labels = _both_ways(e).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return nodes.select("id").distinct().join(labels.withColumnRenamed("u", "id"), "id", "left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component")
    )
