"""Great-circle distance and unit-sphere coordinates as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in miles used by each generation of the distance rules.
EARTH_RADIUS_LIVE = 3958.8
EARTH_RADIUS_ARCHIVED = 3958.795
EARTH_RADIUS_CANDIDATES = 3958.7613


def central_angle(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine central angle in radians; null when any coordinate is null."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    angle = 2 * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
    # least() skips nulls, so guard explicitly
    present = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    return F.when(present, angle)


def haversine_miles(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_LIVE
) -> Column:
    return central_angle(lat1, lon1, lat2, lon2) * F.lit(radius)


def round_tenth(miles: Column) -> Column:
    """Round half-to-even to 0.1 mile, as the stored distances are."""
    return F.rint(miles * 10) / 10


def unit_xyz(lat: Column, lon: Column) -> list[Column]:
    """Unit-sphere coordinates (x, y, z) of a latitude/longitude in degrees."""
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def chord_for_angle(angle: float) -> float:
    """Straight-line distance on the unit sphere between points ``angle`` radians apart."""
    return 2.0 * math.sin(min(angle, math.pi) / 2.0)
