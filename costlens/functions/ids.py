"""Column functions for identifiers, ZIP codes, addresses and coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlens.sources.cells import pad_left

# Accepted coordinate ranges (inclusive) for facilities in the filing area.
LAT_RANGE = (18.0, 72.0)
LON_RANGE = (-172.0, -50.0)

# Text that counts as an absent address part, compared in lower case.
ABSENT_TOKENS = ("nan", "none", "null")


def normalize_ccn(c: Column) -> Column:
    """Trim, drop one trailing '.0', then left-pad with '0' to six characters if shorter."""
    trimmed = F.trim(c)
    no_suffix = F.regexp_replace(trimmed, r"\.0$", "")
    return pad_left(no_suffix, 6)


def zip5(c: Column) -> Column:
    """First run of five digits; '' when there is none or it is '00000'."""
    found = F.regexp_extract(c, r"(\d{5})", 1)
    return F.when(c.isNull(), F.lit(None)).when(found == "00000", F.lit("")).otherwise(found)


def zip_padded(c: Column) -> Column:
    """Text before the first '-', trimmed, left-padded with '0' to five if shorter."""
    return pad_left(F.trim(F.substring_index(c, "-", 1)), 5)


def address_part(c: Column, max_len: int | None = None) -> Column:
    """A trimmed address part, null when empty or a placeholder like 'nan'."""
    t = F.trim(c)
    if max_len is not None:
        t = F.substring(t, 1, max_len)
    return F.when((t != "") & ~F.lower(t).isin(*ABSENT_TOKENS), t)


def full_address(street: Column, city: Column, state: Column, zip_code: Column) -> Column:
    """'street, city, state, zip' over the present parts; null when none is present."""
    parts = [address_part(street), address_part(city), address_part(state), address_part(zip_code, 10)]
    joined = F.concat_ws(", ", *parts)
    return F.when(joined != "", joined)


def match_key(city: Column, state: Column) -> Column:
    """Lower-case city '|' upper-case state; null when either is absent."""
    c, s = address_part(city), address_part(state)
    return F.when(c.isNotNull() & s.isNotNull(), F.concat(F.lower(c), F.lit("|"), F.upper(s)))


def parse_number(c: Column) -> Column:
    """Trimmed text read as a decimal number; unreadable or empty gives null."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), t.try_cast("double"))


def valid_latitude(c: Column) -> Column:
    return F.when(c.between(*LAT_RANGE), c)


def valid_longitude(c: Column) -> Column:
    return F.when(c.between(*LON_RANGE), c)


def usable_coordinates(lat: Column, lon: Column) -> Column:
    return lat.between(*LAT_RANGE) & lon.between(*LON_RANGE)
