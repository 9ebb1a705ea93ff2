"""Category labels derived from report cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def facility_type(ccn: Column) -> Column:
    """'CAH' when characters 3-4 of the facility id are '13', else null."""
    return F.when(F.substring(ccn, 3, 2) == "13", F.lit("CAH"))


def whole_number(c: Column) -> Column:
    """Trimmed text read as a whole number; unreadable or fractional gives null."""
    d = F.trim(c.cast("string")).try_cast("double")
    return F.when(d == F.floor(d), d.try_cast("int"))


def control_type(code_text: Column) -> Column:
    """Ownership group of a control code: 1-2 Non-Profit, 3-6 Private, 7-13 Government."""
    code = whole_number(code_text)
    return (
        F.when(code.between(1, 2), F.lit("Non-Profit"))
        .when(code.between(3, 6), F.lit("Private"))
        .when(code.between(7, 13), F.lit("Government"))
    )


# Detailed control labels by code; codes 11 and 13 are plain government.
CONTROL_DETAIL = {
    1: "Non-Profit",
    2: "Non-Profit",
    3: "Private",
    4: "Private",
    5: "Private",
    6: "Private",
    7: "Government - Federal",
    8: "Government - City-County",
    9: "Government - County",
    10: "Government - State",
    11: "Government",
    12: "Government - City",
    13: "Government",
}

# Ordinal codes of the detailed control labels used by the boosted model.
CONTROL_ORDINAL = {
    "Non-Profit": 1,
    "Private": 2,
    "Government - Federal": 3,
    "Government - City-County": 4,
    "Government - County": 5,
    "Government - State": 6,
    "Government - City": 7,
    "Government": 8,
}


def _lookup(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def control_type_detail(code_text: Column) -> Column:
    return _lookup(CONTROL_DETAIL, whole_number(code_text))


def control_ordinal(detail: Column) -> Column:
    return _lookup(CONTROL_ORDINAL, detail)


def network_status(cell_present: Column) -> Column:
    """'Part of Network' when the network cell exists, whatever its value."""
    return F.when(cell_present.isNotNull(), F.lit("Part of Network"))


def rural_urban(code: Column) -> Column:
    return F.when(code == 1, F.lit("Urban")).when(code == 2, F.lit("Rural"))


def rural_ordinal(label: Column) -> Column:
    return F.when(label == "Rural", F.lit(1)).when(label == "Urban", F.lit(0))


def is_rural(label: Column) -> Column:
    """Rural in any letter case (null is not rural)."""
    return F.coalesce(F.lower(label) == "rural", F.lit(False))


def not_cah(ftype: Column) -> Column:
    """True unless the facility is already a CAH; a null type is not a CAH."""
    return ~ftype.eqNullSafe(F.lit("CAH"))
