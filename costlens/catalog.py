"""Field catalog: where each report field lives in the worksheet cells.

A cost report is delivered as long cells addressed by (worksheet, line, column).
The catalog names the 31 cells the library reads. Coordinates are written in
catalog order: worksheet, column (five digits), line.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # 'alpha' (text cell) or 'nmrc' (numeric cell)
    worksheet: str
    col: str
    line: int


# The 31 catalog fields and their cell coordinates (worksheet, column, line),
# as the public cost-report form defines them. Order is the report column order.
FIELDS: tuple[Field, ...] = (
    Field("report_start_date", "alpha", "S200001", "00100", 2000),
    Field("hospital_name", "alpha", "S200001", "00100", 300),
    Field("street", "alpha", "S200001", "00100", 100),
    Field("city", "alpha", "S200001", "00100", 200),
    Field("state", "alpha", "S200001", "00200", 200),
    Field("zip_code", "alpha", "S200001", "00300", 200),
    Field("ccn", "alpha", "S200001", "00200", 300),
    Field("control_code", "alpha", "S200001", "00100", 2100),
    Field("network", "alpha", "S200001", "00100", 14100),
    Field("beds", "nmrc", "S300001", "00200", 100),
    Field("discharges", "nmrc", "E10A182", "00100", 100),
    Field("rural_code", "nmrc", "S200001", "00100", 2600),
    Field("charity_cost", "nmrc", "S100000", "00300", 2300),
    Field("uncompensated_cost", "nmrc", "S100000", "00100", 3000),
    Field("net_income", "nmrc", "G300000", "00100", 2900),
    Field("interest", "nmrc", "A700003", "01100", 300),
    Field("taxes", "nmrc", "A700003", "01300", 300),
    Field("depreciation", "nmrc", "A700003", "00900", 300),
    Field("rent", "nmrc", "A700003", "01000", 300),
    Field("current_liabilities", "nmrc", "G000000", "00100", 4500),
    Field("long_term_liabilities", "nmrc", "G000000", "00100", 5000),
    Field("operating_expense", "nmrc", "G300000", "00100", 400),
    Field("other_expense", "nmrc", "G300000", "00100", 2800),
    Field("current_assets", "nmrc", "G000000", "00100", 1100),
    Field("gov_reimbursements", "nmrc", "S100000", "00100", 1800),
    Field("notes_receivable", "nmrc", "G000000", "00100", 300),
    Field("accounts_receivable", "nmrc", "G000000", "00100", 400),
    Field("other_receivables", "nmrc", "G000000", "00100", 500),
    Field("allowances", "nmrc", "G000000", "00100", 600),
    Field("cash", "nmrc", "G000000", "00100", 100),
    Field("provider_type", "nmrc", "S200001", "00400", 300),
)

BY_NAME = {f.name: f for f in FIELDS}
TEXT_FIELDS = tuple(f.name for f in FIELDS if f.kind == "alpha")
NUMERIC_FIELDS = tuple(f.name for f in FIELDS if f.kind == "nmrc")


def field(name: str) -> Field:
    return BY_NAME[name]


def fields_of(kind: str, fields: tuple[Field, ...] = FIELDS) -> tuple[Field, ...]:
    return tuple(f for f in fields if f.kind == kind)


def worksheets(kind: str | None = None, fields: tuple[Field, ...] = FIELDS) -> list[str]:
    return sorted({f.worksheet for f in fields if kind is None or f.kind == kind})
