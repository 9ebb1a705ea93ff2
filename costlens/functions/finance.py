"""Financial measures and the eight screening flags.

Null rules differ between generations of the screening rules, so sums take a
``nulls`` policy:

* ``'live'``  — any null part gives null;
* ``'zero'``  — nulls count as 0, never null;
* ``'skip'``  — nulls count as 0, but null when every part is null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds of the screening rules (dollars, or days of operating expense).
EBITDAR_MIN = 400000
LOW_DEBT_MAX = 5000000
LOW_DEBT_INCOME_MULTIPLE = 5
CASH_DAYS = 65
MARGIN = 0.03
ASSET_DAYS = 100
REIMBURSEMENT_MIN = 100000
RECEIVABLE_DAYS = 88

FLAGS = (
    "flag_ebitdar",
    "flag_low_debt",
    "flag_positive_cash",
    "flag_cash_65d",
    "flag_margin_3pct",
    "flag_assets_100d",
    "flag_reimbursement",
    "flag_receivables_88d",
)

EBITDA_PARTS = ("net_income", "interest", "taxes", "depreciation")
EBITDAR_PARTS = EBITDA_PARTS + ("rent",)


def total(parts: list[Column], nulls: str = "skip", signs: list[int] | None = None) -> Column:
    """Signed sum of ``parts`` under a null policy."""
    signs = signs or [1] * len(parts)
    if nulls == "live":
        terms = [p if s > 0 else -p for p, s in zip(parts, signs)]
        return reduce(lambda a, b: a + b, terms)
    terms = [F.coalesce(p, F.lit(0.0)) * s for p, s in zip(parts, signs)]
    summed = reduce(lambda a, b: a + b, terms)
    if nulls == "zero":
        return summed
    if nulls == "skip":
        any_present = reduce(lambda a, b: a | b, [p.isNotNull() for p in parts])
        return F.when(any_present, summed)
    raise ValueError(f"unknown null policy {nulls!r}")


def ebitda(prefix: str = "") -> Column:
    return total([F.col(prefix + c) for c in EBITDA_PARTS], "skip")


def ebitdar(prefix: str = "") -> Column:
    return total([F.col(prefix + c) for c in EBITDAR_PARTS], "skip")


def net_receivables() -> Column:
    cols = ["notes_receivable", "accounts_receivable", "other_receivables", "allowances"]
    return total([F.col(c) for c in cols], "skip", [1, 1, 1, -1])


def total_debt(nulls: str = "live") -> Column:
    return total([F.col("current_liabilities"), F.col("long_term_liabilities")], nulls)


def total_expenses(nulls: str = "live") -> Column:
    return total([F.col("operating_expense"), F.col("other_expense")], nulls)


def _flag(cond: Column) -> Column:
    # a comparison with null is false
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def screening_flags() -> dict[str, Column]:
    """The eight 0/1 screens over derived report columns (strict comparisons)."""
    opex = F.col("operating_expense")
    return {
        "flag_ebitdar": _flag(F.col("ebitdar") > EBITDAR_MIN),
        "flag_low_debt": _flag(
            (F.col("total_debt") < LOW_DEBT_MAX)
            | (F.col("total_debt") < LOW_DEBT_INCOME_MULTIPLE * F.col("net_income_avg"))
        ),
        "flag_positive_cash": _flag(F.col("cash") > 0),
        "flag_cash_65d": _flag(F.col("cash") > opex / 365 * CASH_DAYS),
        "flag_margin_3pct": _flag(F.col("net_income") > MARGIN * F.col("total_expenses")),
        "flag_assets_100d": _flag(F.col("current_assets") > opex / 365 * ASSET_DAYS),
        "flag_reimbursement": _flag(F.col("gov_reimbursements") > REIMBURSEMENT_MIN),
        "flag_receivables_88d": _flag(F.col("net_receivables") > opex / 365 * RECEIVABLE_DAYS),
    }


def flags_passed() -> Column:
    return reduce(lambda a, b: a + b, [F.col(f) for f in FLAGS]).cast("int")
