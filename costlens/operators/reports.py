"""The report table: pivoted cells plus labels, measures and screening flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions import finance, ids, labels
from costlens.operators.grouping import attach_group_mean
from costlens.operators.reshape import NETWORK_MARK

REPORT_COLUMNS = (
    "report_id", "year", "ccn", "hospital_name", "street", "city", "state", "zip_code",
    "report_start_date", "facility_type", "control_type", "network", "rural_urban",
    "beds", "discharges", "charity_cost", "uncompensated_cost", "net_income",
    "current_liabilities", "long_term_liabilities", "cash", "operating_expense",
    "other_expense", "gov_reimbursements", "current_assets", "ebitdar", "net_receivables",
    "net_income_avg", "total_debt", "total_expenses",
) + finance.FLAGS

NUMERIC_REPORT_COLUMNS = tuple(
    c for c in REPORT_COLUMNS[13:] if c not in ("report_id", "year")
)


def derive_reports(
    pivoted: DataFrame,
    income_avg_keys: tuple[str, ...] = ("hospital_name",),
    keep_parts: bool = False,
) -> DataFrame:
    """Report rows from a pivot that kept the network mark.

    ``income_avg_keys`` names the rows that share a net-income average: the
    hospital name over the whole table by default; add ``year`` to average
    within each year as the monthly run does.
    """
    cat = pivoted.select(
        "*",
        ids.normalize_ccn(F.col("ccn")).alias("_ccn"),
        labels.control_type(F.col("control_code")).alias("control_type"),
        labels.network_status(F.col(NETWORK_MARK)).alias("_network"),
        labels.rural_urban(F.col("rural_code")).alias("rural_urban"),
        finance.ebitdar().alias("ebitdar"),
        finance.net_receivables().alias("net_receivables"),
        finance.total_debt("live").alias("total_debt"),
        finance.total_expenses("live").alias("total_expenses"),
    )
    cat = (
        cat.drop("ccn", "network")
        .withColumnRenamed("_ccn", "ccn")
        .withColumnRenamed("_network", "network")
        .withColumn("facility_type", labels.facility_type(F.col("ccn")))
    )
    cat = attach_group_mean(cat, list(income_avg_keys), "net_income", "net_income_avg")
    cat = cat.withColumns(finance.screening_flags())
    out = [F.col(c) for c in REPORT_COLUMNS]
    if keep_parts:
        extra = [c for c in pivoted.columns if c not in REPORT_COLUMNS and c != NETWORK_MARK]
        out += [F.col(c) for c in extra if c not in ("ccn", "network")]
    return cat.select(*out)
