"""Audits of deliveries, reports, facilities and lookups against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from costlens.operators.grouping import latest_before
from costlens.plans import audits, spatial
from sql_compare import assert_matches_sql, data_dir

PAIRS = [
    (audits.amended_fields, audits.AMENDED_FIELDS_SQL),
    (audits.delivery_impact, audits.DELIVERY_IMPACT_SQL),
    (audits.report_defects, audits.REPORT_DEFECTS_SQL),
    (audits.flag_transitions, audits.FLAG_TRANSITIONS_SQL),
    (audits.lookup_spend_audit, audits.LOOKUP_SPEND_AUDIT_SQL),
    (spatial.closure_impact, spatial.CLOSURE_IMPACT_SQL),
    (spatial.eligibility_evidence, spatial.ELIGIBILITY_EVIDENCE_SQL),
    (spatial.state_eligibility_summary, spatial.STATE_ELIGIBILITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_audit_matches_sql(spark, job, sql):
    assert_matches_sql(job(spark, data_dir("odd")), sql, data_dir("odd"))


def test_filing_gaps_match_sql(spark):
    folder = data_dir("odd")
    joined = audits.filing_gaps(spark, folder).withColumn("missing_years", F.concat_ws(",", "missing_years"))
    sql = f"SELECT * REPLACE (array_to_string(missing_years, ',') AS missing_years) FROM ({audits.FILING_GAPS_SQL})"
    assert_matches_sql(joined, sql, folder)


@pytest.mark.parametrize("partitions", [1, 7])
def test_looking_back_across_ranges(spark, partitions):
    # One key holds most rows, so its values are carried over several ranges.
    rows = [("hot" if i % 9 else "cold", i, i if i % 50 == 1 else None) for i in range(600)]
    df = spark.createDataFrame(rows, "key string, at int, value int")
    found = latest_before(df, "key", ["at"], {"last": "value"}, partitions)
    for key, at, _, last in found.collect():
        assert last == max((v for k, t, v in rows if k == key and t < at and v is not None), default=None)
