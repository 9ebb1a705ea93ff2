"""Peer comparisons, the cell scan and facility ids against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from costlens.operators.stats import totals_below
from costlens.plans import identity, peers
from sql_compare import assert_matches_sql, data_dir

PAIRS = [
    (identity.recover_facility_ids, identity.RECOVER_FACILITY_IDS_SQL),
    (identity.facility_lineage, identity.FACILITY_LINEAGE_SQL),
    (peers.peer_benchmarks, peers.PEER_BENCHMARKS_SQL),
    (peers.cell_feature_scan, peers.CELL_FEATURE_SCAN_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_matches_sql(spark, job, sql, sf):
    assert_matches_sql(job(spark, data_dir(sf)), sql, data_dir(sf))


@pytest.mark.parametrize("partitions", [1, 9])
def test_totals_of_groups_that_span_ranges(spark, partitions):
    # One group holds most rows, so its totals are carried over several ranges.
    rows = [("hot" if i % 9 else f"cold{i % 4}", i, i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, at int, n int")
    found = totals_below(df, ["key"], "at", ["n"], partitions)
    assert found.count() == len(rows)
    for row in found.collect():
        assert row["below_n"] == sum(n for k, t, n in rows if k == row["key"] and t < row["at"])


def test_place_key_ignores_case_and_spaces(spark):
    # Addresses made up for the test.
    rows = [("1  Main St ", "Ames", "ia"), ("1 main\tst", " AMES", "IA"), ("1 Main St", " ", "IA"), (None, "Ames", "IA")]
    keys = [r[0] for r in spark.createDataFrame(rows, "a string, b string, c string").select(
        identity.place_key("a", "b", "c").alias("key"), F.lit(1)).collect()]
    assert keys == ["1 main st\names\nia"] * 2 + [None, None]
