"""Geocoding jobs against their reference SQL, plus reply-parsing edge cases."""

import json

import pytest
from pyspark.sql import functions as F

from sql_compare import assert_matches_sql, data_dir
from costlens.operators.geocode import answer_in_batches
from costlens.plans import geocode as G

PAIRS = [
    ("parse_status_response", G.PARSE_STATUS_RESPONSE_SQL),
    ("parse_feature_response", G.PARSE_FEATURE_RESPONSE_SQL),
    ("upsert_geocodes", G.UPSERT_GEOCODES_SQL),
    ("geocode_worklist", G.GEOCODE_WORKLIST_SQL),
    ("geocode_budget", G.GEOCODE_BUDGET_SQL),
    ("drain_geocode_queue", G.DRAIN_GEOCODE_QUEUE_SQL),
    ("geocode_summary", G.GEOCODE_SUMMARY_SQL),
    ("geocode_refresh", G.GEOCODE_REFRESH_SQL),
    ("manual_patch_run", G.MANUAL_PATCH_RUN_SQL),
    ("fill_coordinates", G.FILL_COORDINATES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS)
def test_geocode_job_matches_sql(spark, sf, name, sql):
    folder = data_dir(sf)
    assert_matches_sql(getattr(G, name)(spark, folder), sql, folder)


def test_saved_batches_are_never_called_again(spark, tmp_path):
    work = spark.createDataFrame([(f"{i:05}X", f"street {i}") for i in range(23)], "ccn string, full_address string")
    asked = []

    def answer(batch):
        asked.extend(r["ccn"] for r in batch.collect())
        # Made-up answers; every third lookup fails.
        number = F.left("ccn", F.lit(5)).cast("int")
        found = F.when(number % 3 != 0, number.cast("double"))
        return batch.select("ccn", found.alias("latitude"), found.alias("longitude"))

    path = str(tmp_path / "run")
    assert answer_in_batches(work, answer, path, size=5, most_batches=0).count() == 0
    assert answer_in_batches(work, answer, path, size=5, most_batches=2).count() == 10
    answer_in_batches(work, answer, path, size=5, most_batches=1)
    rows = answer_in_batches(work, answer, path, size=5).collect()
    assert sorted(r["ccn"] for r in rows) == sorted(asked) == sorted(f"{i:05}X" for i in range(23))
    assert {(r["batch"], r["run_no"]) for r in rows} == {(1, 1), (2, 1), (3, 2), (4, 3), (5, 3)}
    assert all(r["batch"] == int(r["ccn"][:5]) // 5 + 1 for r in rows)
    assert sum(r["latitude"] is None for r in rows) == 8
    assert answer_in_batches(work, answer, path, size=5).count() == len(asked) == 23
