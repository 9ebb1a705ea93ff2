"""Each job compared with its reference SQL on the small and the odd tables."""

import importlib

import pytest

from sql_compare import assert_matches_sql, data_dir

PAIRS = [
    ("trends", "entity_year_matrix", "ENTITY_YEAR_MATRIX_SQL"),
    ("trends", "newly_positive", "NEWLY_POSITIVE_SQL"),
    ("trends", "just_built", "JUST_BUILT_SQL"),
    ("trends", "ready_to_build", "READY_TO_BUILD_SQL"),
    ("trends", "forward_label", "FORWARD_LABEL_SQL"),
    ("trends", "yoy_growth", "YOY_GROWTH_SQL"),
    ("profile", "earnings_summary", "EARNINGS_SUMMARY_SQL"),
    ("profile", "earnings_by_year", "EARNINGS_BY_YEAR_SQL"),
    ("profile", "metric_profile", "METRIC_PROFILE_SQL"),
    ("profile", "category_distribution", "CATEGORY_DISTRIBUTION_SQL"),
    ("fields", "normalize_ccn", "NORMALIZE_CCN_SQL"),
    ("fields", "clean_zip", "CLEAN_ZIP_SQL"),
    ("fields", "full_address", "FULL_ADDRESS_SQL"),
    ("fields", "validate_coords", "VALIDATE_COORDS_SQL"),
    ("fields", "control_type_detailed", "CONTROL_TYPE_DETAILED_SQL"),
    ("fields", "ordinal_encode", "ORDINAL_ENCODE_SQL"),
    ("fields", "backfill_ebitdar", "BACKFILL_EBITDAR_SQL"),
    ("fields", "debt_expense_totals", "DEBT_EXPENSE_TOTALS_SQL"),
    ("fields", "propagate_descriptors", "PROPAGATE_DESCRIPTORS_SQL"),
    ("cells", "read_cells", "READ_CELLS_SQL"),
    ("cells", "read_cell_years", "READ_CELL_YEARS_SQL"),
    ("cells", "cell_rows_by_year", "CELL_ROWS_BY_YEAR_SQL"),
    ("cells", "cell_profile", "CELL_PROFILE_SQL"),
    ("cells", "top_worksheets", "TOP_WORKSHEETS_SQL"),
    ("history", "union_years", "UNION_YEARS_SQL"),
    ("history", "dedupe_reports", "DEDUPE_REPORTS_SQL"),
    ("history", "replace_year", "REPLACE_YEAR_SQL"),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,func,sql", PAIRS)
def test_job_matches_sql(spark, sf, module, func, sql):
    mod = importlib.import_module(f"costlens.plans.{module}")
    folder = data_dir(sf)
    assert_matches_sql(getattr(mod, func)(spark, folder), getattr(mod, sql), folder, rel_tol=1e-7)


def test_named_distances_never_shuffle_pairs(spark):
    from costlens.plans import spatial

    folder = data_dir("odd")
    found = spatial.distance_matrix_recent(spark, folder)
    assert_matches_sql(found, spatial.DISTANCE_MATRIX_RECENT_SQL, folder, rel_tol=1e-7)
    plan = found._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]
    assert plan.count("Join ") == 1  # the one that makes the pairs
