from datetime import datetime

import pytest

from sql_compare import assert_matches_sql, data_dir
from costlens.operators.reshape import pivot_cells
from costlens.plans import reports as R
from costlens.sources.cells import SCHEMAS, current_cells


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_pivot_matches_sql(spark, sf):
    folder = data_dir(sf)
    assert_matches_sql(R.pivot_reports(spark, folder), R.PIVOT_REPORTS_SQL, folder)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_full_report_table_matches_sql(spark, sf):
    folder = data_dir(sf)
    assert_matches_sql(R.reports(spark, folder), R.FULL_REFRESH_SQL, folder)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_financial_screen_latest_matches_sql(spark, sf):
    folder = data_dir(sf)
    assert_matches_sql(R.financial_screen_latest(spark, folder), R.FINANCIAL_SCREEN_LATEST_SQL, folder)
    assert_matches_sql(R.latest_per_facility(spark, folder), R.LATEST_PER_FACILITY_SQL, folder)


def test_full_refresh_writes_by_year(spark):
    folder = data_dir("sf0.001")
    out = R.full_refresh(spark, folder)
    assert out.count() == R.reports(spark, folder).count()
    assert out.select("year").distinct().count() >= 1


def test_the_loop_over_cells_is_short_enough_for_the_jvm_to_compile(spark, tmp_path):
    # Made-up cells, one of each kind.
    landed = datetime(2024, 1, 2)
    for kind, value in (("alpha", "NAME"), ("nmrc", 1.0)):
        row = (1, "S200001", 300, "00100", value, "HOSP10_2023.CSV", landed)
        spark.createDataFrame([row], SCHEMAS[kind]).write.parquet(f"{tmp_path}/{kind}")
    cells = [spark.read.schema(SCHEMAS[k]).parquet(f"{tmp_path}/{k}") for k in ("alpha", "nmrc")]
    pivoted = pivot_cells(*map(current_cells, cells))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        made = pivoted.select("*")._jdf.queryExecution().debug().codegenToSeq()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [made.apply(i)._3().maxMethodCodeSize() for i in range(made.size())]
    assert sizes and max(sizes) <= 8000  # longer methods are never compiled
