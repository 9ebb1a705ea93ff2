"""State that outlives an application, a rewritten file and a long chain."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from costlens.functions.labels import control_type
from costlens.operators.spatial import connected_components
from costlens.sources import store
from costlens.sources.cells import delivered_files
from sql_compare import data_dir

RUN = """
import sys
from costlens.session import local_session
from costlens.streaming.jobs import monthly_usage_stream
spark = local_session(2, **{"spark.checkpoint.dir": sys.argv[1]})
print("rows", monthly_usage_stream(spark, sys.argv[2]).count())
"""


def _batches(folder) -> int:
    return sum(name.startswith("batch=") for _, names, _ in os.walk(folder) for name in names)


def test_a_second_application_continues_the_stream(tmp_path):
    seen = []
    for _ in range(2):
        command = [sys.executable, "-c", RUN, str(tmp_path), data_dir("sf0.001")]
        done = subprocess.run(command, capture_output=True, text=True, check=True)
        seen.append((done.stdout.split("rows")[-1], _batches(tmp_path)))
    assert seen[0] == seen[1]
    assert seen[0][1] > 0


def test_a_rewritten_file_is_listed_again(spark, tmp_path):
    path = str(tmp_path / "cells.parquet")
    row = "'a/hosp10_2020_nmrc.csv' AS file_name, TIMESTAMP_NTZ'2021-01-01' AS landed_at"
    for rows in (2, 5):
        spark.sql(f"SELECT id AS report_id, {row} FROM range({rows})").coalesce(1).write.mode("overwrite").parquet(path)
        assert [r["rows"] for r in delivered_files(spark.read.parquet(path))] == [rows]


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    found = connected_components(spark.range(301), edges)
    assert [tuple(r) for r in found.groupBy("component").count().collect()] == [(0, 301)]


def test_years_are_cleared_and_null_ones_stay(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([(1, 2020), (2, 2021), (3, None)], "id int, year int")
    store.replace_years(first, path, {2020: "first", 2021: "first", None: "first"})
    store.replace_years(first.where("id > 9"), path, {2021: "second"})
    left = store.read_years(spark, path)
    assert left.columns == ["id", "year"]
    assert sorted(r["id"] for r in left.collect()) == [1, 3]
    assert store.year_sources(spark, path) == {2020: "first", 2021: "second", None: "first"}


def test_a_huge_control_code_has_no_label(spark):
    codes = spark.createDataFrame([("99999999999",), (" 2",)], "code string")
    assert [r[0] for r in codes.select(control_type(F.col("code"))).collect()] == [None, "Non-Profit"]
