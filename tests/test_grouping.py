"""Skew-safe per-key operators against plain window and aggregate versions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from costlens.operators.grouping import next_in_order, propagate_columns, top_per_key


def test_next_in_order_with_a_hot_key(spark):
    # Made-up rows: two thirds of them share one key.
    rows = [("hot" if i % 3 else f"k{i % 50}", i // 7, i, float(i)) for i in range(6000)]
    df = spark.createDataFrame(rows, "ccn string, year int, report_id int, v double")
    got = next_in_order(df, "ccn", ["year", "report_id"], "v", "nv", partitions=8).select("ccn", "report_id", "nv")
    w = Window.partitionBy("ccn").orderBy("year", "report_id")
    exp = df.withColumn("nv", F.lead("v").over(w)).select("ccn", "report_id", "nv")
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_top_per_key_ignores_input_order_and_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 2020, 5, "x"), ("a", 2021, 1, "y"), ("a", 2021, 3, "z"), (None, 2030, 9, "n")],
        "ccn string, year int, report_id int, tag string",
    )
    got = {r["ccn"]: r["tag"] for r in top_per_key(df, "ccn", ["year", "report_id"]).collect()}
    assert got == {"a": "z"}
    got_small = {r["ccn"]: r["tag"] for r in top_per_key(df, "ccn", ["report_id"], smallest=True).collect()}
    assert got_small == {"a": "y"}


def test_propagate_only_wholly_null_columns(spark):
    ref = spark.createDataFrame(
        [("a", 2020, 1, "Rural", 10.0), ("a", 2021, 2, None, 12.0), ("b", 2020, 3, "Urban", None)],
        "ccn string, year int, report_id int, rural_urban string, beds double",
    )
    target = spark.createDataFrame(
        [("a", 2022, 9, None, 5.0), ("b", 2022, 8, None, None), (None, 2022, 7, None, None)],
        "ccn string, year int, report_id int, rural_urban string, beds double",
    )
    out = {r["report_id"]: (r["rural_urban"], r["beds"]) for r in
           propagate_columns(target, ref, ["rural_urban", "beds"]).collect()}
    # rural_urban is wholly null in the target, beds is not.
    assert out == {9: ("Rural", 5.0), 8: ("Urban", None), 7: (None, None)}
