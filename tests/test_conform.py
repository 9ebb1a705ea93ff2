"""Conforming exported tables, twin merges, score collapse and running totals."""

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.operators.conform import conform_columns, keep_fullest, merge_suffixed_twins
from costlens.operators.stats import running_totals


def test_conform_names_types_missing_and_display_columns(spark):
    # Made-up export: display headers, text numbers, an extra display column, a missing column,
    # and a year out of range.
    raw = spark.createDataFrame(
        [(" 100001 ", "2020.0", " 1,5 ", "12.5", "x"), ("7", "99999999999", "n/a", "", "y")],
        "` Report Id ` string, `Year` string, `Net Income` string, `Beds` string, `Full Address` string",
    )
    schema = T.StructType([
        T.StructField("report_id", T.LongType()), T.StructField("year", T.IntegerType()),
        T.StructField("net_income", T.DoubleType()), T.StructField("beds", T.DoubleType()),
        T.StructField("ccn", T.StringType()),
    ])
    out = conform_columns(raw, schema)
    assert out.columns == ["report_id", "year", "net_income", "beds", "ccn"]
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [(7, None, None, None, None), (100001, 2020, None, 12.5, None)]


def test_twins_left_first_and_fullest_score(spark):
    df = spark.createDataFrame(
        [(1, 10.0, 99.0, None, 0.3), (2, None, 20.0, 0.5, 0.4), (3, None, None, None, 0.1)],
        "id int, v_x double, v_y double, odds_a double, odds_b double",
    )
    merged = keep_fullest(merge_suffixed_twins(df), ["odds_a", "odds_b"], "odds")
    assert sorted(tuple(r) for r in merged.select("id", "v", "odds").collect()) == [(1, 10.0, 0.3), (2, 20.0, 0.4), (3, None, 0.1)]
    exact = df.withColumn("odds", F.lit(1.0))
    assert keep_fullest(exact, ["odds_a", "odds_b", "odds"], "odds").select("odds").distinct().collect()[0][0] == 1.0


def test_running_totals_match_a_window(spark):
    df = spark.createDataFrame([(float(i % 37), i % 5) for i in range(500)], "s double, n int").groupBy("s").agg(
        F.sum("n").alias("n")
    )
    got = running_totals(df, "s", ["n"], descending=True, buckets=6).select("s", "cum_n")
    w = Window.orderBy(F.col("s").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exp = df.select("s", F.sum("n").over(w).alias("cum_n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))
