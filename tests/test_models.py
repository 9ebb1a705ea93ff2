"""Model preparation and quality against reference SQL; model laws on a planted signal."""

import pytest
from pyspark.sql import functions as F

from sql_compare import assert_matches_sql, data_dir
from costlens.operators import metrics as M
from costlens.operators.stats import exact_median
from costlens.plans import models as Mo
from costlens.plans.reports import reports

PAIRS = [
    ("label_balance", Mo.LABEL_BALANCE_SQL),
    ("training_rows", Mo.TRAINING_ROWS_SQL),
    ("select_features", Mo.SELECT_FEATURES_SQL),
    ("impute_features", Mo.IMPUTE_FEATURES_SQL),
    ("one_hot_encode", Mo.ONE_HOT_ENCODE_SQL),
    ("classifier_metrics", Mo.CLASSIFIER_METRICS_SQL),
    ("roc_curve", Mo.ROC_CURVE_SQL),
    ("fallback_scores", Mo.FALLBACK_SCORES_SQL),
]


@pytest.mark.parametrize("name,sql", PAIRS)
def test_model_prep_matches_sql(spark, name, sql):
    folder = data_dir("odd")
    assert_matches_sql(getattr(Mo, name)(spark, folder), sql, folder)


def test_metrics_worked_example(spark):
    rows = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "score double, label int")
    m = M.classifier_metrics(rows).first()
    assert m["roc_auc"] == pytest.approx(0.75)
    assert m["average_precision"] == pytest.approx(0.833333, abs=1e-5)
    one_class = spark.createDataFrame([(0.1, 1), (0.4, 1)], "score double, label int")
    m1 = M.classifier_metrics(one_class).first()
    assert m1["roc_auc"] is None and m1["average_precision"] is None


def test_exact_median_matches_brute_force(spark):
    import random
    import statistics

    random.seed(7)
    data = [("g", float(random.randint(0, 300))) for _ in range(5001)] + [("h", 1.0), ("h", 2.0), ("h", 3.0), ("h", 4.0)]
    df = spark.createDataFrame(data, "k string, v double")
    got = {r["k"]: r["median"] for r in exact_median(df, ["k"], "v", accuracy=50).collect()}
    assert got["g"] == statistics.median(v for k, v in data if k == "g")
    assert got["h"] == 2.5


def test_forest_learns_planted_signal(spark):
    from pyspark.ml.classification import RandomForestClassifier

    # Made-up rows: the label follows one feature.
    rows = spark.createDataFrame(
        [(float(i % 100), float((i * 7) % 13), "a" if i % 2 else "b", 1.0 if i % 100 > 60 else 0.0)
         for i in range(600)],
        "x double, noise double, cat string, label double",
    )
    stages = Mo.feature_pipeline(["cat"], ["x", "noise"]) + [
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=20, seed=42)
    ]
    model = Mo._fit(rows, stages)
    scored = model.transform(rows).select(Mo.class_one().alias("score"), F.col("label").cast("int").alias("label"))
    assert M.classifier_metrics(scored).first()["roc_auc"] > 0.9


def test_models_build_reports_from_cells_once(spark):
    """Whatever a fit reads again comes from written tables, not from the cells."""
    lab, snap, train, _, _ = Mo._prepared(spark, data_dir("sf0.001"))
    for rows in (lab, snap, train):
        assert rows.inputFiles() and not any("cost_" in name for name in rows.inputFiles())
