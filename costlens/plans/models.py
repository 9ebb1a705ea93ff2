"""Capital-project models: labels, features, splits, fitted models and their quality.

The live model is a random forest trained on history with the forward
debt-jump label and scored on the month's snapshot; the archived model is
class-weighted boosted trees with a facility-grouped holdout; the oldest one
fits a rule-based signal in-sample. All feature preparation is fitted on
training rows with aggregates (:mod:`costlens.operators.features`), and the
models are ``pyspark.ml`` pipelines.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions import finance
from costlens.operators import features as X
from costlens.operators import metrics as M
from costlens.operators import trends as T
from costlens.operators.grouping import top_per_key
from costlens.plans.history import current_snapshot
from costlens.plans.reports import reports
from costlens.session import output_dir
from costlens.sources import store

# Live random forest: 300 trees, grown until pure (Spark's depth cap is 30),
# minimum split of 4 rows (at least 2 per child), seed 42.
FOREST = dict(numTrees=300, maxDepth=30, minInstancesPerNode=2, featureSubsetStrategy="sqrt", seed=42)
# Training settings that change speed, not the model: let one pass over the data
# split more nodes at once, and for deep trees cache each row's node id between
# levels. For the shallow boosted trees that cache costs more than it saves.
TREE_TRAINING = dict(maxMemoryInMB=1024, checkpointInterval=10)
DEEP_TRAINING = TREE_TRAINING | dict(cacheNodeIds=True)
# Archived boosted trees: 300 rounds, rate 0.05, depth 6, 0.8 row and column sampling.
BOOSTED = dict(maxIter=300, stepSize=0.05, maxDepth=6, subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=42)
# For a backtest, which fits the archived model once a year: fewer and larger steps.
BACKTEST = BOOSTED | dict(maxIter=20, stepSize=0.3)
# Oldest in-sample model: 200 rounds of depth 5.
HEURISTIC = dict(maxIter=200, maxDepth=5, seed=42)


# ---------------------------------------------------------------------------
# Rows


def labeled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows with a next report, labeled by the next report's debt rise."""
    return T.forward_label(reports(spark, folder))


def snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    return current_snapshot(spark, folder)


def _written(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` read back from a new table, so that the steps of a fit don't each build them from cells."""
    spark = rows.sparkSession
    return spark.read.parquet(store.write_table(rows, output_dir(spark), table))


def _years_of(df: DataFrame) -> DataFrame:
    return df.select("year").where(F.col("year").isNotNull()).distinct()


def live_training(labeled: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Labeled rows whose year is not a snapshot year (the year set is tiny: broadcast)."""
    return labeled.join(F.broadcast(_years_of(snapshot)), "year", "left_anti")


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each labeled row with its membership in the live and the archived training sets."""
    lab = labeled_rows(spark, folder)
    snap = snapshot_rows(spark, folder)
    years = _years_of(snap).withColumn("_snap_year", F.lit(1))
    ccns = snap.select("ccn").where(F.col("ccn").isNotNull()).distinct().withColumn("_snap_ccn", F.lit(1))
    j = lab.join(F.broadcast(years), "year", "left").join(ccns, "ccn", "left")
    return j.select(
        "report_id", "year", "ccn", "built_10m",
        F.when(F.col("_snap_year").isNull(), 1).otherwise(0).alias("in_live"),
        F.when(F.col("_snap_ccn").isNull(), 1).otherwise(0).alias("in_archived"),
    )


def _report_features(df: DataFrame) -> DataFrame:
    """Report columns that may feed a model (drops the label helpers)."""
    return df.drop("ltl_next", "built_10m", "built_20m")


# ---------------------------------------------------------------------------
# Feature preparation


def _prepared(spark: SparkSession, folder: str, snap: DataFrame | None = None, rep: DataFrame | None = None):
    lab = _written(labeled_rows(spark, folder) if rep is None else T.forward_label(rep), "labeled_reports")
    if snap is None:
        snap = _written(snapshot_rows(spark, folder), "model_snapshot")
    train = live_training(lab, snap)
    cats, nums = X.select_features(_report_features(train))
    return lab, snap, train, cats, nums


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """The model's input columns with their kind."""
    _, _, _, cats, nums = _prepared(spark, folder)
    rows = [(c, "category") for c in cats] + [(c, "numeric") for c in nums]
    return spark.createDataFrame(rows, "feature string, kind string")


def impute_features(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value fills fitted on the live training rows."""
    _, _, train, cats, nums = _prepared(spark, folder)
    return X.fit_fills(train, cats, nums)


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot vocabulary of each category with training and snapshot counts."""
    _, snap, train, cats, nums = _prepared(spark, folder)
    fills = X.fills_as_dict(X.fit_fills(train, cats, []))
    return X.vocabulary(X.apply_fills(train, fills), X.apply_fills(snap, fills), cats)


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold with fallback, positives and the positive class weight (one row)."""
    r = X.choose_threshold(labeled_rows(spark, folder))
    return spark.createDataFrame(
        [(r["threshold_used"], r["rows"], r["positives"], r["p"], r["pos_weight"], r["reason"])],
        "threshold_used double, rows bigint, positives bigint, p double, pos_weight double, reason string",
    )


def group_split(spark: SparkSession, folder: str) -> DataFrame:
    """Facility-grouped 80/20 split of the labeled rows."""
    lab = labeled_rows(spark, folder)
    choice = X.choose_threshold(lab)
    label = choice["label"] or "built_10m"
    sides, _ = X.group_split(lab, label)
    return sides


# ---------------------------------------------------------------------------
# Scores without a model and their quality


def _stand_in_scored(spark: SparkSession, folder: str) -> DataFrame:
    lab = labeled_rows(spark, folder)
    return lab.select(
        (finance.flags_passed() / F.lit(len(finance.FLAGS))).alias("score"),
        F.col("built_10m").alias("label"),
    )


def classifier_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the flags-passed share as a score of the 10M debt jump."""
    return M.classifier_metrics(_stand_in_scored(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC table of the flags-passed share against the 10M debt jump."""
    return M.roc_curve(_stand_in_scored(spark, folder))


def binary_columns(df: DataFrame, candidates) -> list[str]:
    """Candidates whose every non-null value is 0 or 1 (one aggregate pass)."""
    cands = [c for c in candidates if c in df.columns]
    if not cands:
        return []
    row = df.agg(*[F.bool_and(F.col(c).isin(0, 1) | F.col(c).isNull()).alias(c) for c in cands]).first()
    return [c for c in cands if row[c] is not False]


def fallback_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot score without a model: the mean of its 0/1 flags, else 0.5."""
    snap = snapshot_rows(spark, folder)
    flags = binary_columns(snap, finance.FLAGS)
    if not flags:
        return snap.select("ccn", F.lit(0.5).alias("score"))
    total = sum((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in flags), F.lit(0.0))
    present = sum((F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in flags), F.lit(0))
    return snap.select("ccn", F.when(present > 0, total / present).alias("score"))


# ---------------------------------------------------------------------------
# Fitted models


def feature_pipeline(categories: list[str], numerics: list[str]) -> list:
    """Index and one-hot the categories (unseen values encode as all zeros), then assemble."""
    stages = []
    vec_cols = []
    if categories:
        idx = [f"{c}__idx" for c in categories]
        vec = [f"{c}__vec" for c in categories]
        # Unseen values get the last index, and the encoder has no slot for that one.
        stages.append(StringIndexer(inputCols=categories, outputCols=idx, handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True))
        vec_cols = vec
    stages.append(VectorAssembler(inputCols=vec_cols + list(numerics), outputCol="features",
                                  handleInvalid="keep"))
    return stages


def class_one(probability: str = "probability") -> F.Column:
    return vector_to_array(F.col(probability))[1]


def _fit(train: DataFrame, stages: list):
    """Fit ``stages`` on ``train`` kept in memory (spilling to disk) for the duration of the fit."""
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = Pipeline(stages=stages).fit(cached)
    finally:
        cached.unpersist()
    return model


def capital_project_model(
    spark: SparkSession, folder: str, snap: DataFrame | None = None, rep: DataFrame | None = None
):
    """Fit the live forest; returns (model, fills, categories, numerics, snapshot).

    ``snap`` is the month's snapshot and ``rep`` the report table, if they are there already.
    """
    _, snap, train, cats, nums = _prepared(spark, folder, snap, rep)
    fills = X.fills_as_dict(X.fit_fills(train, cats, nums))
    train = X.apply_fills(train, fills).withColumn("label", F.col("built_10m").cast("double"))
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", **FOREST, **DEEP_TRAINING)
    model = _fit(train.select("label", *cats, *nums), feature_pipeline(cats, nums) + [forest])
    return model, fills, cats, nums, snap


def capital_project_scores(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Each snapshot facility's class-1 probability of a debt jump; the scored snapshot is written."""
    root = out_root or output_dir(spark)
    model, fills, cats, nums, snap = capital_project_model(spark, folder)
    scored = model.transform(X.apply_fills(snap, fills)).withColumn("predicted_probability", class_one())
    keep = [c for c in snap.columns] + ["predicted_probability"]
    path = store.write_table(scored.select(*keep), root, "snapshot_scored")
    return spark.read.parquet(path).select("ccn", "predicted_probability")


def _archived_training(rep: DataFrame):
    """Labeled rows, chosen threshold, split, fitted boosted model and prepared pieces."""
    lab = _written(T.forward_label(rep), "labeled_reports")
    choice = X.choose_threshold(lab)
    if choice["label"] is None:
        return lab, choice, None, None, None
    lab = lab.withColumn("label", F.col(choice["label"]).cast("double"))
    sides, _ = X.group_split(lab, choice["label"])
    split = lab.join(sides.select("ccn", "side"), "ccn")
    train = split.where(F.col("side") == "train")
    cats, nums = X.select_features(_report_features(train).drop("label", "side"))
    fills = X.fills_as_dict(X.fit_fills(train, cats, nums))
    archived = {c: 0.0 for c in X.ZERO_FILLED if c in nums}
    weight = X.class_weight(train, "label") or 1.0
    train = X.apply_fills(train, fills, archived).withColumn(
        "weight", F.when(F.col("label") == 1, F.lit(weight)).otherwise(F.lit(1.0))
    )
    gbt = GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight", **BOOSTED, **TREE_TRAINING)
    model = _fit(train.select("label", "weight", *cats, *nums), feature_pipeline(cats, nums) + [gbt])
    prep = (fills, archived, cats, nums)
    return split, choice, model, prep, sides


def debt_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Archived model run: threshold fallback, grouped split, boosted trees, holdout metrics."""
    split, choice, model, prep, _ = _archived_training(reports(spark, folder))
    schema = ("threshold_used double, train_rows bigint, test_rows bigint, train_positives bigint, "
              "test_positives bigint, roc_auc double, average_precision double, reason string")
    if model is None:
        return spark.createDataFrame([(None, None, None, None, None, None, None, choice["reason"])], schema)
    fills, archived, cats, nums = prep
    counts = split.groupBy("side").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).collect()
    by = {r["side"]: r for r in counts}
    test = X.apply_fills(split.where(F.col("side") == "test"), fills, archived)
    scored = model.transform(test).select(class_one().alias("score"), F.col("label").cast("int").alias("label"))
    m = M.classifier_metrics(scored).first()

    def n(side, key):
        return int(by[side][key]) if side in by and by[side][key] is not None else 0

    return spark.createDataFrame([(
        choice["threshold_used"], n("train", "n"), n("test", "n"), n("train", "p"), n("test", "p"),
        m["roc_auc"], m["average_precision"], None,
    )], schema)


BACKTEST_SCHEMA = (
    "test_year int, train_rows bigint, train_positives bigint, test_rows bigint, test_positives bigint, "
    "features int, roc_auc double, average_precision double"
)


def _backtest_year(rows: DataFrame, year: int, settings: dict) -> tuple | None:
    """Fit on what was known by ``year`` and test on its reports; null without rows on either side."""
    train = rows.where((F.col("year") < year) & (F.col("year_next") <= year)).cache()
    test = rows.where(F.col("year") == year).cache()
    try:
        sides = [side.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first() for side in (train, test)]
        (train_rows, train_positives), (test_rows, test_positives) = sides
        if not train_rows or not test_rows:
            return None
        kept = X.varying_columns(train, [*X.CATEGORIES, *X.ARCHIVED_NUMERICS])
        cats = [c for c in kept if c in X.CATEGORIES]
        nums = [c for c in kept if c not in X.CATEGORIES]
        quality = (None, None)
        weight = X.class_weight(train, "label")
        if weight is not None and 0 < test_positives < test_rows:
            fills = X.fills_as_dict(X.fit_fills(train, cats, nums)) | {c: 0.0 for c in X.ZERO_FILLED}
            columns = [*nums, *X.ZERO_FILLED]
            weighted = X.apply_fills(train, fills).select(
                F.col("label").cast("double").alias("label"), *cats, *columns,
                F.when(F.col("label") == 1, weight).otherwise(1.0).alias("weight"),
            )
            trees = GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight", **settings, **TREE_TRAINING)
            model = _fit(weighted, feature_pipeline(cats, columns) + [trees])
            scored = model.transform(X.apply_fills(test, fills)).select(class_one().alias("score"), "label")
            found = M.classifier_metrics(scored).first()
            quality = (found["roc_auc"], found["average_precision"])
        features = len(kept) + len(X.ZERO_FILLED)
        return year, train_rows, train_positives, test_rows, test_positives, features, *quality
    finally:
        train.unpersist()
        test.unpersist()


def debt_model_backtest(
    spark: SparkSession, folder: str, out_root: str | None = None, parallel: int = 4, settings: dict = BACKTEST
) -> DataFrame:
    """Test the archived model on each year's reports, trained only on what was known by then.

    A label is known once the facility's next report is there, so a training row's next report is of
    the tested year at the latest. Features are the archived list; choice, fills, encoding and class
    weights come from the training rows alone. A few years are fitted at the same time.
    """
    labeled = T.forward_label(reports(spark, folder), keep_next_year=True)
    columns = ["year", "year_next", "built_10m", "built_20m", *X.CATEGORIES, *X.ARCHIVED_NUMERICS, *X.ZERO_FILLED]
    path = store.write_table(labeled.select(*columns), out_root or output_dir(spark), "backtest_rows")
    rows = spark.read.parquet(path)
    rows = rows.withColumn("label", F.col(X.choose_threshold(rows)["label"] or "built_20m"))
    years = sorted(r["year"] for r in rows.select("year").distinct().collect())
    with ThreadPool(parallel) as pool:
        found = pool.map(inheritable_thread_target(spark)(lambda year: _backtest_year(rows, year, settings)), years)
    return spark.createDataFrame([r for r in found if r is not None], BACKTEST_SCHEMA)


def attach_build_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Score each facility's latest report with the archived model; copy it to all its rows."""
    rep = _written(reports(spark, folder), "scored_reports")
    _, _, model, prep, _ = _archived_training(rep)
    if model is None:
        return rep.select("report_id", "year", "ccn", F.lit(None).cast("double").alias("build_odds"))
    fills, archived, cats, nums = prep
    latest = top_per_key(rep, "ccn", ["year", "report_id"])
    scored = model.transform(X.apply_fills(latest, fills, archived)).select(
        "ccn", class_one().alias("build_odds")
    )
    return rep.join(scored, "ccn", "left").select("report_id", "year", "ccn", "build_odds")


def heuristic_target_model(
    spark: SparkSession, folder: str, out_root: str | None = None, rep: DataFrame | None = None
) -> DataFrame:
    """Fit boosted trees to the ready-to-build signal (else just-built) and score in-sample.

    This reproduces a rule from its own inputs; it is not a forecast. The
    report rows with both signals are kept for the run (they feed the class
    counts, the fit and the scoring); the scores are written and the written
    table is returned. ``rep`` is the report table if it is written already.
    """
    root = out_root or output_dir(spark)
    rep = _written(reports(spark, folder), "reports_to_score") if rep is None else rep
    rep = rep.where(F.col("ccn").isNotNull())
    ready = T.ready_to_build(rep).select("ccn", F.col("ready_to_build").alias("_ready"))
    built = T.just_built(rep).select("ccn", F.col("just_built").alias("_built"))
    rows = rep.join(ready, "ccn", "left").join(built, "ccn", "left").withColumns({
        "_ready": F.coalesce(F.col("_ready"), F.lit(0)).cast("int"),
        "_built": F.coalesce(F.col("_built"), F.lit(0)).cast("int"),
    }).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = rows.agg(
            F.count_distinct("_ready").alias("k_ready"), F.avg("_ready").alias("m_ready"),
            F.count_distinct("_built").alias("k_built"), F.avg("_built").alias("m_built"),
        ).first()
        target_col, k, mean = (
            ("_ready", stats["k_ready"], stats["m_ready"]) if stats["k_ready"] > 1
            else ("_built", stats["k_built"], stats["m_built"])
        )
        rows_t = rows.withColumn("target", F.col(target_col))
        if k < 2:
            out = rows_t.select("report_id", "year", "ccn", "target",
                                F.lit(float(mean or 0.0)).alias("build_odds"))
        else:
            nums = X.numeric_candidates(_report_features(rep), exclude=("report_id", "year"))
            filled = rows_t.fillna(0, subset=nums).withColumn("label", F.col("target").cast("double"))
            gbt = GBTClassifier(labelCol="label", featuresCol="features", **HEURISTIC, **TREE_TRAINING)
            model = _fit(filled.select("label", *nums),
                         [VectorAssembler(inputCols=nums, outputCol="features"), gbt])
            out = model.transform(filled).select("report_id", "year", "ccn", "target",
                                                 class_one().alias("build_odds"))
        path = store.write_table(out, root, "heuristic_odds")
    finally:
        rows.unpersist()
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the parts a model does not decide.


def _model_ctes() -> str:
    from costlens.plans.history import SNAPSHOT_CTES_SQL
    from costlens.plans.reports import report_ctes_sql

    return f"""{report_ctes_sql()}, {SNAPSHOT_CTES_SQL},
lab AS (
  SELECT *, CASE WHEN ltl_next - long_term_liabilities >= 10000000 THEN 1 ELSE 0 END AS built_10m,
         CASE WHEN ltl_next - long_term_liabilities >= 20000000 THEN 1 ELSE 0 END AS built_20m
  FROM (SELECT *, lead(long_term_liabilities) OVER (PARTITION BY ccn ORDER BY year, report_id) AS ltl_next
        FROM flagged WHERE ccn IS NOT NULL) WHERE ltl_next IS NOT NULL),
train AS (SELECT * FROM lab WHERE year NOT IN (SELECT year FROM snap WHERE year IS NOT NULL))"""


def _numeric_candidates() -> list[str]:
    from costlens.operators.reports import REPORT_COLUMNS

    first = REPORT_COLUMNS.index("beds")
    return [c for c in REPORT_COLUMNS[first:] if c not in X.NEVER_FEATURES]


def _features_cte() -> str:
    cats = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, 'category' AS kind, {i} AS pos FROM train HAVING count(DISTINCT {c}) > 1"
        for i, c in enumerate(X.CATEGORIES)
    )
    nums = " UNION ALL ".join(
        f"SELECT '{c}', 'numeric', {100 + i} FROM train HAVING count(DISTINCT {c}) > 1"
        for i, c in enumerate(_numeric_candidates())
    )
    return f"feats AS ({cats} UNION ALL {nums})"


SELECT_FEATURES_SQL = f"""WITH {_model_ctes()}, {_features_cte()}
SELECT feature, kind FROM feats"""

TRAINING_ROWS_SQL = f"""WITH {_model_ctes()}
SELECT report_id, year, ccn, built_10m,
  CASE WHEN year IN (SELECT year FROM snap WHERE year IS NOT NULL) THEN 0 ELSE 1 END AS in_live,
  CASE WHEN ccn IN (SELECT ccn FROM snap WHERE ccn IS NOT NULL) THEN 0 ELSE 1 END AS in_archived
FROM lab"""

LABEL_BALANCE_SQL = f"""WITH {_model_ctes()},
c AS (SELECT count(*) AS n, sum(built_20m) AS p20, sum(built_10m) AS p10 FROM lab),
t AS (SELECT n, CASE WHEN p20 > 0 THEN 20000000.0 WHEN p10 > 0 THEN 10000000.0 END AS thr,
             CASE WHEN p20 > 0 THEN p20 WHEN p10 > 0 THEN p10 ELSE 0 END AS pos FROM c)
SELECT thr AS threshold_used, n AS rows, pos AS positives,
  CASE WHEN pos > 0 THEN pos / n END AS p,
  CASE WHEN pos > 0 THEN (1 - pos / n) / (pos / n) END AS pos_weight,
  CASE WHEN thr IS NULL THEN 'no positives' END AS reason
FROM t"""


def _impute_sql() -> str:
    cats = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS v FROM train WHERE {c} IS NOT NULL" for c in X.CATEGORIES
    )
    nums = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, median({c}) AS m FROM train" for c in _numeric_candidates()
    )
    return f"""WITH {_model_ctes()}, {_features_cte()},
cv AS ({cats}),
cc AS (SELECT feature, v, count(*) AS n FROM cv GROUP BY feature, v),
modes AS (SELECT feature, v FROM (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY n DESC, v) AS rn
          FROM cc) WHERE rn = 1),
meds AS ({nums})
SELECT f.feature, m.v AS fill_text, CAST(d.m AS DOUBLE) AS fill_number,
  CASE WHEN f.feature IN ('other_expense', 'gov_reimbursements') THEN 0.0
       WHEN f.kind = 'numeric' THEN CAST(d.m AS DOUBLE) END AS archived_fill
FROM feats f LEFT JOIN modes m ON m.feature = f.feature AND f.kind = 'category'
LEFT JOIN meds d ON d.feature = f.feature AND f.kind = 'numeric'"""


IMPUTE_FEATURES_SQL = _impute_sql()


def _one_hot_sql() -> str:
    fills = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS v FROM train WHERE {c} IS NOT NULL" for c in X.CATEGORIES
    )
    tr = " UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS v FROM train" for c in X.CATEGORIES)
    sn = " UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS v FROM snap" for c in X.CATEGORIES)
    return f"""WITH {_model_ctes()}, {_features_cte()},
cv AS ({fills}),
cc AS (SELECT feature, v, count(*) AS n FROM cv GROUP BY feature, v),
modes AS (SELECT feature, v FROM (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY n DESC, v) AS rn
          FROM cc) WHERE rn = 1),
cat AS (SELECT feature FROM feats WHERE kind = 'category'),
trv AS (SELECT t.feature, coalesce(t.v, m.v) AS v FROM ({tr}) t JOIN cat USING (feature)
        LEFT JOIN modes m USING (feature)),
snv AS (SELECT s.feature, coalesce(s.v, m.v) AS v FROM ({sn}) s JOIN cat USING (feature)
        LEFT JOIN modes m USING (feature)),
vocab AS (SELECT feature, v, count(*) AS train_rows FROM trv WHERE v IS NOT NULL GROUP BY feature, v),
snc AS (SELECT feature, v, count(*) AS n FROM snv WHERE v IS NOT NULL GROUP BY feature, v)
SELECT vocab.feature, vocab.v AS value,
  CAST(row_number() OVER (PARTITION BY vocab.feature ORDER BY vocab.v) - 1 AS INTEGER) AS slot,
  vocab.train_rows, coalesce(snc.n, 0) AS snapshot_rows
FROM vocab LEFT JOIN snc USING (feature, v)
UNION ALL
SELECT cat.feature, NULL, NULL, 0,
  coalesce((SELECT sum(n) FROM snc WHERE snc.feature = cat.feature
            AND NOT EXISTS (SELECT 1 FROM vocab WHERE vocab.feature = snc.feature AND vocab.v = snc.v)), 0)
FROM cat"""


ONE_HOT_ENCODE_SQL = _one_hot_sql()

_FLAG_SUM = " + ".join(finance.FLAGS)

_SCORED = f"""scored AS (SELECT ({_FLAG_SUM}) / {len(finance.FLAGS)}.0 AS score, built_10m AS label FROM lab),
per AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM scored GROUP BY score),
cum AS (SELECT score, pos, neg,
          sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
          sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp FROM per),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM per)"""

ROC_CURVE_SQL = f"""WITH {_model_ctes()}, {_SCORED}
SELECT score AS threshold, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr
FROM cum, tot"""

# ROC area as a brute-force count over all (positive, negative) pairs.
CLASSIFIER_METRICS_SQL = f"""WITH {_model_ctes()}, {_SCORED},
pairs AS (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS w
          FROM scored p JOIN scored n ON p.label = 1 AND n.label = 0),
ap AS (SELECT sum(pos / P * tp / (tp + fp)) AS a FROM cum, tot)
SELECT P + N AS rows, P AS positives, P / (P + N) AS positive_rate,
  CASE WHEN P > 0 AND N > 0 THEN (SELECT w FROM pairs) / (P * N) END AS roc_auc,
  CASE WHEN P > 0 AND N > 0 THEN (SELECT a FROM ap) END AS average_precision
FROM tot"""

FALLBACK_SCORES_SQL = f"""WITH {_model_ctes()}
SELECT ccn, ({_FLAG_SUM}) / {len(finance.FLAGS)}.0 AS score FROM snap"""
