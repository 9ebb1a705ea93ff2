"""Pairs of all points, some of them left out."""

from pyspark.sql import functions as F

from costlens.operators.spatial import all_pairs, located
from costlens.plans import spatial as plans
from costlens.sources import store


def test_pairs_left_out_travel_with_the_points(spark):
    # Made-up places: 150 of them in four blocks, so a block has more points than a word has bits.
    rows = [(f"{i:06d}", 30 + i % 13 * 0.7, -100 + i % 17 * 0.9) for i in range(150)]
    points = located(spark.createDataFrame(rows, "ccn string, latitude double, longitude double"))
    every = {(a[0], b[0]) for a in rows for b in rows if a[0] < b[0]}
    known = {pair for i, pair in enumerate(sorted(every)) if i % 3}
    given = [pair if i % 2 else pair[::-1] for i, pair in enumerate(sorted(known))] * 2
    without = spark.createDataFrame([*given, ("000001", "gone"), ("000002", "000002")], "id string, id2 string")
    pairs = all_pairs(points, block_rows=40, without=without)
    found = [(r["id"], r["id2"]) for r in pairs.select("id", "id2").collect()]
    assert len(found) == len(set(found)) and set(found) == every - known
    whole = all_pairs(points, block_rows=40)
    assert pairs.join(whole, ["id", "id2", "angle"], "left_semi").count() == len(found)


def test_update_never_shuffles_pairs(spark, tmp_path, monkeypatch):
    # Made-up places and stored pairs.
    rows = [(f"{i:06d}", 30.0 + i, -100.0) for i in range(9)]
    points = spark.createDataFrame(rows, "ccn string, latitude double, longitude double")
    stored = [("000001", "000000", 5.0), ("000003", "gone", 7.0)]
    spark.createDataFrame(stored, "ccn1 string, ccn2 string, distance double").write.parquet(
        f"{tmp_path}/distance_store.parquet"
    )
    monkeypatch.setattr(plans, "facility_points", lambda *_: points)
    plans_seen, write = [], store.write_table

    def seen(df, *args):
        plans_seen.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, *args)

    monkeypatch.setattr(store, "write_table", seen)
    out = plans.update_pair_distances(spark, str(tmp_path), str(tmp_path / "out"))
    assert out.where(F.col("computed") == 1).count() == 9 * 8 // 2 - 1
    assert {tuple(r) for r in out.where(F.col("computed") == 0).drop("computed").collect()} == {
        ("000000", "000001", 5.0), ("000003", "00gone", 7.0)
    }
    assert "LeftAnti" not in plans_seen[0]
