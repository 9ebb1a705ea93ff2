"""Monthly runs that continue from stored state, against the same steps done in memory."""

import math

from pyspark.sql import functions as F

from costlens.plans.history import all_deliveries, cells_of, monthly_reports
from costlens.plans.replay import COUNTS, recorded_lookup, replay
from sql_compare import data_dir


def miles(a, b):
    la, lo, lb, lp = map(math.radians, (*a, *b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return round(2 * 3958.8 * math.asin(math.sqrt(h)), 1)


def in_memory(batches, answers):
    """The counts of each run, and which facilities it looks up."""
    history, cache = [], {}
    for (landed_at, year), batch in batches.items():
        history = [r for r in history if r["year"] != year]
        joined = max((r["year"] for r in history), default=None) == year - 1
        pool = [r for r in history if joined and r["year"] == year - 1] + batch
        order = (lambda r: (r["year"], r["report_id"])) if joined else (lambda r: -r["report_id"])
        history += batch
        snapshot = {r["ccn"]: r for r in sorted(pool, key=order) if r["ccn"]}
        wanted = {c for c in snapshot if None in cache.get(c, (None,))}
        cache |= {c: answers.get(c, (None, None)) for c in wanted}
        located = {c: cache[c] for c in snapshot if None not in cache[c]}
        eligible = [
            c for c, r in snapshot.items()
            if r["facility_type"] != "CAH" and (r["rural_urban"] or "").lower() == "rural"
            and not (c in located and any(1 < miles(located[c], p) <= 35 for o, p in located.items() if o != c))
        ]
        found = sum(None not in cache[c] for c in wanted)
        yield (landed_at, year), (
            len(batch), len(history), len(snapshot), len(wanted), found, len(cache), len(eligible)
        ), wanted


def test_runs_continue_where_the_last_one_stopped(spark, tmp_path):
    # The last deliveries only: an early file, the one that amends it, a new year and an old year again.
    folder, source = str(tmp_path), data_dir("sf0.01")
    for name in ("cost_alpha", "cost_nmrc"):
        cells = spark.read.parquet(f"{source}/{name}.parquet")
        cells.where("landed_at >= '2024-01-01'").write.parquet(f"{folder}/{name}.parquet")
    for name in ("geocode_store", "geocode_replies"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    recorded, calls = recorded_lookup(spark, folder, f"{folder}/out"), []

    def lookup(wanted):
        calls.append({r["ccn"] for r in wanted.collect()})
        return recorded(wanted)

    home = f"{folder}/home"
    assert replay(spark, folder, home, lookup, most_runs=0).count() == 0
    assert replay(spark, folder, home, lookup, most_runs=2).count() == 2
    runs = replay(spark, folder, home, lookup).orderBy("landed_at", "year").collect()
    assert len(calls) == len(runs) == 4
    assert replay(spark, folder, home, lookup).count() == 4 == len(calls)

    batches = {
        (landed_at, year): [r.asDict() for r in monthly_reports(*cells_of(spark, folder, files)).collect()]
        for landed_at, year, files in all_deliveries(spark, folder)
    }
    every = spark.createDataFrame([(r["ccn"],) for b in batches.values() for r in b], "ccn string").distinct()
    answers = {r["ccn"]: (r["latitude"], r["longitude"]) for r in recorded(every).where(F.col("ccn").isNotNull()).collect()}
    for row, asked, (run, counts, wanted) in zip(runs, calls, in_memory(batches, answers)):
        assert (row["landed_at"], row["year"]) == run
        assert tuple(row[c] for c in COUNTS) == counts
        assert asked == wanted
