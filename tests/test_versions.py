"""Report versions against the report table of every moment at which a file landed."""

import os

import duckdb

from costlens.plans import history, reports
from sql_compare import data_dir, rows_of


def test_versions_restore_every_moment(spark):
    folder = data_dir("odd")
    versions = history.report_version_history(spark, folder).toPandas()
    con = duckdb.connect()
    paths = {t: os.path.join(folder, f"{t}.parquet") for t in ("cost_alpha", "cost_nmrc")}
    landed = " UNION ".join(f"SELECT landed_at FROM '{p}'" for p in paths.values())
    moments = [r[0] for r in con.sql(f"SELECT landed_at FROM ({landed}) WHERE landed_at IS NOT NULL ORDER BY 1").fetchall()]
    assert len(moments) > 3
    for at in moments:
        for table, path in paths.items():
            con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM '{path}' WHERE landed_at <= '{at}'")
        current = versions[(versions.valid_from <= at) & ~(versions.valid_to <= at)]
        expected = con.sql(reports.PIVOT_REPORTS_SQL).df()
        assert rows_of(current, reports.PIVOT_COLUMNS) == rows_of(expected, reports.PIVOT_COLUMNS)


def test_versions_differ_from_those_they_replace(spark):
    rows = history.report_version_history(spark, data_dir("odd")).collect()
    ended = {(r["report_id"], r["year"], r["valid_to"]): r for r in rows}
    for row in rows:
        before = ended.get((row["report_id"], row["year"], row["valid_from"]))
        assert before is None or tuple(before)[4:] != tuple(row)[4:]
