"""Jobs over the cell tables read no more deliveries than they use."""

from costlens.plans import history
from sql_compare import data_dir


def test_a_snapshot_reads_two_years_of_cells(spark, monkeypatch):
    read = []
    cells_of = history.cells_of

    def noted(spark, folder, files):
        read.append({r["year"] for kind in files.values() for r in kind})
        return cells_of(spark, folder, files)

    monkeypatch.setattr(history, "cells_of", noted)
    folder = data_dir("sf0.01")
    _, _, year = history.chosen_files(spark, folder, history_before_batch=False)
    rows = history.current_snapshot(spark, folder)
    assert rows.count() > 0
    assert read and all(len(years) <= 1 for years in read)
    assert {y for years in read[-2:] for y in years} <= {year, year - 1}
