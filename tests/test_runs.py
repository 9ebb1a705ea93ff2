"""Whole runs build the report table from cells once, whatever number of steps use it."""

import pytest

from costlens.plans import history, models, replay, reports
from sql_compare import data_dir


@pytest.mark.parametrize("job", [models.attach_build_odds])
def test_report_table_is_built_once(spark, monkeypatch, job):
    built = []
    current_pivot = reports.current_pivot
    monkeypatch.setattr(reports, "current_pivot", lambda *a: built.append(a) or current_pivot(*a))
    # The fits themselves are not the subject.
    for settings, size in ((models.BOOSTED, "maxIter"), (models.HEURISTIC, "maxIter"), (models.FOREST, "numTrees")):
        monkeypatch.setitem(settings, size, 1)
    assert job(spark, data_dir("sf0.001")).count() > 0
    assert len(built) == 1


def test_replayed_runs_share_one_scan_of_the_cells(spark, tmp_path, monkeypatch):
    read = []
    cells_of = history.cells_of
    monkeypatch.setattr(history, "cells_of", lambda *a: read.append(a) or cells_of(*a))
    folder = data_dir("sf0.001")
    lookup = replay.recorded_lookup(spark, folder, str(tmp_path))
    assert replay.replay(spark, folder, str(tmp_path / "home"), lookup, most_runs=2).count() == 2
    assert len(read) == 1
