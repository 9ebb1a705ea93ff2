"""Streams reach the batch answer, and a rerun from the checkpoint changes nothing."""

import tempfile

import pytest

from sql_compare import assert_matches_sql, data_dir
from costlens.plans import reports as R
from costlens.streaming import jobs as S

CASES = [
    ("monthly_usage_stream", S.MONTHLY_USAGE_STREAM_SQL),
    ("reply_cache_stream", S.REPLY_CACHE_STREAM_SQL),
    ("cell_delivery_stream", S.CELL_DELIVERY_STREAM_SQL),
    ("refresh_on_arrival", R.FULL_REFRESH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_stream_final_state_and_rerun(spark, name, sql):
    folder = data_dir("odd")
    home = tempfile.mkdtemp(prefix="costlens-stream-")
    job = getattr(S, name)
    assert_matches_sql(job(spark, folder, home=home), sql, folder)
    assert_matches_sql(job(spark, folder, home=home), sql, folder)
