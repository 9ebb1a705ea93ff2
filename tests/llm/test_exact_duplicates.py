"""Equal texts against grouping in memory. All texts are made up for the tests."""

import hashlib
from collections import Counter, defaultdict

import numpy as np

from costlens.llm.exact_duplicates import QuotientFilter, exact_duplicates, repeated_fingerprints


def test_filters_of_any_size_merge_without_loss():
    random = np.random.default_rng(3)
    parts = [random.integers(2**20, size=n, dtype=np.uint64) for n in (0, 1, 3_000, 70_000)]
    filters = []
    for part in parts:
        found, counts = np.unique(part, return_counts=True)
        whole = QuotientFilter.of(found, counts, 20)
        assert np.array_equal(whole.fingerprints(), found)
        filters.append(QuotientFilter.unpacked(20, **whole.packed()))
    merged = QuotientFilter.merged(filters)
    found, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert np.array_equal(merged.fingerprints(), found)
    assert np.array_equal(merged.counts, counts)


def test_repeated_fingerprints_keep_sign_and_count(spark):
    values = [-(2**63), -(2**63), 2**63 - 1, 2**63 - 1, 2**63 - 1, -1, 0, 0, 5]
    marks = spark.createDataFrame([(v,) for v in values], "fingerprint bigint").repartition(4)
    found = {tuple(r) for r in repeated_fingerprints(marks).collect()}
    assert found == {(-(2**63), 2), (2**63 - 1, 3), (0, 2)}


def test_groups_of_equal_texts(spark):
    texts = [None, "", "A b", "a B", "a  b", "É", "é", " ", "long " * 50_000, "LONG " * 50_000, "one"] + ["hot"] * 500
    rows = [(i, t, b"", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, digest binary, key int").repartition(6)
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(i)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(raw).hexdigest())
        for raw, ids in groups.items() for i in ids
    }
    found = exact_duplicates(df, "doc_id", "text").collect()
    assert len(found) == len(texts)
    assert {tuple(r) for r in found} == expected


def test_rows_without_a_key_and_repeated_rows(spark):
    rows = [(None, "x"), (3, "X"), (3, "x"), (None, "y"), (None, "Y")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), "doc_id", "text")
    assert Counter(tuple(r)[:4] for r in found.collect()) == {
        (None, 3, 3, False): 1, (3, 3, 3, True): 2, (None, None, 2, True): 2,
    }
    assert exact_duplicates(spark.createDataFrame([], "doc_id bigint, text string"), "doc_id", "text").count() == 0
