"""Token alignment against comparing all token pairs. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest

from costlens.llm.alignment import Aligner, aligned_documents

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
PARTS = ["a", " ", "  ", "\n", "é", "the", "ing", "\U0001f642", "==", "<s>", "日", "\x00", " unbelievable", "1234"]


@pytest.fixture(scope="module")
def aligner():
    return Aligner(*FILES)


def spans(ids, surfaces):
    end = 0
    for i in ids:
        end += len(surfaces[i])
        yield end - len(surfaces[i]), end, i


def compared(aligner, text):
    """Links and groups of a text by comparing every token of one side with every one of the other."""
    a, b = aligner.encode(text)
    a, b = list(spans(a.tolist(), aligner.bytes_a)), list(spans(b.tolist(), aligner.bytes_b))
    links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
    groups, start = [], 0
    for end in sorted({x[1] for x in a} & {y[1] for y in b}):
        groups.append(tuple([t[2] for t in side if start < t[1] <= end] for side in (a, b)))
        start = end
    return links, groups


@pytest.mark.parametrize("step", [1, 2, 5, 1000])
def test_pieces_of_any_size_give_all_links(aligner, step):
    mixed = random.Random(step)
    for _ in range(60):
        text = "".join(mixed.choices(PARTS, k=mixed.randint(0, 30)))
        a, b = aligner.encode(text)
        links = aligner.link(a, b, step)
        expected, groups = compared(aligner, text)
        assert sorted(zip(a[links.a].tolist(), b[links.b].tolist())) == sorted(expected)
        assert aligner.groups(text) == groups


def test_documents_with_corpus_wide_counts(spark, aligner):
    mixed = random.Random(7)
    texts = [None, "", "▁ not given back", "x" * 50_000, "the same", "the same"]
    texts += ["".join(mixed.choices(PARTS, k=20)) for _ in range(80)]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    found = aligned_documents(
        spark.createDataFrame(rows, "doc_id bigint, text string, pairs int, key string").repartition(5),
        "doc_id", "text", *FILES,
    ).collect()
    every = [([], []) if t and len(t) > 9_999 else compared(aligner, t or "") for t in texts]
    long = aligner.groups(texts[3])
    # The long text is one letter over and over: its links are found by the groups it falls into.
    every[3] = ([p for g in long for p in linked(aligner, g)], long)
    counts = Counter(pair for links, _ in every for pair in links)
    highest = Counter()
    for (_, piece), count in counts.items():
        highest[piece] = max(highest[piece], count)
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))
    for row in found:
        links, groups = every[row["doc_id"]]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert tuple(row)[1:] == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(written.encode()).hexdigest() if written else "",
        )


def linked(aligner, group):
    a, b = (list(spans(ids, s)) for ids, s in zip(group, (aligner.bytes_a, aligner.bytes_b)))
    return [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]


def test_an_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert aligned_documents(empty, "doc_id", "text", *FILES).collect() == []
