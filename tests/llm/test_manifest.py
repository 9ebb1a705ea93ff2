"""The Merkle manifest against a tree built in memory. All texts are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from costlens.llm.manifest import FAN, Tree, Version, audited


def joined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([joined(*below[i : i + FAN]) for i in range(0, len(below), FAN)])
    return levels


def hashed(row, text):
    parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row["doc_id"], row["source"], text)]
    return joined(*parts)


def audited_in_memory(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        groups[row["source"]].append(row)
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_of([hashed(r, r["text"]) for r in groups[s]]) for s in sources}
    top = levels_of([trees[s][-1][0] for s in sources])
    for number, source in enumerate(sources):
        for place, row in enumerate(groups[source]):
            text = row["text"]
            if row["doc_id"] % 3 == 0 and text is not None:
                text = text.encode().lower().decode()
            node, proof = hashed(row, text), []
            for levels, at in ((trees[source], place), (top, number)):
                for nodes in levels[:-1]:
                    first = at - at % FAN
                    before, after = nodes[first:at], nodes[at + 1 : first + FAN]
                    proof += before + after
                    node, at = joined(*before, node, *after), at // FAN
            leaf, subroot, root = trees[source][0][place], trees[source][-1][0], top[-1][0]
            yield row["doc_id"], leaf, subroot, root, joined(*proof), node, node == root


@pytest.mark.parametrize("levels", [1, 3])  # low blocks stand one above the other with few rows
def test_every_row_against_a_tree_in_memory(spark, levels):
    sizes = {"big": 700, None: 17, "": 1, "é": 16, "z": 40}
    rows = [{"source": s} for s, n in sizes.items() for _ in range(n)]
    for i, row in enumerate(rows):
        row |= {"doc_id": (i * 7) % len(rows) - 50, "text": [None, "", "lower", "Upper É"][i % 4], "tree": "x", "place": 1}
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string, tree string, place int")
    found = audited(df, "doc_id", "source", ["doc_id", "source"], "text", F.col("doc_id") % 3 == 0, levels).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == set(audited_in_memory(rows))
    assert {r["verified"] for r in found} == {True, False}


def test_a_version_shares_all_nodes_but_the_ancestors():
    leaves = [joined(str(i)) for i in range(FAN * FAN)]
    base, other = Tree(leaves, 2), joined("other")
    version = Version(base, 37, other)
    whole = Tree([*leaves[:37], other, *leaves[38:]], 2)
    assert version.top == whole.levels[-1][0] != base.levels[-1][0]
    for level, nodes in enumerate(whole.levels):
        assert [version.node(level, i) for i in range(len(nodes))] == nodes
        assert sum(a != b for a, b in zip(nodes, base.levels[level])) == 1


def test_odd_tables(spark):
    schema = "doc_id bigint, source string, text string"

    def run(rows):
        df = spark.createDataFrame(rows, schema)
        return audited(df, "doc_id", "source", ["doc_id", "source"], "text", F.lit(True)).collect()

    assert run([]) == []
    alone = run([(1, "s", "x")])[0]
    assert alone["leaf"] == alone["subroot"] == alone["root"] == alone["folded_root"]
    assert alone["proof_sha256"] == hashlib.sha256(b"").hexdigest()
    again = run([(1, "s", "x"), (1, "s", "x"), (None, None, None)])
    assert len(again) == 3 and all(r["verified"] for r in again)
