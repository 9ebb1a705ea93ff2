"""A Merkle manifest of a table: one root hash that vouches for every row, and proofs for each.

Rows are the leaves of one tree for each source; the roots of these trees are the leaves of a last
one. Every node joins up to ``FAN`` consecutive ones. Trees are cut into aligned blocks a few levels
high, so each block is built on its own and its top is a node of the blocks above.

A changed leaf makes a new version of its tree by path copying: the new version holds copies of the
changed node's ancestors and shares all others with the first. Within a block this is one copied node
for each level; above it, the block's path to the root has all that the remaining ancestors need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from costlens.llm.batches import slices
from costlens.llm.scratch import stored

FAN = 16
LEVELS = 3  # of a block, which so has up to 4,096 nodes at its lowest level
RANGE_ROWS = 500_000  # rows that one task sorts, on average

# The siblings of a node at each level up to a root: digests before and after it, joined.
PATH = "array<struct<before:string,after:string>>"


def digest(*values: str | bytes) -> str:
    return hashlib.sha256(b"".join(v if isinstance(v, bytes) else v.encode() for v in values)).hexdigest()


def leaf(values: list) -> str:
    """The hash of a row: each value as its length in bytes, a colon and itself; null is a dash."""
    parts = []
    for value in values:
        raw = None if value is None else str(value).encode()
        parts.append(b"-" if raw is None else b"%d:%s" % (len(raw), raw))
    return digest(*parts)


class Tree:
    """The nodes above some consecutive leaves; level 0 holds the leaves."""

    def __init__(self, leaves: list[str], height: int):
        self.levels = [leaves]
        for _ in range(height):
            below = self.levels[-1]
            self.levels.append([digest(*below[i : i + FAN]) for i in range(0, len(below), FAN)])

    def siblings(self, place: int) -> list[tuple[str, str]]:
        """At each level, the digests before and after the node above a leaf within its run."""
        path = []
        for nodes in self.levels[:-1]:
            first = place - place % FAN
            path.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + FAN])))
            place //= FAN
        return path


class Version:
    """A tree with one other leaf: copies of the leaf's ancestors, everything else shared."""

    def __init__(self, base: Tree, place: int, changed: str):
        self._base = base
        self.copied = [(place, changed)]
        for nodes in base.levels[:-1]:
            at, node = self.copied[-1]
            first = at - at % FAN
            self.copied.append((at // FAN, digest(*nodes[first:at], node, *nodes[at + 1 : first + FAN])))

    def node(self, level: int, place: int) -> str:
        at, copy = self.copied[level]
        return copy if at == place else self._base.levels[level][place]

    @property
    def top(self) -> str:
        return self.copied[-1][1]


def height(nodes: int, levels: int) -> int:
    """Levels above the lowest nodes of a tree within one block; a tree larger than it fills all."""
    return next((h for h in range(levels) if FAN**h >= nodes), levels)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0 by ``order`` within ``tree``) and ``size`` (rows of the tree).

    Rows are sorted in ranges over all trees, so a tree that holds most rows is spread like others;
    a row's place is its rank in its range plus the tree's rows in the ranges before.
    """
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // RANGE_ROWS)
    ranged = rows.repartitionByRange(parts, "tree", *order).withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, "ranges")
    sizes = ranged.groupBy("tree", "_range").agg(F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored(
        sizes.select("tree", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                     F.sum("_n").over(tree).alias("size")),
        "range-sizes",
    )
    within = F.row_number().over(Window.partitionBy("tree", "_range").orderBy(*order)) - 1
    ranked = ranged.withColumn("_row", within).join(sizes, ["tree", "_range"])
    return ranked.withColumn("place", F.col("_before") + F.col("_row")).drop("_range", "_row", "_before")


def _in_blocks(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.withColumn("block", F.floor(F.col("place") / FAN**levels)).groupBy("tree", "block")


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The node above each block, as the nodes of smaller trees."""

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size = table["size"][0].as_py()
        above = Tree(table["node"].to_pylist(), height(size, levels)).levels[-1]
        return pa.table({"tree": table["tree"][:1], "place": table["block"][:1], "size": [-(-size // FAN**levels)], "node": above})

    schema = "tree string, place bigint, size bigint, node string"
    return _in_blocks(nodes, levels).applyInArrow(top, schema)


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes``, the tops of their blocks, the tops of those and so on up to one node for each tree."""
    floors = [nodes]
    while True:
        floors.append(stored(_tops(floors[-1], levels), "nodes"))
        if floors[-1].where("size > 1").isEmpty():
            return floors


def _with_paths(nodes: DataFrame, paths: DataFrame, levels: int, finish: Callable, schema: str) -> DataFrame:
    """Apply ``finish(rows of a block, its tree, path from its top to the root)`` to each block."""

    def work(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree = Tree(table["node"].to_pylist(), height(table["size"][0].as_py(), levels))
        path = [(step["before"], step["after"]) for step in above["path"][0].as_py()]
        return finish(table, tree, path)

    above = paths.select("tree", F.col("place").alias("block"), "path").groupBy("tree", "block")
    return _in_blocks(nodes, levels).cogroup(above).applyInArrow(work, schema)


def _paths_below(tree: Tree, above: list) -> pa.Array:
    """The path of each leaf of a block, given that of its top."""
    steps = [
        [{"before": b, "after": a} for b, a in tree.siblings(i) + above] for i in range(len(tree.levels[0]))
    ]
    return pa.array(steps, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))


def _descend(floors: list[DataFrame], paths: DataFrame, levels: int) -> DataFrame:
    """The paths from the tops of the lowest blocks to the root, given those from the topmost nodes."""

    def lower(table: pa.Table, tree: Tree, above: list) -> pa.Table:
        return pa.table({"tree": table["tree"], "place": table["place"], "path": _paths_below(tree, above)})

    for nodes in reversed(floors[1:-1]):
        paths = stored(_with_paths(nodes, paths, levels, lower, f"tree string, place bigint, path {PATH}"), "paths")
    return paths


def folded(node: str, path: list[tuple[str, str]]) -> str:
    """The root that a node and its siblings at each level give."""
    for before, after in path:
        node = digest(before, node, after)
    return node


def leaves(df: DataFrame, key: str, source: str, values: list[str], text: str, tampered: Column) -> DataFrame:
    """``key, tree, node, changed``: each row's leaf, and the leaf of its changed text.

    ``changed`` is that of the text with A-Z as a-z where ``tampered`` holds, else the row's own.
    """
    kind = df.schema[key].dataType.simpleString()
    tree = F.coalesce(F.concat(F.lit("s"), F.col(source).cast("string")), F.lit(""))  # null comes first
    wanted = [F.col(c).cast("string").alias(f"v{i}") for i, c in enumerate([*values, text])]
    rows = df.select(F.col(key).alias("key"), tree.alias("tree"), tampered.alias("tampered"), *wanted)
    columns = [f"v{i}" for i in range(len(wanted))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, columns[-1]):
            nodes, changed = [], []
            for touch, *row in zip(*(batch.column(c).to_pylist() for c in ["tampered", *columns])):
                nodes.append(leaf(row))
                lower = row[-1] and row[-1].encode().lower().decode()
                changed.append(leaf([*row[:-1], lower]) if touch and lower != row[-1] else nodes[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("tree"), pa.array(nodes), pa.array(changed)],
                names=["key", "tree", "node", "changed"],
            )

    return rows.mapInArrow(run, f"key {kind}, tree string, node string, changed string")


def audited(
    df: DataFrame, key: str, source: str, values: list[str], text: str, tampered: Column, levels: int = LEVELS
) -> DataFrame:
    """``key, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row.

    The manifest is that of the rows as they are, each a leaf of ``values`` and ``text``; trees are
    those of ``source`` (null is one of its own), in the order of ``key``. ``proof_sha256`` is the hash
    of all siblings from the leaf up to the root. Rows for which ``tampered`` holds are then checked
    with their text's A-Z as a-z: ``folded_root`` is the root of that version of the tree, and
    ``verified`` says whether it is still the manifest's. Rows without a key come first, rows of one
    key go by their hashes, and an empty table gives no rows; other columns of ``df`` are ignored.
    """
    hashed = stored(leaves(df, key, source, values, text, tampered), "leaves")
    rows = stored(_ranked(hashed, ["key", "node", "changed"]), "places")
    trees = _climb(rows.select("tree", "place", "size", "node"), levels)
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node")
    subroots = stored(_ranked(subroots, ["source"]), "subroots")
    last = _climb(subroots.select("tree", "place", "size", "node"), levels)
    from_root = last[-1].select("tree", "place", F.expr(f"CAST(array() AS {PATH})").alias("path"))

    def to_sources(table: pa.Table, tree: Tree, above: list) -> pa.Table:
        first = np.zeros(table.num_rows, np.int64)
        return pa.table(
            {"tree": table["source"], "place": first, "path": _paths_below(tree, above), "subroot": table["node"]}
        )

    schema = f"tree string, place bigint, path {PATH}, subroot string"
    from_root = _descend(last, from_root, levels)
    from_sources = stored(_with_paths(subroots, from_root, levels, to_sources, schema), "source-paths")
    paths = _descend(trees, from_sources.drop("subroot"), levels)
    names = ["key", "tree", "leaf", "proof_sha256", "folded_root"]

    def check(table: pa.Table, tree: Tree, above: list) -> pa.Table:
        proofs, roots = [], []
        rest = "".join(b + a for b, a in above)
        for place, changed in enumerate(table["changed"].to_pylist()):
            proofs.append(digest("".join(b + a for b, a in tree.siblings(place)), rest))
            roots.append(folded(Version(tree, place, changed).top, above))
        return pa.table([table["key"], table["tree"], table["node"], proofs, roots], names=names)

    schema = f"key {df.schema[key].dataType.simpleString()}, " + ", ".join(f"{n} string" for n in names[1:])
    top = last[-1].first()
    root = F.lit(top and top["node"]).cast("string")
    checked = _with_paths(rows, paths, levels, check, schema)
    return checked.join(from_sources.select("tree", "subroot"), "tree").select(
        F.col("key").alias(key), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )
