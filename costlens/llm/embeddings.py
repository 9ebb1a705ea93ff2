"""Near-duplicate embeddings by an inverted multi-index.

Vectors are cut into halves and each half has its own codebook, so a few code words span a
fine grid of cells. Every vector lies in one cell and visits the cells nearest to it, in
order of distance, as far as is needed to meet a neighbour at the cosine threshold with the
asked recall. How far that is was measured on sampled vectors turned by just that angle.
Vectors that meet are compared in double precision; equal vectors count once, with a weight.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.components import components
from costlens.llm.scratch import stored

FITTED_ROWS = 20_000  # vectors that codebooks are fitted on
LARGEST_CODEBOOK = 1_024
BLOCK = 2_000  # vectors on either side of one comparison


class Index(NamedTuple):
    codebooks: tuple[np.ndarray, np.ndarray]
    reach: float  # how much farther than the nearest cell a visited cell may be

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distances of both halves to their code words."""
        halves = np.split(vectors, [self.codebooks[0].shape[1]], axis=1)
        return [
            np.maximum((h**2).sum(1)[:, None] - 2 * h @ c.T + (c**2).sum(1), 0)
            for h, c in zip(halves, self.codebooks)
        ]

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.distances(vectors)
        return first.argmin(1) * len(self.codebooks[1]) + second.argmin(1)

    def finds(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Whether each vector's visits include each cell."""
        first, second = self.distances(vectors)
        far = first[:, cells // second.shape[1]] + second[:, cells % second.shape[1]]
        return far <= (first.min(1) + second.min(1) + self.reach)[:, None]

    def visits(self, vectors: np.ndarray) -> list[list[int]]:
        """The cells of each vector, nearest first, by the multi-sequence algorithm.

        Code words of both halves are sorted; the next cell is always one step along one of
        the two orders from a cell already visited, so far cells are never looked at.
        """
        out = []
        for one, other in zip(*self.distances(vectors)):
            rows, columns = np.argsort(one), np.argsort(other)
            a, b = one[rows].tolist(), other[columns].tolist()
            limit, cells = a[0] + b[0] + self.reach, []
            open_, seen = [(a[0] + b[0], 0, 0)], {(0, 0)}
            while open_ and open_[0][0] <= limit:
                _, i, j = heapq.heappop(open_)
                cells.append(int(rows[i]) * len(b) + int(columns[j]))
                for step in ((i + 1, j), (i, j + 1)):
                    if step not in seen and step[0] < len(a) and step[1] < len(b):
                        seen.add(step)
                        heapq.heappush(open_, (a[step[0]] + b[step[1]], *step))
            out.append(cells)
        return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _codebook(points: np.ndarray, size: int, random: np.random.Generator) -> np.ndarray:
    """Code words by k-means."""
    words = points[random.choice(len(points), size, replace=False)]
    for _ in range(12):
        own = ((words**2).sum(1) - 2 * points @ words.T).argmin(1)
        count = np.bincount(own, minlength=size)
        sums = np.zeros_like(words)
        np.add.at(sums, own, points)
        words = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], words)
    return words


def fit_index(sample: np.ndarray, rows: int, cosine: float, recall: float) -> Index:
    """Fit codebooks for so many ``rows`` and measure how far vectors must look."""
    random = np.random.default_rng(0)
    vectors = _unit(sample)
    half = vectors.shape[1] // 2
    size = int(np.clip(rows**0.5 / 8, 1, min(LARGEST_CODEBOOK, len(vectors))))
    index = Index(tuple(_codebook(h, size, random) for h in np.split(vectors, [half], axis=1)), 0.0)
    across = random.normal(size=vectors.shape)
    across -= (across * vectors).sum(1, keepdims=True) * vectors
    across /= np.maximum(np.linalg.norm(across, axis=1, keepdims=True), 1e-12)
    cells = index.homes(cosine * vectors + (1 - cosine**2) ** 0.5 * across)
    one, other = index.distances(vectors)
    at = np.arange(len(vectors))
    beyond = one[at, cells // size] + other[at, cells % size] - one.min(1) - other.min(1)
    return index._replace(reach=float(np.quantile(beyond, recall)) + 1e-9)


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _usable(vector: Column) -> Column:
    finite = F.forall(
        vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    )
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _met(distinct: DataFrame, index: Index, cosine: float) -> DataFrame:
    """``key, links, low``: links of each vector, and edges that connect all linked vectors."""
    kind = distinct.schema["vector"].dataType.simpleString()

    def place(batches):
        for batch in batches:
            vectors = _unit(_matrix(batch["vector"], batch.num_rows))
            homes, visits = index.homes(vectors), index.visits(vectors)
            counts = np.array([len(v) for v in visits])
            rows = np.concatenate([np.arange(len(homes)), np.repeat(np.arange(len(homes)), counts)])
            cells = np.concatenate([homes, *visits]).astype(np.int64)
            home = np.arange(len(rows)) < len(homes)
            for start in range(0, len(rows), 20_000):
                own = slice(start, start + 20_000)
                part = batch.take(pa.array(rows[own]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells[own]), pa.array(home[own]), pa.array(homes[rows[own]]), *part.columns],
                    names=["cell", "home", "lives", *part.schema.names],
                )

    schema = f"cell bigint, home boolean, lives bigint, key bigint, weight bigint, vector {kind}"
    placed = stored(distinct.select("key", "weight", "vector").mapInArrow(place, schema), "cells")
    sizes = placed.groupBy("cell").agg(
        F.ceil(F.count_if("home") / BLOCK).cast("int").alias("rows"),
        F.ceil(F.count_if(~F.col("home")) / BLOCK).cast("int").alias("columns"),
    )

    def dealt(own: str, home: bool) -> Column:
        """Its own block on one side, all blocks of the other side."""
        mine = F.array(F.pmod(F.xxhash64("key"), F.col(own)).cast("int"))
        return F.when(F.col("home") == home, mine).otherwise(F.sequence(F.lit(0), F.col(own) - 1))

    blocks = (
        placed.join(sizes.where("rows > 0 AND columns > 0"), "cell")
        .withColumn("row", F.explode(dealt("rows", True)))
        .withColumn("column", F.explode(dealt("columns", False)))
        .drop("rows", "columns")
    )

    def compare(table: pa.Table) -> pa.Table:
        home = table["home"].to_numpy()
        key, weight = table["key"].to_numpy(), table["weight"].to_numpy()
        vectors, lives = _unit(_matrix(table["vector"], len(key))), table["lives"].to_numpy()
        here, there = key[home], key[~home]
        near = (vectors[~home] @ vectors[home].T >= cosine) & (there[:, None] != here)
        linked = near.any(1)
        near, there = near[linked], there[linked]
        links = near @ weight[home]
        # A visitor counts its links itself; where the other end does not find it, it counts for both.
        alone = near & ~index.finds(vectors[home], lives[~home][linked]).T
        credit = weight[~home][linked] @ alone
        low = here.copy()
        while len(there):  # spread the smallest key along the links of this block
            reached = np.minimum(np.where(near, low, 2**63 - 1).min(1), there)
            new = np.minimum(low, np.where(near, reached[:, None], 2**63 - 1).min(0))
            if (new == low).all():
                break
            low = new
        moved = (low != here) | (credit > 0)
        reached = np.where(near, low, 2**63 - 1).min(1) if len(there) else there
        return pa.table(
            {
                "key": np.concatenate([there, here[moved]]),
                "links": np.concatenate([links, credit[moved]]),
                "low": np.concatenate([reached, low[moved]]),
            }
        )

    return blocks.groupBy("cell", "row", "column").applyInArrow(compare, "key bigint, links bigint, low bigint")


def _linked(usable: DataFrame, cosine: float, recall: float) -> DataFrame:
    """``key, n_links, component`` for vectors that all have the same length."""
    same = usable.groupBy("vector").agg(F.min("key").alias("key"), F.count("*").alias("weight"))
    distinct = stored(same, "vectors")
    sample = distinct.orderBy(F.xxhash64("key")).limit(FITTED_ROWS).select("vector").toArrow()
    index = fit_index(_matrix(sample["vector"], sample.num_rows), distinct.count(), cosine, recall)
    met = stored(_met(distinct, index, cosine), "links")
    links = met.groupBy("key").agg(F.sum("links").alias("links"))
    found = components(met.where("low != key").select("key", "low")).withColumnRenamed("node", "key")
    known = distinct.join(links, "key", "left").join(found, "key", "left").select(
        "vector", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "key").alias("component"),
    )
    return usable.join(known, "vector").select("key", "n_links", "component")


def near_embeddings(
    df: DataFrame, key: str, vector: str, cosine: float = 0.9, recall: float = 0.99
) -> DataFrame:
    """``key, n_links, component_id, kept`` for every row.

    ``key`` is an integer column, ``vector`` an array of float or double. Vectors are linked from
    ``cosine`` on; ``recall`` is the share of links exactly at it that the index finds, closer
    ones are found more surely. A component is all that links reach, named by its smallest key,
    whose vector is kept. Only vectors of the same length can be linked, and each length has an index
    of its own. Vectors that are null, zero or hold null or non-finite values link with nothing, and
    neither do rows without a key, which are kept. An empty table gives no rows. Other columns of
    ``df`` are ignored.
    """
    rows = df.select(F.col(key).cast("bigint").alias("key"), F.col(vector).alias("vector"))
    usable = rows.where(_usable(F.col("vector")) & F.col("key").isNotNull())
    plain = rows.select("key")
    groups = plain.where("false").select("key", F.lit(0).alias("n_links"), F.col("key").alias("component"))
    lengths = usable.select(F.size("vector").alias("n")).distinct().collect()  # a model gives one length
    for n in sorted(r["n"] for r in lengths):
        alike = usable.where(F.size("vector") == n)
        if n == 1:  # the index needs two halves; a zero changes no angle
            alike = alike.withColumn("vector", F.concat("vector", F.array(F.lit(0.0))))
        groups = groups.unionByName(_linked(alike, cosine, recall))
    component = F.coalesce("component", "key")
    return plain.join(groups.dropDuplicates(["key"]), "key", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("key"), F.lit(True)).alias("kept"),
    )
