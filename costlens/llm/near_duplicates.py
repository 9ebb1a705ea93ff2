"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

Many universal hash functions give each document a signature of minima; documents that
agree in a whole band of it share a bucket. Equal sets count once. Comparing all members
of a bucket would be quadratic in a group of copies, so first each is compared with the
member that shares most buckets with others, usually the original. Only members that are
still in different components afterwards are compared with each other, in blocks: by
signature, then by the lowest hashes of their sets, which are the whole set of most documents.
Each pair that still looks similar enough is confirmed on the sets themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from costlens.llm.batches import map_texts
from costlens.llm.components import components
from costlens.llm.scratch import stored

WORDS = 5
SIMILAR = 80  # per cent of the union that two sets share at least
BANDS, ROWS = 40, 6  # misses a pair at the threshold once in 200,000 times
LIKELY = 0.65  # signature agreement below this means less than SIMILAR, by five deviations
LOWEST = 512  # lowest hashes of a set that are kept as a sample of it
LIKELY_LOWEST = 0.7  # agreement of such samples below this means less than SIMILAR, by five deviations
FILTER_WORDS = 2**20
BLOCK = 1_000  # bucket members on either side of one comparison

_random = np.random.default_rng(20_011)
_FACTORS = _random.integers(2**31, size=BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_ADDED = _random.integers(2**32, size=BANDS * ROWS, dtype=np.uint32)
_PLACES = _random.integers(2**63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
del _random


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of so many words; a shorter text is one run.

    Words are separated by ASCII white space, and A-Z count as a-z.
    """
    hashes = np.array([xxh3_64_intdigest(w) for w in text.encode().lower().split()], np.uint64)
    size = min(words, len(hashes))
    if not size:
        return hashes
    runs = np.lib.stride_tricks.sliding_window_view(hashes, size)
    return np.unique(_mixed(runs @ _PLACES[:size] + np.uint64(size)))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    low = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 256):  # blocks that stay in the processor's cache
        values = short[start : start + 256, None] * _FACTORS + _ADDED
        np.minimum(low, values.min(0), out=low)
    return low


def _signed(df: DataFrame, key: str, text: str, words: int) -> DataFrame:
    def make():
        def sign(keys, texts):
            sets = [shingles(t, words) for t in texts]
            low = np.array([minima(s) for s in sets])
            bands = _mixed(
                low.reshape(-1, BANDS, ROWS).astype(np.uint64) @ _PLACES[:ROWS]
                + _PLACES[ROWS] * np.arange(BANDS, dtype=np.uint64)
            ).view(np.int64)
            return {
                "key": keys,
                "size": [len(s) for s in sets],
                "content": [xxh3_128_digest(s.tobytes()) for s in sets],
                "bands": list(bands),
                "signature": [row.tobytes() for row in low.astype(np.uint8)],
            }

        return sign

    schema = "key bigint, size bigint, content binary, bands array<bigint>, signature binary"
    return map_texts(df, key, text, make, schema)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    one, other = (sets.select(F.col("key").alias(k), F.col("hashes").alias(f"set_{k}")) for k in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return pairs.join(one, "a").join(other, "b").where(100 * shared >= SIMILAR * union).select("a", "b")


def _towards_hubs(shared: DataFrame) -> DataFrame:
    """Each bucket member with the member of the bucket that shares most buckets with others."""
    reach = shared.groupBy("key").agg(F.sum("members").alias("reach"))
    known = shared.join(reach, "key")
    hubs = known.groupBy("band").agg(F.max(F.struct("reach", -F.col("key"))).alias("hub"))
    hubs = hubs.select("band", (-F.col("hub.col2")).alias("hub"))
    pairs = shared.join(hubs, "band").where("key != hub")
    return pairs.select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).distinct()


class _Samples:
    """The lowest hashes of many sets, to compare one set with others at once."""

    def __init__(self, lowest: list[bytes]):
        rows = [np.frombuffer(b, np.uint32) for b in lowest]
        self._length = np.array([len(r) for r in rows])
        self._rows = np.full((len(rows), self._length.max(initial=1)), 2**32 - 1, np.uint32)
        for row, values in zip(self._rows, rows):
            row[: len(values)] = values
        self._whole = self._length < LOWEST
        # Up to this value a sample holds all of its set.
        self._known = np.where(self._whole, 2**32 - 2, self._rows[:, -1])

    def alike(self, one: int, others: np.ndarray) -> np.ndarray:
        """Which others may be similar to one; two hashes that fall together don't rule a pair out."""
        own, rows = self._rows[one, : self._length[one]], self._rows[others]
        known = np.minimum(self._known[one], self._known[others])
        inside = rows <= known[:, None]
        at = np.minimum(np.searchsorted(own, rows), len(own) - 1)
        shared = ((own[at] == rows) & inside).sum(1)
        union = inside.sum(1) + np.searchsorted(own, known, "right") - shared
        whole = self._whole[one] & self._whole[others]
        return shared + 1 >= np.where(whole, SIMILAR / 100, LIKELY_LOWEST) * (union - 1)


def _across(shared: DataFrame, signed: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of one bucket but different components whose signatures and samples look similar.

    All members of a bucket are dealt into columns; those outside its largest component are also
    dealt into rows, and each meets every column. A task gets one row and one column at a time,
    so each pair meets and no task gets a whole bucket.
    """
    members = shared.join(groups, shared["key"] == groups["node"], "left").select(
        "band", "key", F.coalesce("component", "key").alias("component")
    )
    by_component = members.groupBy("band", "component").agg(F.count("*").alias("n"))
    open_ = by_component.groupBy("band").agg(
        F.sum("n").alias("total"), F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("main")
    )
    columns = F.ceil(F.col("total") / BLOCK).cast("int")
    rows = F.ceil((F.col("total") - F.col("main.n")) / BLOCK).cast("int")
    open_ = open_.where("parts > 1").select(
        "band", F.col("main.component").alias("main"), columns.alias("columns"), rows.alias("rows")
    )
    column, row = F.col("own_column"), F.col("own_row")
    down = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: F.struct(r.alias("row"), column.alias("column")))
    along = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: F.struct(row.alias("row"), c.alias("column")))
    dealt = (
        members.join(open_, "band")
        .withColumn("own_column", F.pmod(F.xxhash64("key"), F.col("columns")).cast("int"))
        .withColumn("own_row", F.pmod(F.xxhash64("key", F.lit("row")), F.col("rows")).cast("int"))
        .withColumn("outside", F.col("component") != F.col("main"))
        .withColumn("block", F.explode(F.when(F.col("outside"), F.array_union(down, along)).otherwise(down)))
        .select(
            "band", "block.row", "block.column", "key", "component",
            (F.col("outside") & (F.col("block.row") == row)).alias("visits"),
            (F.col("block.column") == column).alias("home"),
        )
        .join(signed.select("key", "size", "signature"), "key")
        .join(sets.select("key", "lowest"), "key")
    )

    def compare(table: pa.Table) -> pa.Table:
        key, component, size = (table[c].to_numpy() for c in ("key", "component", "size"))
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8)
        signature = signature.reshape(len(key), -1)
        samples = _Samples(table["lowest"].to_pylist())
        home = np.flatnonzero(table["home"].to_numpy(zero_copy_only=False))
        found = []
        for one in np.flatnonzero(table["visits"].to_numpy(zero_copy_only=False)):
            near = home[component[home] != component[one]]
            low, high = np.minimum(size[near], size[one]), np.maximum(size[near], size[one])
            near = near[100 * low >= SIMILAR * high]
            near = near[(signature[near] == signature[one]).mean(1) >= LIKELY]
            near = near[samples.alike(one, near)]
            found.append(np.stack([np.minimum(key[near], key[one]), np.maximum(key[near], key[one])]))
        a, b = np.unique(np.hstack(found), axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("band", "row", "column").applyInArrow(compare, "a bigint, b bigint").distinct()


def _marked(documents: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Add ``_marked``: true if the key is in ``keys`` and for few others, found without moving any text.

    A table of ``FILTER_WORDS`` words of 64 bits at most, whatever the number of keys, goes to all tasks.
    """

    def word(c: str) -> Column:
        return F.expr(f"CAST(pmod(xxhash64({c}), {FILTER_WORDS}) AS INT)")

    def bit(c: str) -> str:
        return f"CAST(pmod(xxhash64({c}, 'bit'), 64) AS INT)"

    marks = keys.groupBy(word("key").alias("_word")).agg(F.expr(f"bit_or(shiftleft(1L, {bit('key')}))").alias("_bits"))
    looked = documents.withColumn("_word", word(f"`{key}`")).join(F.broadcast(marks), "_word", "left")
    hit = F.expr(f"coalesce(bit_get(_bits, {bit(f'`{key}`')}) = 1, false)")
    return looked.select(*documents.columns, hit.alias("_marked"))


def keep_distinct(df: DataFrame, key: str, groups: DataFrame) -> DataFrame:
    """The rows of ``df``, all columns included, that ``groups`` (see :func:`near_duplicates`) keeps.

    Only rows that are probably dropped take part in the join.
    """
    dropped = stored(groups.where("NOT kept").select(key).distinct(), "dropped")
    marked = _marked(df, key, dropped.select(F.col(key).alias("key")))
    probable = marked.where("_marked").join(dropped, key, "left_anti").select(*df.columns)
    return marked.where("NOT _marked").select(*df.columns).unionByName(probable)


def near_duplicates(df: DataFrame, key: str, text: str, words: int = WORDS) -> DataFrame:
    """``key, n_shingles, component_id, kept`` for every row.

    ``key`` is an integer column. Two documents are linked if their sets of runs of ``words``
    words share ``SIMILAR`` per cent of their union; a component is all that links reach, named
    by its smallest key, whose document is kept. Documents without words (null and empty texts)
    are linked with nothing. Rows with the same key are one document in one component; rows
    without a key form no component and are kept. Other columns of ``df`` are ignored.
    """
    documents = df.withColumn(key, F.col(key).cast("bigint"))
    signed = stored(_signed(documents, key, text, words), "signatures")
    filled = signed.where("size > 0 AND key IS NOT NULL")
    # Written on its own, so that the join can split a content with very many copies.
    same = stored(filled.groupBy("content").agg(F.min("key").alias("first")), "contents")
    same = stored(filled.select("key", "content").join(same, "content").select("key", "first"), "same")
    firsts = same.where("key = first").select("key").distinct()
    distinct = filled.join(firsts, "key", "left_semi")

    members = distinct.select("key", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(members.join(crowded, "band"), "buckets")

    def make():
        def hashed(keys, texts):
            sets = [shingles(t, words) for t in texts]
            lowest = [(s[:LOWEST] >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets]
            return {"key": keys, "hashes": [s.view("i8") for s in sets], "lowest": lowest}

        return hashed

    involved = _marked(documents, key, shared.select("key")).where("_marked")
    sets = stored(map_texts(involved, key, text, make, "key bigint, hashes array<bigint>, lowest binary"), "sets")

    links = stored(_confirmed(_towards_hubs(shared), sets), "hub-links")
    rest = _confirmed(_across(shared, distinct, sets, components(links)), sets)
    copies = same.where("key != first").toDF("a", "b")
    groups = components(links.unionByName(rest).unionByName(copies))
    component = F.coalesce("component", "key")
    return signed.join(groups, signed["key"] == groups["node"], "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("key"), F.lit(True)).alias("kept"),
    )
