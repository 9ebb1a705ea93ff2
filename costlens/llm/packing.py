"""Packing token pieces into sequences of fixed length with little unused room.

Minimum bin slack: each sequence starts with the longest piece left, and a subset-sum
table over the lengths still available fills the rest as far as any combination can.
Only lengths matter, so the plan is made from their counts (as many as a sequence is
long, whatever the size of the input), and a combination is used as often as the
counts allow. Pieces then take their places by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.batches import map_texts
from costlens.llm.byte_bpe import encoder
from costlens.llm.scratch import stored

RANKED_ROWS = 20_000  # rows of one length that one window group ranks, on average


class Places(NamedTuple):
    """Where pieces of one length with ranks from ``rank`` on go, ``copies`` in each sequence."""

    length: int
    rank: int
    copies: int
    sequence: int
    offset: int


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to ``room``.

    Bit s of a set says that the sum s can be reached. Of equal sums the one with longer
    pieces wins, so short ones stay for later sequences.
    """
    lengths = sorted(length for length, count in counts.items() if count and length <= room)
    mask, reach = (1 << (room + 1)) - 1, [1]
    for length in lengths:
        sums, copies, step = reach[-1], min(counts[length], room // length), 1
        while copies:
            step = min(step, copies)
            sums |= sums << (length * step) & mask
            copies -= step
            step *= 2
        reach.append(sums)
    left, chosen = reach[-1].bit_length() - 1, {}
    for length, shorter in zip(reversed(lengths), reversed(reach[:-1])):
        most = min(counts[length], left // length)
        copies = next((k for k in range(most, -1, -1) if shorter >> (left - k * length) & 1), 0)
        if copies:
            chosen[length] = copies
            left -= copies * length
    return chosen


def plan(counts: dict[int, int], size: int) -> list[Places]:
    """Places for all pieces, given how many there are of each length from 1 to ``size``."""
    counts, taken, sequence, places = dict(counts), {}, 0, []
    while longest := max((n for n, c in counts.items() if c), default=0):
        counts[longest] -= 1
        combination = fullest(counts, size - longest)
        counts[longest] += 1
        combination[longest] = combination.get(longest, 0) + 1
        times = min(counts[n] // k for n, k in combination.items())
        offset = 0
        for length, copies in sorted(combination.items(), reverse=True):
            rank = taken.get(length, 0)
            places.append(Places(length, rank, copies, sequence, offset))
            taken[length] = rank + times * copies
            counts[length] -= times * copies
            offset += copies * length
        sequence += times
    return places


def cut(df: DataFrame, key: str, text: str, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """The pieces of each document: only documents above ``size`` tokens are cut, from their end."""

    def make():
        encode = encoder(tokenizer).encode

        def pieces(keys, texts):
            rows = {"key": [], "piece": [], "start": [], "length": [], "ids_crc32": []}
            for document, content in zip(keys, texts):
                ids = encode(content, end_id)
                ends = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                for number, end in enumerate(ends):
                    start = max(0, end - size) if number else 0
                    rows["key"].append(document)
                    rows["piece"].append(number)
                    rows["start"].append(start)
                    rows["length"].append(end - start)
                    rows["ids_crc32"].append(zlib.crc32(ids[start:end].tobytes()))
            return rows

        return pieces

    kind = df.schema[key].dataType.simpleString()
    schema = f"key {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return map_texts(df, key, text, make, schema).withColumnRenamed("key", key)


def pack(pieces: DataFrame, length: str, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose ``length`` is between 1 and ``size``.

    ``pieces`` must give the same rows each time it is read (a written table does).
    """
    names = pieces.columns
    rows = pieces.count()
    parts = rows // RANKED_ROWS + 1
    spread = pieces.withColumn("_part", F.pmod(F.xxhash64(*names), F.lit(parts)))
    sizes = spread.groupBy(F.col(length).alias("_length"), "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored(sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))), "sizes")
    counts = sizes.groupBy("_length").agg(F.sum("_n")).collect()  # at most ``size`` rows
    places = sorted(plan({n: c for n, c in counts}, size))
    table = np.array(places, np.int64).reshape(-1, 5)

    within = Window.partitionBy(length, "_part").orderBy(*names)
    ranked = (
        spread.withColumn("_row", F.row_number().over(within) - 1)
        .join(sizes, (F.col(length) == F.col("_length")) & (spread["_part"] == sizes["_part"]))
        .select(*names, (F.col("_before") + F.col("_row")).alias("_rank"))
    )

    def place(batches):
        base = int(table[:, 1].max(initial=0)) + rows + 1
        starts = table[:, 0].astype(object) * base + table[:, 1] if len(table) else table[:, 0]
        starts = np.array(starts, np.int64)
        for batch in batches:
            lengths = batch.column(length).to_numpy()
            ranks = batch.column("_rank").to_numpy()
            at = table[np.searchsorted(starts, lengths * base + ranks, "right") - 1]
            turn, slot = np.divmod(ranks - at[:, 1], at[:, 2])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(n) for n in names),
                    pa.array(at[:, 3] + turn, pa.int64()),
                    pa.array(at[:, 4] + slot * lengths, pa.int64()),
                ],
                names=[*names, "sequence_id", "offset"],
            )

    kinds = ", ".join(f"`{n}` {kind}" for n, kind in pieces.dtypes)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id bigint, offset bigint")


def pack_documents(
    df: DataFrame, key: str, text: str, tokenizer: str, end_id: int, size: int = 1024
) -> DataFrame:
    """Tokenize whole documents, cut the long ones and pack all pieces into sequences.

    Returns ``key, piece, start, length, ids_crc32, sequence_id, offset``. A null or empty text
    is one piece with the end id alone; repeated rows are packed once each; an empty table
    gives no rows; other columns of ``df`` are ignored.
    """
    return pack(stored(cut(df, key, text, tokenizer, end_id, size), "pieces"), "length", size)
