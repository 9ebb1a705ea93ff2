"""Documents with the same text, found by counting quotient filters and verified byte by byte.

Each partition puts the 64-bit fingerprints of its texts into a counting quotient filter: the high
bits of a fingerprint (the quotient) name a run, the low bits (the remainder) are kept in the run
in order, each with its count. Filters merge without loss by walking their remainders in order, so
the merged filter knows how often each fingerprint occurs in the corpus. Texts whose fingerprint
counts one are unique; only the others are compared as bytes.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from costlens.llm.batches import map_texts
from costlens.llm.scratch import stored

RANGE_ROWS = 1 << 20  # fingerprints that one merge takes, on average
LEAST_RANGES = 64


class QuotientFilter(NamedTuple):
    """A counting quotient filter of fingerprints below ``2**bits``, built full.

    ``occupied`` has a bit for each quotient that has a run; ``ends`` has one for each remainder,
    set on the last of its run. ``counts`` belongs to the remainders.
    """

    bits: int
    occupied: np.ndarray
    ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> QuotientFilter:
        """A filter of increasing, distinct fingerprints with their counts."""
        quotients = min(bits, max(1, len(fingerprints)).bit_length())
        low = np.uint64(bits - quotients)
        runs = (fingerprints >> low).astype(np.int64)
        occupied = np.zeros(1 << quotients, bool)
        occupied[runs] = True
        ends = np.append(runs[1:] != runs[:-1], True)[: len(runs)]
        return cls(bits, occupied, ends, fingerprints & ((np.uint64(1) << low) - np.uint64(1)), counts)

    def fingerprints(self) -> np.ndarray:
        """All fingerprints in order: those of a run share the quotient that its bit stands for."""
        run = np.cumsum(self.ends) - self.ends
        quotients = np.flatnonzero(self.occupied).astype(np.uint64)[run]
        low = np.uint64(self.bits + 1 - len(self.occupied).bit_length())
        return quotients << low | self.remainders

    @classmethod
    def merged(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        """One filter with the summed counts of all; nothing is lost, whatever their sizes."""
        every = np.concatenate([f.fingerprints() for f in filters])
        order = np.argsort(every, kind="stable")  # joins sorted stretches
        every, counts = every[order], np.concatenate([f.counts for f in filters])[order]
        first = np.flatnonzero(np.append(True, every[1:] != every[:-1])[: len(every)])
        return cls.of(every[first], np.add.reduceat(counts, first) if len(first) else counts, filters[0].bits)

    def packed(self) -> dict[str, bytes]:
        return {
            "occupied": np.packbits(self.occupied).tobytes(), "ends": np.packbits(self.ends).tobytes(),
            "remainders": self.remainders.tobytes(), "counts": self.counts.tobytes(),
        }

    @classmethod
    def unpacked(cls, bits: int, occupied: bytes, ends: bytes, remainders: bytes, counts: bytes) -> QuotientFilter:
        remainders, counts = np.frombuffer(remainders, np.uint64), np.frombuffer(counts, np.int64)
        quotients = 1 << min(bits, max(1, len(remainders)).bit_length())
        return cls(
            bits, np.unpackbits(np.frombuffer(occupied, "u1"), count=quotients).astype(bool),
            np.unpackbits(np.frombuffer(ends, "u1"), count=len(remainders)).astype(bool), remainders, counts,
        )


def _normalised(text: str) -> bytes:
    """The text in UTF-8 with A-Z as a-z; other letters stay."""
    return text.encode().lower()


def _fingerprint(raw: bytes) -> int:
    return xxh3_64_intdigest(raw) - 2**63


def repeated_fingerprints(marks: DataFrame) -> DataFrame:
    """``fingerprint, count`` for every value that the column ``fingerprint`` holds more than once."""
    ranges = max(LEAST_RANGES, marks.count() // RANGE_ROWS)
    range_bits = (ranges - 1).bit_length()
    bits = 64 - range_bits
    names = ["part", "occupied", "ends", "remainders", "counts"]

    def build(batches):
        values = [b.column(0).to_numpy() for b in batches]
        if not values:
            return
        found, counts = np.unique(np.concatenate(values), return_counts=True)
        found = (found ^ np.int64(-(2**63))).view(np.uint64)  # signed order becomes unsigned order
        parts = (found >> np.uint64(bits)).astype(np.int64)
        present, starts = np.unique(parts, return_index=True)
        inside = found & ((np.uint64(1) << np.uint64(bits)) - np.uint64(1))
        for part, f, c in zip(present, np.split(inside, starts[1:]), np.split(counts, starts[1:])):
            row = {"part": int(part), **QuotientFilter.of(f, c, bits).packed()}
            yield pa.RecordBatch.from_pylist([row])

    def merge(table: pa.Table) -> pa.Table:
        rows = table.select(names[1:]).to_pylist()
        whole = QuotientFilter.merged([QuotientFilter.unpacked(bits, **row) for row in rows])
        often = whole.counts > 1
        found = whole.fingerprints()[often] | np.uint64(table["part"][0].as_py()) << np.uint64(bits)
        return pa.table({"fingerprint": found.view(np.int64) ^ np.int64(-(2**63)), "count": whole.counts[often]})

    filters = marks.select("fingerprint").mapInArrow(
        build, "part bigint, occupied binary, ends binary, remainders binary, counts binary"
    )
    return filters.groupBy("part").applyInArrow(merge, "fingerprint bigint, count bigint")


def exact_duplicates(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key, keep_id, group_size, kept, text_sha256`` for every row.

    Texts are equal if their bytes are, A-Z counted as a-z; null is the empty text. Of equal texts
    the row with the largest key is kept, rows that repeat this key too. Rows without a key are
    members of their group like others; a group without any key keeps all its rows. An empty
    table gives no rows; other columns of ``df`` are ignored.
    """
    kind = df.schema[key].dataType.simpleString()

    def marking():
        def mark(keys, texts):
            raw = [_normalised(t) for t in texts]
            return {
                "key": keys, "fingerprint": [_fingerprint(r) for r in raw],
                "digest": [hashlib.sha256(r).digest() for r in raw],
            }

        return mark

    def reading():
        def read(keys, texts):
            raw = [_normalised(t) for t in texts]
            return {"key": keys, "fingerprint": [_fingerprint(r) for r in raw], "bytes": raw}

        return read

    marks = stored(map_texts(df, key, text, marking, f"key {kind}, fingerprint bigint, digest binary"), "marks")
    repeated = stored(repeated_fingerprints(marks), "repeated")
    # Grouping by the bytes themselves compares them; tasks first join the equal texts they hold.
    texts = map_texts(df, key, text, reading, f"key {kind}, fingerprint bigint, bytes binary")
    equal = texts.join(repeated, "fingerprint", "left_semi").groupBy("bytes").agg(
        F.max("key").alias("keep"), F.count("*").alias("size")
    )
    equal = equal.select(F.unhex(F.sha2("bytes", 256)).alias("digest"), "keep", "size")
    groups = stored(equal.where("size > 1"), "equal-texts")
    keep = F.coalesce("keep", "key")
    return marks.join(groups, "digest", "left").select(
        F.col("key").alias(key), keep.alias("keep_id"), F.coalesce("size", F.lit(1)).alias("group_size"),
        keep.eqNullSafe(F.col("key")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )
