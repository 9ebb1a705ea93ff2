"""Token ids in binary shard files with constant-time access by document key.

A shard holds the ids of many documents in key order, and behind them an index: a minimal
perfect hash sends each key to its own slot, where a fingerprint (to recognise foreign
keys) and the document's row are kept. Tasks write shards under names of their own and
report them in rows; the list of shards, written by Spark, names only those of tasks that
succeeded, so a repeated or lost task leaves no trace.

File layout, little-endian: ids (2 or 4 bytes each), keys (8 bytes), ends (8 bytes, in ids),
slots (fingerprint and row, 4 bytes each), one bit table for each level of the hash, then a
JSON footer with the sizes and its length in 8 bytes.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.llm.batches import slices
from costlens.llm.byte_bpe import encoder

SHARD_SCHEMA = "file string, first_key bigint, documents bigint, tokens bigint"


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key, another one for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Sends n distinct integers to 0..n-1, each to another number.

    Each level has a bit for two places per key. Keys alone at their place stay there, the
    others go to the next level; a key's number is the count of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._before = []
        total = 0
        for bits in levels:
            self._before.append(total + np.cumsum(bits) - bits)
            total += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            at = _mixed(keys, len(levels)) % np.uint64(2 * len(keys))
            uses = np.bincount(at.astype(np.int64), minlength=2 * len(keys))
            levels.append((uses == 1).astype(np.int64))
            keys = keys[uses[at] > 1]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for some keys that were not there when it was built."""
        out, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.levels, self._before)):
            at = _mixed(keys[open_], level) % np.uint64(len(bits))
            hit = bits[at] == 1
            out[open_[hit]] = before[at[hit]]
            open_ = open_[~hit]
        return out


class Document(NamedTuple):
    key: int | None
    start: int
    ids: np.ndarray


class Shard:
    """Reads one shard file; the index is loaded at once, ids only when asked for."""

    def __init__(self, uri: str):
        system, path = _open(uri)
        self._file = system.open_input_file(path)
        size = self._file.size()
        length = int.from_bytes(self._file.read_at(8, size - 8), "little")
        footer = json.loads(self._file.read_at(length, size - 8 - length))
        self.nulls, self._kind = footer["null_keys"], np.dtype(footer["ids"])
        at = footer["tokens"] * self._kind.itemsize

        def section(kind: str, count: int) -> np.ndarray:
            nonlocal at
            raw = self._file.read_at(count * np.dtype(kind).itemsize, at)
            at += len(raw)
            return np.frombuffer(raw, kind)

        self.keys, self._ends = (section("<i8", footer["documents"]) for _ in range(2))
        self._prints, self._rows = section("<u4", 2 * footer["slots"]).reshape(2, -1)
        self._hash = PerfectHash(
            [
                np.unpackbits(section("u1", (bits + 7) // 8), count=bits).astype(np.int64)
                for bits in footer["levels"]
            ]
        )

    def _document(self, row: int) -> Document:
        start = int(self._ends[row - 1]) if row else 0
        raw = self._file.read_at(
            (int(self._ends[row]) - start) * self._kind.itemsize, start * self._kind.itemsize
        )
        key = None if row < self.nulls else int(self.keys[row])
        return Document(key, start, np.frombuffer(raw, self._kind).astype("<u4"))

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """The first row of each key, -1 for keys that the shard does not hold."""
        slots = self._hash.slots(keys)
        rows = np.full(len(keys), -1)
        known = slots >= 0
        known[known] = self._prints[slots[known]] == _fingerprint(keys[known])
        rows[known] = self._rows[slots[known]]
        known[known] = self.keys[rows[known]] == keys[known]
        return np.where(known, rows, -1)

    def get(self, key: int) -> list[Document]:
        """The documents of a key: one, none, or several if the key was written repeatedly."""
        row, found = int(self.rows(np.array([key]))[0]), []
        while 0 <= row < len(self.keys) and self.keys[row] == key:
            found.append(self._document(row))
            row += 1
        return found

    def __iter__(self) -> Iterator[Document]:
        """All documents in file order: those without a key, then each key through the index."""
        yield from map(self._document, range(self.nulls))
        for key in np.unique(self.keys[self.nulls :]).tolist():
            yield from self.get(key)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, -1) >> np.uint64(32)).astype(np.uint32)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _finish(file, keys: list[int | None], ends: np.ndarray, kind: str) -> None:
    nulls = keys.count(None)
    numbers = np.array([k or 0 for k in keys], "<i8")
    own, rows = np.unique(numbers[nulls:], return_index=True)
    hashed = PerfectHash.build(own)
    slots = np.zeros((2, len(own)), "<u4")
    slots[:, hashed.slots(own)] = _fingerprint(own), rows + nulls
    footer = json.dumps(
        {
            "ids": kind, "tokens": int(ends[-1]), "documents": len(keys), "null_keys": nulls,
            "slots": len(own), "levels": [len(bits) for bits in hashed.levels],
        }
    ).encode()
    for part in (numbers, ends, slots, *(np.packbits(b.astype(bool)) for b in hashed.levels)):
        file.write(part.tobytes())
    file.write(footer + len(footer).to_bytes(8, "little"))


def write_shards(
    df: DataFrame, key: str, text: str, tokenizer: str, end_id: int, folder: str, id_bytes: int = 2
) -> DataFrame:
    """Write the ids of every text, each with ``end_id`` after it, in ascending key order.

    ``key`` is an integer column. Null keys come first, repeated keys stand side by side, and
    a null text is an empty one. ``id_bytes`` is 2 for vocabularies below 65,536 ids, else 4.
    ``folder`` is a URI that all executors reach. Returns the list of shards, also kept there.
    """
    ordered = (
        df.select(F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key")
    )
    kind = f"<u{id_bytes}"

    def write(batches):
        encode = encoder(tokenizer).encode
        keys, lengths, file, name = [], [], None, f"{folder}/ids-{uuid.uuid4().hex}.bin"
        for batch in slices(batches, "text"):
            if file is None:
                system, path = _open(name)
                system.create_dir(path.rpartition("/")[0])
                file = system.open_output_stream(path)
            keys += batch.column("key").to_pylist()
            for content in batch.column("text").to_pylist():
                ids = encode(content, end_id)
                file.write(ids.astype(kind).tobytes())
                lengths.append(len(ids))
        if file is not None:
            ends = np.cumsum(lengths, dtype="<i8")
            _finish(file, keys, ends, kind)
            file.close()
            first = [next((k for k in keys if k is not None), None) if None not in keys else None]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([name]), pa.array(first, pa.int64()),
                    pa.array([len(keys)]), pa.array([int(ends[-1])]),
                ],
                names=["file", "first_key", "documents", "tokens"],
            )

    ordered.mapInArrow(write, SHARD_SCHEMA).write.parquet(f"{folder}/shards")
    return read_shards(df.sparkSession, folder)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a folder with ``before``, the number of ids in all earlier shards."""
    earlier = Window.orderBy(F.col("first_key").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards")
    return shards.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_documents(shards: DataFrame) -> DataFrame:
    """``key, start, n_tokens, ids_crc32`` of every document, read back from the shard files."""

    def read(batches):
        for batch in batches:
            for name, before in zip(*(batch.column(c).to_pylist() for c in ("file", "before"))):
                found = [
                    (d.key, before + d.start, len(d.ids), zlib.crc32(d.ids.tobytes()))
                    for d in Shard(name)
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*found)],
                    names=["key", "start", "n_tokens", "ids_crc32"],
                )

    files = shards.select("file", "before").repartition(max(1, shards.count()), "file")
    return files.mapInArrow(read, "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
