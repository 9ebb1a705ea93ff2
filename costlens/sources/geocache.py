"""Whole-file JSON geocode caches.

Older tools kept their cache as one JSON object per file, in one of two
shapes: keyed by facility (``"CCN::<id>": {"query", "lat", "lon", ...}``) or
keyed by lower-case address (``"<address>": [lat, lon]`` or ``null`` after a
failed lookup). A folder may hold many such files; each file is one task that
reads it entry by entry, so its size does not matter.
"""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions import ids
from costlens.sources.archives import open_file

CCN_PREFIX = "CCN::"
CHUNK_CHARS = 1 << 20
BATCH_CHARS = 1 << 22

_SPACE = re.compile(r"[ \t\r\n]*")
_scan = json.JSONDecoder().raw_decode


def entries(text: io.TextIOBase) -> Iterator[tuple[str, str]]:
    """Each key of a JSON object with its value as JSON text, read piece by piece."""
    buffer, at, ended = "", 0, False

    def sign(expected: str) -> str:
        """The next character that is no space, which must be one of those expected."""
        nonlocal at
        at = _SPACE.match(buffer, at).end()
        found = buffer[at : at + 1]
        if not found or found not in expected:
            raise json.JSONDecodeError(f"expected one of {expected}", buffer, at)
        at += 1
        return found

    before, size = "{", CHUNK_CHARS
    while True:
        start = at
        try:
            if before and sign(before) == "}":
                break
            if before == "{" and buffer[_SPACE.match(buffer, at).end() :][:1] == "}":
                before = "}"
                continue
            key, at = _scan(buffer, _SPACE.match(buffer, at).end())
            sign(":")
            first = _SPACE.match(buffer, at).end()
            _, at = _scan(buffer, first)
            if at == len(buffer):  # a number may go on
                raise json.JSONDecodeError("unfinished", buffer, at)
            if not isinstance(key, str):
                raise ValueError("a key is no text")
            value = buffer[first:at]
        except json.JSONDecodeError:
            more = "" if ended else text.read(size)
            if not more:
                raise
            size = max(size, len(buffer))  # so that a long value is not scanned many times
            buffer, at = buffer[start:] + more, 0
            continue
        yield key, value
        before = ",}"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(file: str, rows: list) -> pa.RecordBatch:
        keys, values = zip(*rows)
        columns = [[file] * len(rows), keys, values]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=["file", "key", "value"])

    for files in batches:
        for file in files.column("file").to_pylist():
            rows, size = [], 0
            with open_file(file) as raw, io.TextIOWrapper(raw, encoding="utf-8") as text:
                for key, value in entries(text):
                    rows.append((key, value))
                    size += len(key) + len(value)
                    if size > BATCH_CHARS:
                        yield batch(file, rows)
                        rows, size = [], 0
            if rows:
                yield batch(file, rows)


def read_geocode_cache(spark: SparkSession, path: str) -> DataFrame:
    """Cache entries as rows: key kind, facility or address, and coordinates.

    Rows: ``kind`` ('ccn' or 'address'), ``ccn`` (normalized, for facility
    keys), ``address`` (the record's query for facility keys, the key itself
    for address keys), ``latitude``, ``longitude`` (null after a failed
    lookup) and ``file``. A file that is not a valid JSON object is an error.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = [(r["path"],) for r in listing.select("path").collect()]
    one_each = spark.sparkContext.parallelize(files, max(1, len(files)))
    found = spark.createDataFrame(one_each, "file string").mapInArrow(_read, "file string, key string, value string")
    rows = found.select("file", "key", F.parse_json("value").alias("val"))
    is_ccn = F.startswith(F.col("key"), F.lit(CCN_PREFIX))
    raw_ccn = F.substring(F.col("key"), len(CCN_PREFIX) + 1, 1 << 20)
    lat = F.when(is_ccn, F.try_variant_get("val", "$.lat", "double")).otherwise(
        F.try_variant_get("val", "$[0]", "double")
    )
    lon = F.when(is_ccn, F.try_variant_get("val", "$.lon", "double")).otherwise(
        F.try_variant_get("val", "$[1]", "double")
    )
    return rows.select(
        F.when(is_ccn, F.lit("ccn")).otherwise(F.lit("address")).alias("kind"),
        F.when(is_ccn, ids.normalize_ccn(raw_ccn)).alias("ccn"),
        F.when(is_ccn, F.try_variant_get("val", "$.query", "string")).otherwise(F.col("key")).alias("address"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        "file",
    )
