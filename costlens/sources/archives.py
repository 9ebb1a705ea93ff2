"""Landed cell files: yearly ZIP archives and plain CSV files.

Files are named ``hosp10_<year>_alpha.csv`` and ``hosp10_<year>_nmrc.csv`` (any letter case), plain or
as members of archives: headerless records of report id, worksheet, line, column and value. A record
that has another number of fields, or no number where one belongs, is no cell; it is kept as it came,
with the name of its file, so nothing is lost without a trace.

An archive cannot be split, and text values may hold line breaks, so each of these files is one task
that streams it in chunks. Plain numeric files, by far the largest, are split like any CSV table.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.sources.cells import pad_left

NAME = re.compile(r"hosp10_(\d{4})_(alpha|nmrc)\.csv$", re.IGNORECASE)
FIELDS = ("report_id", "worksheet", "line", "col", "value")
BLOCK_BYTES = 8 << 20  # also the longest record

_TEXT = ("archive", "file_name", "landed_at", *FIELDS, "rejected")
_TEXT_SCHEMA = ", ".join(f"{name} string" for name in _TEXT)


def open_file(path: str):
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _members(path: str) -> Iterator[tuple[str, io.BufferedIOBase]]:
    """The cell files in an archive, or the file itself."""
    with open_file(path) as raw:
        if not path.lower().endswith(".zip"):
            yield path, raw
            return
        with zipfile.ZipFile(raw) as archive:
            for name in archive.namelist():
                if NAME.search(name):
                    with archive.open(name) as member:
                        yield name, member


def _records(member: io.BufferedIOBase) -> Iterator[tuple[list[pa.Array], list[str]]]:
    """Blocks of a file: the columns of its records, and the records with another number of fields."""
    rejected: list[str] = []

    def set_aside(row: pa.csv.InvalidRow) -> str:
        rejected.append(",".join(next(csv.reader(io.StringIO(row.text, newline="")))))
        return "skip"

    start = member.read(1)
    if start:
        text = pa.string()
        blocks = pa.csv.open_csv(
            pa.PythonFile(_WholeLineEnds(start, member), "r"),
            pa.csv.ReadOptions(use_threads=False, block_size=BLOCK_BYTES, column_names=FIELDS),
            pa.csv.ParseOptions(newlines_in_values=True, invalid_row_handler=set_aside),
            pa.csv.ConvertOptions(column_types=dict.fromkeys(FIELDS, text), strings_can_be_null=False),
        )
        for block in blocks:
            yield block.columns, rejected[:]
            rejected.clear()
        if rejected:
            yield [pa.nulls(0, text)] * len(FIELDS), rejected


class _WholeLineEnds(io.RawIOBase):
    """A file whose first byte is read already, in blocks that never part a CR from its LF.

    The CSV reader drops an LF at the start of a block after a CR, also inside a quoted value.
    """

    def __init__(self, start: bytes, rest: io.BufferedIOBase):
        self.held, self.rest = start, rest

    def readable(self) -> bool:
        return True

    def read(self, size: int) -> bytes:
        block = self.held + self.rest.read(size - len(self.held))
        self.held = b"\r" if len(block) > 1 and block.endswith(b"\r") else b""
        return block[: len(block) - len(self.held)]


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text = pa.string()
    for batch in batches:
        for path, landed_at in zip(*(batch.column(c).to_pylist() for c in ("path", "landed_at"))):
            for name, member in _members(path):
                source = [pa.scalar(value, text) for value in (path, name, landed_at)]
                for columns, rejected in _records(member):
                    for fields, aside in (
                        (columns, pa.nulls(len(columns[0]), text)),
                        ([pa.nulls(len(rejected), text)] * len(FIELDS), pa.array(rejected, text)),
                    ):
                        if len(aside):
                            origin = [pa.repeat(value, len(aside)) for value in source]
                            yield pa.RecordBatch.from_arrays([*origin, *fields, aside], names=list(_TEXT))


def _landing_time(path: Column, modified: Column) -> Column:
    """From a folder named like ``20240411T062000`` above the file, else when the file was written."""
    stamp = F.try_to_timestamp(F.regexp_extract(path, r"/(\d{8}T\d{6})/", 1), F.lit("yyyyMMdd'T'HHmmss"))
    return F.coalesce(stamp, modified).cast("timestamp_ntz").cast("string")


def read_records(spark: SparkSession, path: str, glob: str = "*.{zip,ZIP,Zip,csv,CSV,Csv}") -> DataFrame:
    """Every record of the landed files under ``path``, cells and rejected ones.

    Columns: ``archive`` (the file), ``file_name`` (the member of an archive, else the file), ``kind``,
    ``year``, ``landed_at``, the five fields (values stay text, column codes get five digits) and
    ``rejected``, the record as it came where it is no cell, else null.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    files = listing.load(path).select("path", _landing_time(F.col("path"), F.col("modificationTime")).alias("landed_at"))
    # One row for each yearly delivery.
    found = [r for r in files.collect() if r["path"].lower().endswith(".zip") or NAME.search(r["path"])]
    split = [r["path"] for r in found if r["path"].lower().endswith("_nmrc.csv")]
    whole = [tuple(r) for r in found if r["path"] not in set(split)]
    one_each = spark.sparkContext.parallelize(whole, max(1, len(whole)))
    records = spark.createDataFrame(one_each, "path string, landed_at string").mapInArrow(_read_files, _TEXT_SCHEMA)
    if split:
        schema = ", ".join(f"{name} string" for name in (*FIELDS, "rejected"))
        reader = spark.read.schema(schema).option("columnNameOfCorruptRecord", "rejected").option("escape", '"')
        plain = reader.csv(split)
        file, modified = F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")
        records = records.unionByName(plain.select(
            file.alias("archive"), file.alias("file_name"), _landing_time(file, modified).alias("landed_at"),
            *FIELDS, "rejected",
        ))
    number, line = F.expr("try_cast(report_id AS bigint)"), F.expr("try_cast(line AS int)")
    as_it_came = F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in FIELDS])
    rejected = F.coalesce("rejected", F.when(number.isNull() | line.isNull(), as_it_came))
    name = F.lower("file_name")
    return records.select(
        "archive", "file_name", F.regexp_extract(name, r"_(alpha|nmrc)\.csv$", 1).alias("kind"),
        F.regexp_extract(name, r"hosp10_(\d{4})_\w+\.csv$", 1).cast("int").alias("year"),
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"), number.alias("report_id"), "worksheet",
        line.alias("line"), pad_left(F.col("col"), 5).alias("col"), "value", rejected.alias("rejected"),
    )


def read_cell_archives(spark: SparkSession, path: str, glob: str = "*.[zZ][iI][pP]") -> DataFrame:
    """Raw cells from every CSV member of the ZIP archives under ``path``, without rejected records."""
    return read_records(spark, path, glob).where(F.col("rejected").isNull()).drop("rejected", "landed_at")
