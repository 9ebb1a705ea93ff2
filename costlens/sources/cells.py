"""Worksheet cell sources.

Cells arrive in yearly deliveries of two kinds: text ('alpha') and numeric
('nmrc'). A year may be delivered several times (an early partial file, later
amended full files, late re-deliveries of old years); the latest-landed file of
a year is its current content. The year comes from the file name, never from
the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens import catalog

KINDS = ("alpha", "nmrc")

_COMMON = [
    T.StructField("report_id", T.LongType()),
    T.StructField("worksheet", T.StringType()),
    T.StructField("line", T.IntegerType()),
    T.StructField("col", T.StringType()),
]
_TAIL = [
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
]
SCHEMAS = {
    "alpha": T.StructType(_COMMON + [T.StructField("value", T.StringType())] + _TAIL),
    "nmrc": T.StructType(_COMMON + [T.StructField("value", T.DoubleType())] + _TAIL),
}
TABLES = {"alpha": "cost_alpha", "nmrc": "cost_nmrc"}

# Upper bound on deliveries that are turned into a pushed-down scan filter; more
# deliveries than this fall back to a semi-join.
MAX_FILTER_DELIVERIES = 5000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_cell_table(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Raw cells of one kind with an explicit schema."""
    return spark.read.schema(SCHEMAS[kind]).parquet(table_path(folder, TABLES[kind]))


def year_from_file(file_name: Column) -> Column:
    """The four digits after ``hosp10_`` in the last path segment, any letter case."""
    last = F.substring_index(file_name, "/", -1)
    digits = F.regexp_extract(last, r"(?i)hosp10_(\d{4})", 1)
    return F.when(digits != "", digits.cast("int"))


def pad_left(c: Column, width: int, pad: str = "0") -> Column:
    """Left-pad to ``width`` only when shorter; ``lpad`` alone would truncate."""
    return F.when(F.length(c) < width, F.lpad(c, width, pad)).otherwise(c)


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def with_cell_keys(cells: DataFrame) -> DataFrame:
    """Add the year and pad the column code of raw cells.

    Cells that already carry ``year`` (see :func:`keep_deliveries`) are
    returned as they are.
    """
    if "year" in cells.columns:
        return cells
    return cells.withColumn("year", year_from_file(F.col("file_name"))).withColumn(
        "col", pad_left(F.col("col"), 5)
    )


def form_id(worksheet: Column, line: Column, col: Column) -> Column:
    return F.concat_ws(",", worksheet, line.cast("string"), col)


def place_of(field: catalog.Field) -> str:
    """The :func:`form_id` of a catalog field's cells."""
    return f"{field.worksheet},{field.line},{field.col}"


def typed_cells(alpha: DataFrame, nmrc: DataFrame) -> DataFrame:
    """Both kinds as one typed cell table (every input row kept)."""

    def shape(df: DataFrame, kind: str) -> DataFrame:
        df = with_cell_keys(df)
        text = F.col("value") if kind == "alpha" else F.lit(None).cast("string")
        num = nan_to_null(F.col("value")) if kind == "nmrc" else F.lit(None).cast("double")
        return df.select(
            F.lit(kind).alias("kind"),
            "report_id",
            "year",
            "worksheet",
            "line",
            "col",
            text.alias("text_value"),
            num.alias("num_value"),
            form_id(F.col("worksheet"), F.col("line"), F.col("col")).alias("form_id"),
            "file_name",
            "landed_at",
        )

    return shape(alpha, "alpha").unionByName(shape(nmrc, "nmrc"))


def deliveries(cells: DataFrame) -> DataFrame:
    """One row per delivered file: (year, file_name, landed_at, rows).

    Rows are grouped by (file_name, landed_at) first, a partial aggregate on
    two dictionary-encoded columns, and the year is read from the name once
    per file rather than once per cell.
    """
    per_file = cells.groupBy("file_name", "landed_at").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.select(year_from_file(F.col("file_name")).alias("year"), "file_name", "landed_at", "rows")


def latest_deliveries(cells: DataFrame) -> DataFrame:
    """Per year, the landed_at of its latest-landed delivery."""
    return (
        deliveries(cells)
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.max("landed_at").alias("landed_at"))
    )


def _ntz(value) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def keep_files(cells: DataFrame, files: list) -> DataFrame:
    """Keep the cells of the given delivered files, with ``year`` and a padded ``col``.

    ``files`` holds (file_name, landed_at, year) rows, one per delivered file,
    so it is small. Their landing times become an ``IN`` filter that reaches
    the Parquet scan, so superseded deliveries are skipped by row-group
    statistics, and the year comes from a broadcast join on (file_name,
    landed_at) instead of parsing every cell's file name. Past
    ``MAX_FILTER_DELIVERIES`` files the join is a shuffle join instead.
    """
    spark = cells.sparkSession
    schema = "file_name string, landed_at timestamp_ntz, year int"
    small = spark.createDataFrame([(r["file_name"], r["landed_at"], r["year"]) for r in files], schema)
    if len(files) > MAX_FILTER_DELIVERIES:
        keyed = cells.join(small, ["file_name", "landed_at"])
    else:
        times = sorted({r["landed_at"] for r in files if r["landed_at"] is not None})
        scan = cells.where(F.col("landed_at").isin([_ntz(t) for t in times]) if times else F.lit(False))
        keyed = scan.join(F.broadcast(small), ["file_name", "landed_at"])
    return keyed.withColumn("col", pad_left(F.col("col"), 5))


_FILES_SEEN: dict = {}


def _files_state(cells: DataFrame) -> tuple:
    """Number of input files and a checksum of their paths, sizes and modification times."""
    files = cells.sparkSession.read.format("binaryFile").load(cells.inputFiles())
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum(mark)).first())


def delivered_files(cells: DataFrame) -> list:
    """Every delivered file (year, file_name, landed_at, rows), collected: one row per file.

    The listing is remembered per plan and state of the input files, so the
    several report builds of one job scan the delivery columns once; a landed
    or rewritten file changes the state and forces a fresh listing.
    """
    key = (cells.semanticHash(), _files_state(cells))
    if key not in _FILES_SEEN:
        _FILES_SEEN[key] = deliveries(cells).collect()
    return _FILES_SEEN[key]


def keep_deliveries(cells: DataFrame, chosen: DataFrame) -> DataFrame:
    """Keep the cells whose (year, landed_at) is in ``chosen`` (see :func:`keep_files`)."""
    wanted = {(r["year"], r["landed_at"]) for r in chosen.select("year", "landed_at").collect()}
    files = [r for r in delivered_files(cells) if (r["year"], r["landed_at"]) in wanted]
    return keep_files(cells, files)


def latest_files(files: list) -> list:
    """The files of each year's latest-landed delivery."""
    newest: dict = {}
    for r in files:
        if r["year"] is not None and (r["year"] not in newest or r["landed_at"] > newest[r["year"]]):
            newest[r["year"]] = r["landed_at"]
    return [r for r in files if r["year"] is not None and newest[r["year"]] == r["landed_at"]]


def current_cells(cells: DataFrame) -> DataFrame:
    """Cells of each year's latest-landed delivery (one kind at a time)."""
    return keep_files(cells, latest_files(delivered_files(cells)))


def catalog_filter(cells: DataFrame, kind: str, fields=catalog.FIELDS) -> DataFrame:
    """Keep only cells at a catalog coordinate of ``kind``.

    The worksheet list is a plain ``IN`` filter on a stored column, so Parquet
    row groups without catalog worksheets are skipped at the scan.
    """
    chosen = catalog.fields_of(kind, fields)
    lines = sorted({f.line for f in chosen})
    return (
        cells.where(F.col("worksheet").isin(catalog.worksheets(kind, fields)))
        .where(F.col("line").isin(lines))
        .where(form_id(F.col("worksheet"), F.col("line"), F.col("col")).isin([place_of(f) for f in chosen]))
    )
