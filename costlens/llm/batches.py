"""Arrow batches of whole texts, bounded by bytes and not only by rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_CHARS = 4_000_000


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``BATCH_CHARS`` bytes, one row at least."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).to_pylist()
        start = size = 0
        for row, length in enumerate(lengths):
            if size and size + (length or 0) > BATCH_CHARS:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def map_texts(
    df: DataFrame, key: str, text: str | Column, make: Callable[[], Callable], schema: str
) -> DataFrame:
    """Apply a function to the keys and texts of ``df``, batch by batch.

    ``make`` runs once in each task and returns ``f(keys, texts) -> dict of columns``.
    ``keys`` is a list of whatever ``key`` holds; a null text arrives as an empty string.
    Columns of ``df`` other than these two never leave the JVM.
    """
    text = F.col(text) if isinstance(text, str) else text
    source = df.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    arrow = pa.schema(_arrow_fields(df, schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in slices(batches, "text"):
            columns = apply(batch.column("key").to_pylist(), batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) for f in arrow], schema=arrow
            )

    return source.mapInArrow(run, schema)


def _arrow_fields(df: DataFrame, schema: str) -> list[pa.Field]:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return list(to_arrow_schema(StructType.fromDDL(schema)))


def filter_texts(df: DataFrame, text: str, make: Callable[[], Callable]) -> DataFrame:
    """The rows of ``df``, all columns included, whose text passes.

    ``make`` runs once in each task and returns ``f(texts) -> array of booleans``; a null text
    arrives as an empty string.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = make()
        for batch in slices(batches, text):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            yield batch.filter(pa.array(passes(texts), pa.bool_()))

    return df.mapInArrow(run, df.schema)
