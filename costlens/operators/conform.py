"""Bring tables that people or other tools have edited back to a known schema."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def header_key(header: str) -> str:
    """What a header says apart from case, punctuation and white space: ' Net  Income' is net_income."""
    return "_".join(re.findall(r"\w+", header.lower()))


def readable(value: Column, kind: T.DataType) -> Column:
    """``value`` as ``kind``; what cannot be read so, or is out of range, is null.

    Whole numbers may be written with decimals, as in '2020.0'; a fraction is not one.
    """
    text = F.trim(value.cast("string"))
    if isinstance(kind, T.IntegralType):
        exact = text.try_cast("decimal(38,6)")
        return F.when(exact == F.floor(exact), exact.try_cast(kind))
    return (value.cast("string") if isinstance(kind, T.StringType) else text.try_cast(kind))


def conform_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, found in ``df`` by :func:`header_key` and read as their types.

    Columns that ``df`` lacks are null, and those that ``schema`` lacks (kept for display only)
    are gone. Of several headers with one key the first counts.
    """
    position = {header_key(name): at for at, name in reversed(list(enumerate(df.columns)))}
    plain = df.toDF(*(f"c{at}" for at in range(len(df.columns))))  # headers may hold any character
    return plain.select(
        *(
            (readable(F.col(f"c{position[f.name]}"), f.dataType) if f.name in position else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        )
    )


def merge_suffixed_twins(df: DataFrame, first: str = "_x", second: str = "_y") -> DataFrame:
    """Join the two halves that a merge leaves of a column; the ``first`` value counts if there is one."""
    halves = {c.removesuffix(first) for c in df.columns if c.endswith(first)}
    twins = [name for name in halves if name + second in df.columns]
    whole = {name: F.coalesce(name + first, name + second) for name in sorted(twins)}
    return df.withColumns(whole).drop(*(name + end for name in twins for end in (first, second)))


def keep_fullest(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Of several ``columns`` that hold the same measure keep one, as ``name``.

    A column already called ``name`` is trusted; otherwise the one with the fewest nulls stays,
    the earlier of equals.
    """
    if name not in columns:
        nulls = df.agg(*(F.count_if(F.col(c).isNull()) for c in columns)).first()
        _, fullest = min(zip(nulls, range(len(columns))))
        df = df.withColumn(name, F.col(columns[fullest]))
    return df.drop(*(c for c in columns if c != name))
