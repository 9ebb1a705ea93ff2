"""Comparing query results with SQL over the same tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "cost_alpha", "cost_nmrc", "geocode_store", "geocode_replies", "geocode_patches",
    "geocode_calls", "distance_store",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[list(cols)].astype(object).itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, str) and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches_sql(df, sql: str, folder: str, rel_tol: float = 1e-9):
    cols = df.columns
    got = rows_of(df.toPandas(), cols)
    exp_pdf = duck(folder).sql(sql).df()
    exp = rows_of(exp_pdf, cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (c, g, e)
            else:
                assert a == b, (c, g, e)
