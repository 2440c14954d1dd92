"""Comparison helpers: Spark results against DuckDB SQL or brute-force pandas."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

RAW_TABLES = [
    "region_codes",
    "region_shapes",
    "aqi_files",
    "aqi_county_year",
    "pollution_readings",
    "cardio_deaths",
    "resp_deaths",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def rows(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else x) for x in rec))
    def key(t):
        return tuple((x is None, str(round(x, 4)) if isinstance(x, float) and math.isfinite(x) else str(x)) for x in t)

    return sorted(out, key=key)


def assert_same(spark_df, expected: pd.DataFrame, cols=None, rel=1e-6):
    cols = cols or list(spark_df.columns)
    got = to_pandas(spark_df)
    assert list(got.columns) == list(spark_df.columns)
    a, b = rows(got, cols), rows(expected, cols)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert x == y or math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)
