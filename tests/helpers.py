"""Comparison helpers for the test suite."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("listings", "product_images", "image_files", "embedding_store", "train_events",
          "search_requests", "head_checkpoints", "listing_exports", "camera_photos", "interactions")


def data_dir(scale: str) -> str:
    """Folder of one sample scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
    return con


def _value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_value(x) for x in list(v)])
    if isinstance(v, (bytes, bytearray)):
        return v.hex()
    if hasattr(v, "isoformat"):
        t = pd.Timestamp(v)
        return str(t.tz_convert(None) if t.tzinfo else t)
    return v


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = out[c].map(_value).astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_matches_sql(spark, job, sql: str, scale: str = "sf0.01") -> pd.DataFrame:
    """Run ``job`` over a sample folder and compare it, as a multiset, with ``sql`` in DuckDB."""
    got = job(spark, data_dir(scale)).toPandas()
    want = duck(scale).execute(sql).df()
    assert list(got.columns) == list(want.columns)
    a, b = normalise(got), normalise(want)
    if not a.equals(b):
        diff = a.merge(b, how="outer", indicator=True)
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected\n{diff[diff._merge != 'both'].head(10)}")
    return got
