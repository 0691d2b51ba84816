"""Compare a Spark result with a DuckDB statement over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["web_sessions", "engagement_log", "media_days", "radio_plan", "article_catalogue",
          "crawled_pages", "reading_exports", "signup_points"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (np.generic,)):
        v = v.item()
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date, np.datetime64)):
        ts = pd.Timestamp(v)
        return ts.tz_localize(None) if ts.tzinfo else ts
    if isinstance(v, float):
        return None if v != v else round(v, digits) + 0.0
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _value(x, digits)) for k, x in v.items()))
    return v


def _normalise(pdf: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = pd.DataFrame({c: pd.Series([_value(v, digits) for v in pdf[c].astype(object)], dtype=object)
                        for c in pdf.columns})
    key = out.apply(lambda row: tuple((v is None, repr(v)) for v in row), axis=1)
    order = key.sort_values().index
    return out.loc[order].reset_index(drop=True)


def assert_matches(spark_df, sql: str, data_dir: str, digits: int = 6, columns=None):
    expected = duck(data_dir).execute(sql).df()
    got = spark_df.toPandas()
    cols = columns or list(got.columns)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g, e = _normalise(got[cols], digits), _normalise(expected[cols], digits)
    for c in cols:
        for i, (a, b) in enumerate(zip(g[c], e[c])):
            if a is None or b is None:
                assert a is None and b is None, f"{c} row {i}: {a!r} != {b!r}"
            elif isinstance(a, float) or isinstance(b, float):
                assert abs(float(a) - float(b)) <= 10 ** -digits * max(1.0, abs(float(b))), f"{c} row {i}: {a} != {b}"
            else:
                assert _same(a, b), f"{c} row {i}: {a!r} != {b!r}"


def _same(a, b) -> bool:
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if hasattr(a, "item"):
        a = a.item()
    if hasattr(b, "item"):
        b = b.item()
    return a == b
