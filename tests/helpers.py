"""Comparison helpers: Spark results against DuckDB or Python-computed rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["api_logs", "graph_nodes", "graph_edges", "merchant_nodes", "merchant_edges", "merchants",
          "generic_reviews"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    df = df[list(columns)].astype(object).where(pd.notna(df[list(columns)]), None)
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None):
    columns = list(expected.columns if columns is None else columns)
    a, e = rows(actual, columns), rows(expected, columns)
    if a != e:
        sa, se = set(a), set(e)
        raise AssertionError(f"{len(a)} rows vs {len(e)} expected; only actual: {sorted(sa - se, key=str)[:5]}; "
                             f"only expected: {sorted(se - sa, key=str)[:5]}")
