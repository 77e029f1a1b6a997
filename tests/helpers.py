"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["watch_events", "videos", "viewer_targets", "region_offsets", "author_blocklist",
          "stop_words", "title_lexicon"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_df, sql: str, data_dir: str, columns: list[str] | None = None):
    """Spark rows equal DuckDB rows as multisets, doubles compared to six places."""
    columns = columns or spark_df.columns
    got = spark_df.select(*columns).toPandas()
    want = duckdb_frame(sql, data_dir)
    missing = [c for c in columns if c not in want.columns]
    assert not missing, f"oracle lacks columns {missing}"
    a = sorted(rows_of(got, columns), key=_sort_key)
    b = sorted(rows_of(want, columns), key=_sort_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y), f"row {i}: spark {x} != duckdb {y}"


def _close(x, y) -> bool:
    if len(x) != len(y):
        return False
    for p, q in zip(x, y):
        if isinstance(p, float) and isinstance(q, (float, int)) or isinstance(q, float) and isinstance(p, (float, int)):
            if abs(float(p) - float(q)) > 1e-6 * max(1.0, abs(float(q))):
                return False
        elif p != q:
            return False
    return True
