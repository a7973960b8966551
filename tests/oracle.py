"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

from catalogscope.sources.schemas import TABLES


def duck(catalog_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(catalog_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(pdf: pd.DataFrame) -> Counter:
    out = Counter()
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in rec)] += 1
    return out


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = Counter()
    for r in df.collect():
        rows[tuple(_norm(v) for v in r)] += 1
    return df.columns, rows


def duck_rows(catalog_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(catalog_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    data = rel.fetchall()
    rows = Counter(tuple(_norm(v) for v in r) for r in data)
    return cols, rows


def assert_same(df, catalog_dir: str, sql: str) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(catalog_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if s_rows != d_rows:
        only_s = list((s_rows - d_rows).items())[:5]
        only_d = list((d_rows - s_rows).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(s_rows.values())} duckdb {sum(d_rows.values())}; "
            f"only in spark {only_s}; only in duckdb {only_d}"
        )
    return sum(s_rows.values())
