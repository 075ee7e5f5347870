"""Comparison of a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v + 0.0:.9g}")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        if v.time() == datetime.time(0):
            return v.date()
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, duck_df: pd.DataFrame):
    cols = list(spark_df.columns)
    got = rows(spark_df.toPandas(), cols)
    want = rows(duck_df, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            num = (int, float)
            if isinstance(a, num) and isinstance(b, num) and not isinstance(a, bool) and not isinstance(b, bool):
                assert math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9), (g, w)
            else:
                assert str(_norm(a)) == str(_norm(b)), (g, w)
