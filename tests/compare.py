"""Comparison of a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, list):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat") and not isinstance(v, pd.Timestamp):
        return pd.Timestamp(v)
    return v


def _equal(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def frame_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def mismatches(spark_df, sql: str, tables_dir: str, key: list[str] | None = None,
               tol: float = 1e-9, rounding_slack: dict[str, float] | None = None) -> list:
    """Rows that differ between the Spark result and the reference query.

    ``rounding_slack`` maps a column to the size of one unit in its last
    rounded place: a difference of exactly one unit there is an accepted
    rounding tie.
    """
    got = spark_df.toPandas()
    want = duckdb_frame(sql, tables_dir)
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    g, w = frame_rows(got, columns), frame_rows(want, columns)
    if len(g) != len(w):
        return [("row count", len(g), len(w))]
    slack = rounding_slack or {}
    idx = {c: i for i, c in enumerate(columns)}
    if key:
        kg = {tuple(r[idx[k]] for k in key): r for r in g}
        kw = {tuple(r[idx[k]] for k in key): r for r in w}
        if set(kg) != set(kw):
            return [("keys differ", len(set(kg) - set(kw)), len(set(kw) - set(kg)))]
        pairs = [(kg[k], kw[k]) for k in kw]
    else:
        pairs = list(zip(g, w))
    bad = []
    for a, b in pairs:
        for c in columns:
            x, y = a[idx[c]], b[idx[c]]
            if _equal(x, y, tol):
                continue
            s = slack.get(c)
            if s and x is not None and y is not None and abs(abs(float(x) - float(y)) - s) < s * 1e-6:
                continue
            bad.append((c, x, y, a))
    return bad
