"""Compare a Spark result with a DuckDB result of the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, data_dir: str, tables: list[str] | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            if tables is None or name in tables:
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v).to_pydatetime()
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if v is pd.NaT:
        return None
    return v


def _equal(a, b, rel: float, abs_tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _equal(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _sort_key(row: tuple) -> str:
    parts = []
    for v in row:
        if isinstance(v, float):
            parts.append(f"{v:.6g}")
        else:
            parts.append(repr(v))
    return "|".join(parts)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> int:
    """Same column names, same row multiset (doubles within tolerance). Returns the row count."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    assert list(got.columns) == list(want.columns) or sorted(got.columns) == sorted(want.columns), (
        f"columns differ: {list(got.columns)} vs {list(want.columns)}")
    columns = list(got.columns)
    g = sorted(rows_of(got, columns), key=_sort_key)
    w = sorted(rows_of(want, columns), key=_sort_key)
    assert len(g) == len(w), f"row count {len(g)} vs {len(w)}"
    if all(all(_equal(x, y, rel, abs_tol) for x, y in zip(a, b)) for a, b in zip(g, w)):
        return len(g)
    # Rounded sort keys can still disagree near ties, so fall back to greedy matching.
    unmatched = []
    remaining = list(w)
    for row in g:
        for i, cand in enumerate(remaining):
            if all(_equal(x, y, rel, abs_tol) for x, y in zip(row, cand)):
                remaining.pop(i)
                break
        else:
            unmatched.append(row)
    assert not unmatched, f"{len(unmatched)} rows differ, e.g. {unmatched[:2]} vs {remaining[:2]}"
    return len(g)
