"""Comparison of Spark results with DuckDB restatements over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck_rows(tables_dir: str, sql: str):
    """Run `sql` in DuckDB with every Parquet table of `tables_dir` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if hasattr(a, "timestamp") and hasattr(b, "timestamp"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _key(row, idx):
    return tuple("" if row[i] is None else str(row[i]) for i in idx)


def assert_same(spark_df, tables_dir: str, sql: str, keys, tol: float = 1e-6):
    """Assert the Spark result equals the DuckDB result row for row, matched by `keys`."""
    cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    dcols, want = duck_rows(tables_dir, sql)
    want_by_name = [dict(zip(dcols, r)) for r in want]
    want = [tuple(r[c] for c in cols) for r in want_by_name]
    idx = [cols.index(k) for k in keys]
    got.sort(key=lambda r: _key(r, idx))
    want.sort(key=lambda r: _key(r, idx))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    assert len({_key(r, idx) for r in got}) == len(got), "duplicate keys in the Spark result"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            assert _close(a, b, tol), f"column {c}: spark {a!r} != duckdb {b!r} in row {g[:len(keys) + 2]}"
