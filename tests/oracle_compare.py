"""Compare a Spark result with the rows of a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np

TABLES = ("passages", "topics", "qrels", "run_entries", "run_systems", "pinned_topics", "search_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return "|".join(map(str, list(v)))
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, np.generic):
        return v.item()
    return v


def _sort_key(row):
    return tuple("~" if v is None else (f"{v:.4f}" if isinstance(v, float) else str(v)) for v in row)


def _close(x, y) -> bool:
    if x == y:
        return True
    if isinstance(x, bool) or isinstance(y, bool):
        return False
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        return abs(float(x) - float(y)) <= 1e-6 * max(1.0, abs(float(y)))
    return False


def differences(spark_df, con, sql: str) -> list[str]:
    """Human-readable differences between the Spark frame and the SQL result (empty when equal)."""
    s_rows = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    res = con.execute(sql)
    d_cols = [c[0] for c in res.description]
    d_rows = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_sort_key)
    out = []
    if spark_df.columns != d_cols:
        out.append(f"columns {spark_df.columns} != {d_cols}")
    if len(s_rows) != len(d_rows):
        out.append(f"{len(s_rows)} rows != {len(d_rows)} rows")
    bad = [(a, b) for a, b in zip(s_rows, d_rows) if len(a) != len(b) or not all(map(_close, a, b))]
    if bad:
        out.append(f"{len(bad)} rows differ, first: {bad[0][0]} != {bad[0][1]}")
    return out
