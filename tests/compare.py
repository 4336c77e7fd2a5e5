"""Comparing a Spark result with DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["purchases", "ip_ranges", "partner_feed", "score_log"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return (0, "")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return (1, tuple(norm(x) for x in v))
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime.combine(v, datetime.time())
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return (0, "")
        return (1, float(f"{f:.9g}"))
    try:
        import pandas as pd
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    return (1, str(v))


def same_rows(actual_pdf, expected_pdf) -> str | None:
    """None when both have the same columns and the same multiset of rows."""
    if list(actual_pdf.columns) != list(expected_pdf.columns):
        return f"columns {list(actual_pdf.columns)} vs {list(expected_pdf.columns)}"
    a = sorted(tuple(norm(x) for x in r) for r in actual_pdf.itertuples(index=False, name=None))
    e = sorted(tuple(norm(x) for x in r) for r in expected_pdf.itertuples(index=False, name=None))
    if len(a) != len(e):
        return f"{len(a)} rows vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if x != y:
            return f"row {i}: {x} vs {y}"
    return None
