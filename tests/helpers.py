"""Result comparison for tests: multisets of rows, floats within a tolerance."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb

TABLES = ("claims", "policy_rates", "claim_handlers", "claim_statuses")


def _norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


def _sort_key(row):
    return tuple(
        (x is None, type(x).__name__ if x is not None else "", round(x, 3) if isinstance(x, float) else (x if x is not None else 0))
        for x in row
    )


def rows_of(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def same_rows(got, want, rel=1e-9, abs_tol=1e-6) -> bool:
    a, b = rows_of(got), rows_of(want)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for p, q in zip(x, y):
            if isinstance(p, float) and isinstance(q, float):
                if math.isnan(p) and math.isnan(q):
                    continue
                if not math.isclose(p, q, rel_tol=rel, abs_tol=abs_tol):
                    return False
            elif p != q:
                return False
    return True


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def duckdb_rows_from_frames(frames: dict, sql: str):
    """Run ``sql`` over pandas frames registered under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, pdf in frames.items():
        con.register(name, pdf)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()
