"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

VIEWS = ("trade_messages", "trade_csv_lines", "text_lines", "search_queries")


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if type(v) is datetime.date:
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("t", v.value // 1000)
    try:
        if pd.isna(v):
            return ("null",)
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
        return _norm(v)
    return ("v", v)


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: [(t[0], str(t[1]) if len(t) > 1 and t[0] == "f" else (t[1] if len(t) > 1 else "")) for t in r])


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        if {a[0], b[0]} <= {"f", "v"}:
            return math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=1e-9)
        return False
    if a[0] == "f":
        if math.isinf(a[1]) or math.isinf(b[1]):
            return a[1] == b[1]
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9):
    """Rows must match as multisets; floats within a relative tolerance.

    With a key, rows are matched by key so that float noise cannot reorder them.
    """
    columns = list(expected.columns)
    assert list(actual.columns) == columns, (list(actual.columns), columns)
    actual, expected = actual.copy(), expected.copy()
    for c in columns:
        kinds = {str(actual[c].dtype), str(expected[c].dtype)}
        if any(k.startswith(("int", "Int", "uint", "UInt")) for k in kinds):
            # An integer column with nulls arrives from Spark as floats with NaN.
            for df in (actual, expected):
                df[c] = [None if pd.isna(v) else int(v) for v in df[c]]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if key:
        a = actual.sort_values(key, kind="mergesort").reset_index(drop=True)
        e = expected.sort_values(key, kind="mergesort").reset_index(drop=True)
        ra = [tuple(_norm(x) for x in r) for r in a[columns].itertuples(index=False, name=None)]
        re_ = [tuple(_norm(x) for x in r) for r in e[columns].itertuples(index=False, name=None)]
    else:
        ra, re_ = _rows(actual, columns), _rows(expected, columns)
    bad = [(x, y) for x, y in zip(ra, re_) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
