"""Row-set comparison of Spark results with expected-result SQL results run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

import duckdb

VIEW_TABLES: tuple[str, ...] = ("tv_events", "subscribers", "log_lines", "subscriber_lines")


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of the data root."""
    con = duckdb.connect()
    for name in VIEW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.9g}")
    return v


def _key(row: Sequence) -> tuple:
    return tuple((v is None, "" if v is None else (str(type(v).__name__), v)) for v in map(_norm, row))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence], rel: float = 1e-9,
                     ordered: bool = False) -> None:
    """Assert two row collections are equal as multisets (or as lists when ordered)."""
    a, e = [tuple(r) for r in actual], [tuple(r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        if not all(_same(x, y, rel) for x, y in zip(ra, re_)):
            raise AssertionError(f"row {i} differs:\n  actual   {ra}\n  expected {re_}")
