"""Helpers for checking jobs: run a DuckDB statement over the raw tables of
a data folder, and compare two row sets as multisets with a tolerance for
floating-point sums."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    """Rows of `sql` in DuckDB, with every Parquet table of `data_dir`
    registered as a view under its file name."""
    import duckdb

    con = duckdb.connect()
    try:
        for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
            name = os.path.basename(path)[: -len(".parquet")]
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        return [tuple(r) for r in con.sql(sql).fetchall()]
    finally:
        con.close()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        elif isinstance(v, (int,)):
            out.append((1, f"{v:+025d}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((1, v.isoformat()))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def row_differences(actual: list, expected: list, ordered: bool = False,
                    rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Describe how two row sets differ; an empty list means they agree.

    Rows compare as multisets unless `ordered`; floats compare with a
    relative tolerance, everything else exactly.
    """
    a = [tuple(_norm(v) for v in r) for r in actual]
    b = [tuple(_norm(v) for v in r) for r in expected]
    if len(a) != len(b):
        return [f"row counts differ: {len(a)} != {len(b)}"]
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    problems = []
    for i, (x, y) in enumerate(zip(a, b)):
        if not _close(x, y, rel, abs_tol):
            problems.append(f"row {i}: {x!r} != {y!r}")
            if len(problems) >= 5:
                break
    return problems
