"""Helpers comparing a Spark result with DuckDB reference SQL as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from platepick.sources.schemas import INPUT_TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio"):
        return round(float(v), 6)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _split(row: tuple) -> tuple[tuple, tuple]:
    exact = tuple("<f>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6) for x, y in zip(a, b))


def same_bag(got: Counter, want: Counter) -> bool:
    """Equal as bags: non-float values exactly, floats within a small tolerance."""
    if sum(got.values()) != sum(want.values()):
        return False
    groups: dict[tuple, list[list[tuple]]] = {}
    for side, counter in ((0, got), (1, want)):
        for row, n in counter.items():
            exact, floats = _split(row)
            groups.setdefault(exact, [[], []])[side].extend([floats] * n)
    for exact, (a, b) in groups.items():
        if len(a) != len(b):
            return False
        for x, y in zip(sorted(a), sorted(b)):
            if not _close(x, y):
                return False
    return True


def diff(got: Counter, want: Counter, limit: int = 5) -> str:
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return f"extra in job: {extra}\nmissing from job: {missing}"
