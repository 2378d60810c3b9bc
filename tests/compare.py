"""Compare a Spark result with rows from DuckDB, as multisets with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)) if x is not None else "", x if x is not None else 0)
                 for x in ((round(v, 6) if isinstance(v, float) else v) for v in row))


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, ordered=False, rel=1e-9):
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: widths differ {a} vs {b}"
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row {i} differs:\n spark {a}\n sql   {b}"
