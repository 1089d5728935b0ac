"""Order-insensitive comparison of query results with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 3)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-6, abs_tol=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def diff(actual: list[tuple], expected: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two multisets of rows; empty when they agree."""
    problems = []
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != {len(expected)}")
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re in zip(a, e):
        if len(ra) != len(re) or not all(_close(x, y) for x, y in zip(ra, re)):
            problems.append(f"{ra} != {re}")
            if len(problems) >= limit:
                break
    return problems
