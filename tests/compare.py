"""Comparing job output with expected rows, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

UTC = dt.timezone.utc


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=UTC)
        if v.year == 9999:
            return None
        return round(v.timestamp(), 6)
    return v


def same(a, b):
    a, b = norm(a), norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (Decimal, int)) or isinstance(b, (Decimal, int)):
            a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_match(rows, expected: dict, key, columns=None, limit=10):
    """``rows`` (Spark Rows) against ``expected`` (key -> dict); all keys and values must agree."""
    got = {}
    for r in rows:
        d = r.asDict(recursive=True)
        k = key(d)
        assert k not in got, f"duplicate key {k}"
        got[k] = d
    exp = {tuple(norm(x) for x in (k if isinstance(k, tuple) else (k,))): v for k, v in expected.items()}
    got = {tuple(norm(x) for x in (k if isinstance(k, tuple) else (k,))): v for k, v in got.items()}
    missing = [k for k in exp if k not in got]
    extra = [k for k in got if k not in exp]
    assert not missing and not extra, f"missing {missing[:limit]} extra {extra[:limit]}"
    bad = []
    for k, e in exp.items():
        g = got[k]
        for c in (e.keys() if columns is None else columns):
            if c in g and not same(g[c], e[c]):
                bad.append((k, c, g[c], e[c]))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:limit]}"
