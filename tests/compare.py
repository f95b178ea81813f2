"""Comparing a Spark result with rows from DuckDB, as multisets with a float tolerance."""

import datetime
import math
from collections import Counter


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), digits) + 0.0
    return v


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same_rows(actual, expected, digits=6, ordered=False):
    a = [tuple(_norm(v, digits) for v in r) for r in actual]
    e = [tuple(_norm(v, digits) for v in r) for r in expected]
    if ordered:
        assert a == e, f"first difference: {next(((x, y) for x, y in zip(a, e) if x != y), None)}; sizes {len(a)} vs {len(e)}"
        return
    ca, ce = Counter(a), Counter(e)
    if ca != ce:
        missing = list((ce - ca).elements())[:5]
        extra = list((ca - ce).elements())[:5]
        raise AssertionError(f"sizes {len(a)} vs {len(e)}; missing {missing}; unexpected {extra}")


def assert_rows_by_key(actual, expected, nkeys, abs_tol):
    """Rows matched on their first ``nkeys`` values; other numbers may differ by ``abs_tol``
    (half-even rounding of a decimal tie can differ in the last kept digit between engines)."""
    def index(rows):
        out = {}
        for r in rows:
            out.setdefault(tuple(_norm(v, 9) for v in r[:nkeys]), []).append(r[nkeys:])
        return out

    a, e = index(actual), index(expected)
    assert set(a) == set(e), f"keys differ: missing {list(set(e) - set(a))[:5]}, unexpected {list(set(a) - set(e))[:5]}"
    for k in e:
        assert len(a[k]) == len(e[k]) == 1, f"key {k} not unique"
        for x, y in zip(a[k][0], e[k][0]):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= abs_tol, f"{k}: {a[k][0]} vs {e[k][0]}"
            else:
                assert _norm(x, 9) == _norm(y, 9), f"{k}: {a[k][0]} vs {e[k][0]}"
