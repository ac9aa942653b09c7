"""Multiset comparison of Spark results with reference SQL results.

Doubles are compared with a relative tolerance, since sums taken in another
order differ in their last bits.
"""

import datetime as dt
import math


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        return (2, "nan") if math.isnan(v) else (2, f"{v:.5g}")
    if isinstance(v, int):
        return (2, f"{float(v):.5g}")
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, str([_key(x) for x in v]))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return (2, f"{float(v):.5g}")
    return (5, str(v))


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if hasattr(b, "__float__") and isinstance(a, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9)
    return a == b


def sort_rows(rows):
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def assert_rows_equal(got, want):
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(sort_rows(got), sort_rows(want)):
        if not (len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w))):
            raise AssertionError(f"rows differ: Spark {g} vs reference {w}")


def assert_same_rows(spark_df, con, sql, check_columns=True):
    got = [tuple(r) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [tuple(r) for r in res.fetchall()]
    if check_columns:
        assert spark_df.columns == names, (spark_df.columns, names)
    assert_rows_equal(got, want)
