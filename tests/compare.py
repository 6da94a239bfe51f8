"""Order-insensitive comparison of a Spark result with a DuckDB result."""
from __future__ import annotations

import datetime as dt
import decimal
import math

# Columns holding the time a run happened; they differ between any two runs.
RUN_TIME_COLUMNS = {"_gold_timestamp", "_silver_timestamp", "created_at"}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(x):
    return float(f"{x:.5g}") if isinstance(x, float) else x


def _key(row):
    return tuple((x is None, str(type(x)), _coarse(x) if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def rows_of_spark(df, ignore=RUN_TIME_COLUMNS):
    cols = [c for c in df.columns if c not in ignore]
    return cols, sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def rows_of_duck(con, sql, ignore=RUN_TIME_COLUMNS):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [i for i, n in enumerate(names) if n not in ignore]
    return [names[i] for i in idx], sorted((tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()), key=_key)


def assert_same(df, con, sql, ignore=RUN_TIME_COLUMNS):
    scols, srows = rows_of_spark(df, ignore)
    dcols, drows = rows_of_duck(con, sql, ignore)
    assert scols == dcols, (scols, dcols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    diffs = [(a, b) for a, b in zip(srows, drows) if not _close(a, b)]
    assert not diffs, diffs[:5]
