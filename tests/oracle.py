"""Compare a Spark result with SQL evaluated by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
import re

import duckdb

TABLE_NAMES = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)\b", re.IGNORECASE)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(set(TABLE_NAMES.findall(sql))):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same_rows(df, data_dir: str, sql: str, digits: int = 6) -> int:
    """Assert that ``df`` and the SQL give the same multiset of rows with the same columns."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v, digits) for v in r) for r in expected]
    got.sort(key=_key)
    exp.sort(key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
    return len(got)
