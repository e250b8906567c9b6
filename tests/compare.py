"""Result comparison between a Spark DataFrame and reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(f"{float(v):.{digits}g}")
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized_rows(rows, digits: int = 6):
    """Rows with floats kept, sorted by a key in which floats are rounded to `digits` significant digits."""
    full = [tuple(_norm(v, 17) for v in r) for r in rows]
    return sorted(full, key=lambda r: _key(tuple(_norm(v, digits) for v in r)))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, folder: str, rel: float = 1e-9, sort_arrays: bool = False) -> None:
    """The DataFrame equals the SQL result as a multiset of rows (columns by position, floats within rel)."""
    con = duckdb_for(folder)
    expected = con.execute(sql).fetchall()
    got = spark_rows(df)
    if sort_arrays:
        expected = [tuple(sorted(v) if isinstance(v, list) else v for v in r) for r in expected]
        got = [tuple(sorted(v) if isinstance(v, list) else v for v in r) for r in got]
    e, g = normalized_rows(expected), normalized_rows(got)
    assert len(e) == len(g), f"row count: expected {len(e)}, got {len(g)}"
    diffs = [(a, b) for a, b in zip(e, g) if not _close(a, b, rel)]
    assert not diffs, f"{len(diffs)} differing rows, first: expected {diffs[0][0]} got {diffs[0][1]}"
