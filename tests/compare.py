"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6, rel: float = 1e-9):
    """Same column names, same row count and the same rows up to float rounding."""
    cols, rows = duck(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(rows), (len(got), len(rows))
    a = sorted((tuple(_norm(v, digits) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, digits)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def _close(x, y, digits):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, digits) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= 10 ** (-digits) * max(1.0, abs(x), abs(y)) * 2
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return abs(x - y) <= 10 ** (-digits) * max(1.0, abs(x), abs(y)) * 2
    return x == y
