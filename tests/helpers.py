"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import glob
import math
import os
from collections import Counter

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        # Ten significant digits: sums in a different order differ in the last bits.
        return "NaN" if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, expected_rows):
    got = as_bag(df.collect())
    want = as_bag(expected_rows)
    assert got == want, f"only in result: {list((got - want).items())[:5]}; only expected: {list((want - got).items())[:5]}"
