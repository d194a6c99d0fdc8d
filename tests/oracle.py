"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "game_catalog", "game_messages", "int_values", "timing_runs", "accounts", "products",
    "sales_teams", "opportunities",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(v):
    v = _plain(v)
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, f"{v:.6e}")
    if isinstance(v, Decimal):
        return (1, str(v.normalize()))
    if isinstance(v, (bytes, bytearray)):
        return (1, bytes(v).hex())
    return (1, str(v))


def _same(a, b, rel):
    a, b = _plain(a), _plain(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    if isinstance(a, (bytes, bytearray)) or isinstance(b, (bytes, bytearray)):
        return bytes(a) == bytes(b)
    return a == b


def _sorted(rows, float_cols):
    def k(r):
        exact = tuple(_key(v) for i, v in enumerate(r) if i not in float_cols)
        approx = tuple(_key(v) for i, v in enumerate(r) if i in float_cols)
        return exact + approx
    return sorted(rows, key=k)


def assert_rows_equal(got, want, columns, rel=1e-9):
    float_cols = {
        i for i in range(len(columns))
        if any(isinstance(r[i], float) for r in got) or any(isinstance(r[i], float) for r in want)
    }
    assert len(got) == len(want), f"row counts differ: got {len(got)} vs want {len(want)}"
    for g, w in zip(_sorted(got, float_cols), _sorted(want, float_cols)):
        assert all(_same(a, b, rel) for a, b in zip(g, w)), f"row differs: got {g} vs want {w}"


def assert_same(spark_df, con, sql, rel=1e-9):
    columns = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    rel_ = con.execute(sql)
    names = [d[0] for d in rel_.description]
    assert names == columns, f"columns differ: {names} vs {columns}"
    want = [tuple(r) for r in rel_.fetchall()]
    assert_rows_equal(got, want, columns, rel)
