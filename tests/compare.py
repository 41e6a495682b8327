"""Helpers comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from strata.tables import STAGED_TABLES, table_path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STAGED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def sort_key(row):
    """Numbers sort as numbers of nine digits, whatever their type on either side."""
    row = [float(f"{x:.9g}") if isinstance(x, (Decimal, float)) else x for x in row]
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_rows, sql_rows, ordered: bool = False):
    a = spark_rows if ordered else sorted(spark_rows, key=sort_key)
    b = sql_rows if ordered else sorted(sql_rows, key=sort_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"width {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, Decimal)) or isinstance(v, float) and isinstance(u, Decimal):
                assert math.isclose(u, v, rel_tol=1e-7, abs_tol=1e-9), f"{x} != {y}"
            else:
                assert u == v, f"{x} != {y}"
