"""Comparing a Spark result with DuckDB running a plain SQL statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        # nine significant digits, but never finer than 1e-10: values near zero that come from
        # a difference of nearly equal numbers carry summation-order noise of that size
        mag = math.floor(math.log10(abs(v)))
        return round(v, min(digits - 1 - mag, 10))
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits) if v != v.to_integral_value() else float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> int:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = [tuple(_norm(v) for v in r) for r in s_rows]
    d = [tuple(_norm(v) for v in r) for r in d_rows]
    if ordered:
        assert s == d or _close_rows(s, d)
    else:
        cs, cd = Counter(s), Counter(d)
        if cs != cd:
            only_s = list((cs - cd).elements())
            only_d = list((cd - cs).elements())
            # values straddling a rounding point (one unit in the last kept digit apart): match
            # the leftovers pairwise with a tolerance of that size
            assert _close_rows(sorted(only_s, key=_coarse), sorted(only_d, key=_coarse)), (
                f"rows differ; spark only: {only_s[:5]}; duckdb only: {only_d[:5]}")
    return len(s)


def _coarse(row):
    return tuple((0, round(v, 4)) if isinstance(v, float) else (1, repr(v)) for v in row)


def _close_rows(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=2e-8, abs_tol=2e-10):
                    return False
            elif u != v:
                return False
    return True
