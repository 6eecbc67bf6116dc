"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["purchases", "restocks", "shoppers", "profiles", "order_items", "products", "matrix_lines"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql, ordered: bool = False):
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    if ordered:
        assert got == want, _diff(got, want)
    else:
        cg, cw = Counter(got), Counter(want)
        assert cg == cw, _diff(sorted(cg - cw, key=repr)[:10], sorted(cw - cg, key=repr)[:10])


def _diff(a, b):
    return f"spark-only {len(a)}: {a[:10]}\nduckdb-only {len(b)}: {b[:10]}"
