"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLE_NAMES = ("users", "wallets", "wallet_transactions", "fraud_flags", "loan_applications",
               "user_intake", "exchange_rates")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_sql(folder: str, sql: str):
    con = duck(folder)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def rows_of_df(df):
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str, max_show: int = 5):
    cols_s, got = rows_of_df(df)
    cols_d, want = rows_of_sql(folder, sql)
    assert cols_s == cols_d, f"columns differ: {cols_s} vs {cols_d}"
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:max_show]
    extra = list((g - w).elements())[:max_show]
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected\nmissing: {missing}\nextra: {extra}")
