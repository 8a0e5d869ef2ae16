"""Comparison of Spark results with DuckDB results, ignoring row order."""

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

INPUTS = ["policies", "enrollment_reports", "submissions", "claims", "payment_requests", "query_scopes", "saved_queries"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, dt.datetime) and (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
        return v.date()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same(df, con, sql: str):
    expected = con.execute(sql).fetchdf()
    assert list(expected.columns) == df.columns
    got = normalised(tuple(r) for r in df.collect())
    want = normalised(expected.itertuples(index=False, name=None))
    assert len(got) == len(want)
    assert got == want
