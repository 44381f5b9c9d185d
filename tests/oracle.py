"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import collections
import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(base_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(base_dir: str, sql: str):
    con = duck(base_dir)
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df, base_dir: str, sql: str):
    columns, expected = rows_of_sql(base_dir, sql)
    assert list(df.columns) == list(columns), (df.columns, columns)
    got = rows_of_spark(df)
    a, b = collections.Counter(got), collections.Counter(expected)
    missing = list((b - a).elements())[:5]
    extra = list((a - b).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} ({len(got)} vs {len(expected)})"
