"""Comparison of a Spark query result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["validation_rows", "station_traffic", "station_records", "lookup_replies"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(norm(x) for x in r) for r in res.fetchall()]


def diff(spark_df, con, sql):
    """None when equal as multisets of rows with the same columns, else a message."""
    cols, expected = duck_rows(con, sql)
    if [c for c in spark_df.columns] != cols:
        return f"columns differ: spark={spark_df.columns} duck={cols}"
    got = spark_rows(spark_df)
    key = lambda r: repr(r)
    g, e = sorted(got, key=key), sorted(expected, key=key)
    if g == e:
        return None
    gs, es = set(g), set(e)
    return (
        f"rows differ: spark={len(g)} duck={len(e)}; only spark={sorted(gs - es, key=key)[:2]}"[:600] + "; "
        f"only duck={sorted(es - gs, key=key)[:2]}"[:600]
    )
