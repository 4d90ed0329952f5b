"""Shared test helpers: result normalisation and DuckDB reference runs."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

from stockledger.sources.schemas import SCHEMAS


def norm_value(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def norm_rows(rows):
    out = [tuple(norm_value(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def sql_rows(data_dir: str, sql: str):
    return norm_rows(duck(data_dir).execute(sql).fetchall())


def df_rows(df):
    return norm_rows(df.collect())
