"""Helpers comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from renewbook.plans.statements import duckdb_statement

TABLES = (
    "business_unit", "account", "sales_position", "contact", "product", "product_mapping",
    "agreement", "sales_order", "order_item", "renewal_quote", "renewal_item",
)


def duck(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def compare(spark_df, folder: str, name: str):
    """(spark multiset, duckdb multiset, spark columns, duckdb columns)."""
    con = duck(folder)
    cur = con.execute(duckdb_statement(name))
    expected_cols = [d[0] for d in cur.description]
    expected = rows_of(cur.fetchall())
    got = rows_of(spark_df.collect())
    return got, expected, spark_df.columns, expected_cols
