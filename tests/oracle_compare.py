"""Compare a Spark result with an independent DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = [
    "raw_customers", "raw_sellers", "raw_products", "raw_category_translation", "raw_orders", "raw_order_items",
    "raw_order_payments", "raw_order_reviews", "raw_geolocation",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normalize(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def _num(v):
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return v
    return v


def canonical(v):
    v = normalize(v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return round(float(v), 4)
    if isinstance(v, str):
        n = _num(v)
        if isinstance(n, float):
            return round(n, 4)
    return v


def differences(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Empty when both sides hold the same multiset of rows over the Spark result's columns."""
    names, drows = duckdb_rows(folder, sql)
    columns = spark_df.columns
    problems = []
    if [n.lower() for n in names] != [c.lower() for c in columns]:
        problems.append(f"columns differ: spark={columns} sql={names}")
        return problems
    srows = [tuple(canonical(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(canonical(v) for v in r) for r in drows]
    sc, dc = Counter(srows), Counter(drows)
    if sc != dc:
        only_s = list((sc - dc).elements())[:limit]
        only_d = list((dc - sc).elements())[:limit]
        problems.append(f"rows differ: spark={len(srows)} sql={len(drows)}; only spark {only_s}; only sql {only_d}")
    return problems
