"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("count_lines", "products", "variants", "case_barcodes", "lots", "price_policy", "legacy_products",
          "legacy_parties", "balances", "stock_counts", "companies", "locations")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v == v.to_integral() or True else v)
    if isinstance(v, float):
        return ("num", round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("dec", decimal.Decimal(v).normalize())
    return v


def bag(rows, columns=None) -> Counter:
    out = Counter()
    for r in rows:
        values = [r[c] for c in columns] if columns is not None else list(r)
        out[tuple(_norm(v) for v in values)] += 1
    return out


def assert_same_bag(spark_rows, sql_rows, columns=None, limit: int = 5):
    left = bag(spark_rows, columns)
    right = bag(sql_rows)
    if left != right:
        only_spark = list((left - right).items())[:limit]
        only_sql = list((right - left).items())[:limit]
        raise AssertionError(f"results differ: {sum((left - right).values())} rows only in Spark, "
                             f"{sum((right - left).values())} only in SQL\nSpark: {only_spark}\nSQL: {only_sql}")
