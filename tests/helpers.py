"""Shared test helpers: table folders, DuckDB runs of the SQL statements, result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "shop_orders",
    "shop_order_lines",
    "catalog_products",
    "invoice_rows",
    "street_addresses",
    "post_messages",
    "zipcode_messages",
    "contact_phones",
    "documents",
    "region",
    "nation",
)


def data_dir(scale: str = "0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{scale}")


def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str, columns: list[str] | None = None):
    """The Spark result and the SQL result hold the same columns and the same
    rows, as multisets."""
    got = rows_of_spark(df)
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    want = Counter(tuple(_norm(x) for x in r) for r in cursor.fetchall())
    assert df.columns == (columns or names)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
