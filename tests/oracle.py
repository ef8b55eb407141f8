"""Comparing a Spark result with plain SQL over the same Parquet tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb

TABLE_NAMES = (
    "users", "categories", "coupons", "products", "order_headers", "order_items", "reviews",
    "carts", "cart_items", "inventory_transactions", "checkout_requests", "order_changes",
    "payments", "product_images", "addresses",
)


def sql_rows(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, root, sql, ordered=False):
    got = spark_rows(df)
    want = sql_rows(root, sql)
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        w = [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalise(got), normalise(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"{a} != {b}"


def table_frame(spark, name, rows):
    """A DataFrame with the full declared schema of ``name`` from dicts naming some columns."""
    from souk.sources.schemas import TABLES

    spec = TABLES[name]
    full = [tuple(r.get(c) for c in spec.column_names) for r in rows]
    return spark.createDataFrame(full, spec.schema)
