"""Bounded-memory summaries for very large line tables.

``approx_seller_sales`` replaces the exact distinct order count per seller (a
shuffle of every distinct seller/order pair) with a HyperLogLog++ estimate that
Spark merges map-side.  ``heavy_products`` finds the products holding a large
share of all units with Misra-Gries summaries: each task keeps at most k
counters, the per-task summaries are merged with one small aggregation, and the
combined estimate undercounts any product by at most U/(k+1).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import REPORT_SUM
from .reports import distinct_lines, distinct_orders, users_by_role

# The distinct-count sketch has two to this power of registers.  It is exact for
# small sellers, and its error for large ones stays well inside 5%.
SKETCH_BITS = 14


def approx_seller_sales(users: DataFrame, order_items: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Seller sales with ``approx_num_orders``, an estimate of distinct existing orders."""
    known = distinct_orders(order_headers).select("order_id", F.lit(True).alias("_known"))
    lines = distinct_lines(order_items).select("seller_id", "order_id", "quantity", "item_total").join(
        known, "order_id", "left")
    per_seller = lines.groupBy("seller_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("_known"), F.col("order_id")), SKETCH_BITS)).alias("_orders"),
        F.sum("quantity").alias("total_items_sold"),
        F.sum("item_total").alias("total_revenue"),
    )
    return users_by_role(users, "seller").join(per_seller, "seller_id", "left").select(
        "seller_id", "seller_name",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("double").alias("approx_num_orders"),
        F.col("total_items_sold").cast("bigint").alias("total_items_sold"),
        F.col("total_revenue").cast(REPORT_SUM).alias("total_revenue"),
    )


def _misra_gries(k: int):
    """A per-partition Misra-Gries pass over ``(product_id, units)`` batches.

    Emits at most k counters plus one row holding the partition's total units.
    """

    def run(batches):
        counters: dict = {}
        total = 0
        for b in batches:
            b = b[b["units"] > 0]
            if b.empty:
                continue
            total += int(b["units"].sum())
            for key, units in b.groupby("product_id")["units"].sum().items():
                counters[key] = counters.get(key, 0) + int(units)
            if len(counters) > k:
                # Take the (k+1)-th largest count off every counter and drop the
                # ones that reach zero: at most k counters remain, and the total
                # taken off any product stays below this partition's units / (k+1).
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {p: c - cut for p, c in counters.items() if c > cut}
        out = pd.DataFrame({
            "product_id": pd.array(list(counters) + [None], dtype="Int64"),
            "est_units": pd.array(list(counters.values()) + [total], dtype="int64"),
            "is_total": [False] * len(counters) + [True],
        })
        yield out

    return run


def heavy_products(order_items: DataFrame, phi: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Products with at least ``phi`` of all positive units, estimated within ``epsilon`` of them.

    Every product at or above ``phi x U`` is listed and none below
    ``(phi - epsilon) x U``, where U is the total of positive quantities.
    """
    from decimal import Decimal

    from ..session import ensure_checkpoint_dir

    ensure_checkpoint_dir(order_items.sparkSession)
    k = math.ceil(1 / epsilon)
    lines = distinct_lines(order_items).select("product_id", F.col("quantity").cast("long").alias("units"))
    summaries = lines.mapInPandas(_misra_gries(k), "product_id long, est_units long, is_total boolean").checkpoint()
    total = summaries.filter("is_total").agg(F.sum("est_units")).first()[0] or 0
    cut = (Decimal(str(phi)) - Decimal(str(epsilon))) * total
    merged = summaries.filter(~F.col("is_total")).groupBy("product_id").agg(F.sum("est_units").alias("est_units"))
    return merged.filter((F.col("est_units") >= F.lit(cut)) & (F.col("est_units") > 0)).select(
        "product_id", F.col("est_units").cast("bigint").alias("est_units"))
