"""Accounting for every product's stock over a period of order changes and new orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import inventory as I

DELETED, RESTOCKED = "deleted line", "restock"


def change_movements(t, applied: DataFrame) -> DataFrame:
    """``kind, seq, product_id, change_qty, reason, changed_at`` of every movement that order changes cause.

    Deleted lines give back their quantity, cancelled and returned orders that of
    their remaining lines.  ``(seq, product_id)`` is unique.
    """
    deleted = I.line_delete_movements(t["order_changes"], t["products"]).select(
        F.lit(DELETED).alias("kind"), "seq", "product_id", F.col("change_qty").cast("bigint"), "reason", "changed_at")
    restocks = I.restock_movements(t["order_headers"], t["order_items"], t["order_changes"], t["products"], applied)
    return deleted.unionByName(restocks.join(applied.select("seq", "changed_at"), "seq").select(
        F.lit(RESTOCKED).alias("kind"), "seq", "product_id", "change_qty", "reason", "changed_at"))


def stock_account(products: DataFrame, returned: DataFrame, sold: DataFrame) -> DataFrame:
    """Opening stock, quantities given back, restocked and sold, and closing stock of every product.

    ``returned`` comes from ``change_movements``, ``sold`` holds new order lines.
    Unknown opening stock stays unknown; the quantities still count.
    """
    back = returned.groupBy("product_id").agg(
        F.sum(F.when(F.col("kind") == DELETED, F.col("change_qty"))).alias("_returned"),
        F.sum(F.when(F.col("kind") == RESTOCKED, F.col("change_qty"))).alias("_restocked"))
    gone = sold.groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    quantities = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c[1:] + "_qty") for c in ("_returned", "_restocked", "_sold")]
    return products.select("product_id", F.col("stock_qty").cast("bigint").alias("opening_stock")).join(
        back, "product_id", "left").join(gone, "product_id", "left").select("product_id", "opening_stock", *quantities).withColumn(
        "closing_stock", F.expr("opening_stock + returned_qty + restocked_qty - sold_qty"))


def with_closing_stock(products: DataFrame, account: DataFrame, returned: DataFrame, sold: DataFrame) -> DataFrame:
    """Products with their closing stock, stamped with the time of their last movement."""
    times = returned.select("product_id", "changed_at").union(sold.select("product_id", "requested_at"))
    last = times.groupBy("product_id").agg(F.max("changed_at").alias("_moved_at"))
    closing = account.select("product_id", F.col("closing_stock").cast("int").alias("_stock"))
    return products.join(closing, "product_id", "left").join(last, "product_id", "left").withColumns({
        "stock_qty": F.col("_stock"), "updated_at": F.coalesce("_moved_at", "updated_at")}).select(*products.columns)
