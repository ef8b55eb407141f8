"""A period's order changes and checkout requests, applied to the stored marketplace in one run.

Changes to existing orders apply first, then checkout.  Every table of the new
state is written under one run folder, named by a digest of the inputs, and the
list of those tables is written last: that list is the single commit point.
Readers go through it, so they see all of a run or nothing, and a run that was
stopped is started again, finds what it had finished and applies nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import assign_ids, max_keys
from ..operators import activity as A
from ..operators import checkout as C
from ..operators import inventory as I
from ..operators.reports import distinct_lines
from ..sources.sinks import committed_attempt, read_output, write_all, write_and_read, write_once
from ..sources.tables import Tables, load_tables
from .checkout import CHECKOUT_ORDER_LINES_SQL, INPUTS, checkout_into
from .inventory import RESTOCK_ORDERS_SQL, job_folder

# The tables that a run replaces as a whole.
CHANGED = ("order_headers", "order_items", "products", "inventory_transactions", "cart_items")


def run_order_activity(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Apply all order changes, then all checkout requests; returns the run folder."""
    out = out or job_folder(spark, "order_activity", root, (*INPUTS, "order_changes"))
    if committed_attempt(spark, f"{out}/published") is not None:
        return out
    t = load_tables(spark, root)
    max_order, max_line, max_txn = max_keys(
        (t["order_headers"], "order_id"), (t["order_items"], "order_item_id"), (t["inventory_transactions"], "inv_txn_id"))

    def write(df: DataFrame, name: str) -> DataFrame:
        return write_and_read(df, f"{out}/{name}")

    applied = write(I.applied_status_changes(t["order_headers"], t["order_changes"]), "_applied")
    returned = write(A.change_movements(t, applied), "_returned")
    numbered = write(assign_ids(returned, ["seq", "product_id"], "inv_txn_id", max_txn), "_numbered")
    max_returned = max(max_txn, *max_keys((numbered, "inv_txn_id")))
    sold = checkout_into(t, t["checkout_requests"], max_order, max_line, max_returned, f"{out}/checkout")

    def new(name: str) -> DataFrame:
        return read_output(spark, f"{out}/checkout/{name}")

    account = write(A.stock_account(t["products"], returned, sold), "account")
    deleted = I.deleted_lines(t["order_changes"]).select("order_item_id")
    state = {
        "order_headers": I.apply_status_updates(t["order_headers"], t["order_changes"], applied).unionByName(new("order_headers")),
        "order_items": distinct_lines(t["order_items"]).join(deleted, "order_item_id", "left_anti").unionByName(new("order_items")),
        "products": A.with_closing_stock(t["products"], account, returned, sold),
        "inventory_transactions": I.distinct_ledger(t["inventory_transactions"]).unionByName(
            numbered.select("inv_txn_id", "product_id", F.col("change_qty").cast("int"), "reason", F.col("changed_at").alias("created_at"))
        ).unionByName(new("inventory_transactions")),
        "cart_items": C.clear_carts(t["cart_items"], new("accepted")),
        "rejected_requests": new("rejects").join(t["checkout_requests"], "request_id"),
    }
    write_all(spark, out, state)
    published = [(name, committed_attempt(spark, f"{out}/{name}")) for name in state]
    write_once(spark.createDataFrame(published, "table_name string, folder string").coalesce(1), f"{out}/published")
    return out


def tables_after(spark: SparkSession, root: str, out: str) -> Tables:
    """The marketplace after the finished run ``out``; tables that it left alone come from ``root``."""
    folders = dict(tuple(r) for r in read_output(spark, f"{out}/published").collect())
    return load_tables(spark, root).replace(**{n: spark.read.parquet(folders[n]) for n in CHANGED})


def process_order_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per product: opening stock, what deleted lines and restocks gave back, what was sold, and closing stock."""
    return read_output(spark, f"{run_order_activity(spark, root)}/account")


# The result in plain SQL.
PROCESS_ORDER_ACTIVITY_SQL = f"""
WITH d AS (SELECT DISTINCT seq, order_item_id, product_id, quantity FROM order_changes WHERE op = 'delete_line'),
d1 AS (SELECT * FROM d QUALIFY order_item_id IS NULL OR ROW_NUMBER() OVER (PARTITION BY order_item_id ORDER BY seq) = 1),
r AS (SELECT product_id, SUM(quantity) AS q FROM d1 GROUP BY product_id),
k AS (SELECT product_id, SUM(change_qty) AS q FROM ({RESTOCK_ORDERS_SQL}) GROUP BY product_id),
s AS (SELECT product_id, SUM(quantity) AS q FROM ({CHECKOUT_ORDER_LINES_SQL}) GROUP BY product_id)
SELECT p.product_id, CAST(p.stock_qty AS BIGINT) AS opening_stock, CAST(COALESCE(r.q, 0) AS BIGINT) AS returned_qty,
       CAST(COALESCE(k.q, 0) AS BIGINT) AS restocked_qty, CAST(COALESCE(s.q, 0) AS BIGINT) AS sold_qty,
       CAST(p.stock_qty + COALESCE(r.q, 0) + COALESCE(k.q, 0) - COALESCE(s.q, 0) AS BIGINT) AS closing_stock
FROM products p LEFT JOIN r ON r.product_id = p.product_id LEFT JOIN k ON k.product_id = p.product_id
LEFT JOIN s ON s.product_id = p.product_id"""
