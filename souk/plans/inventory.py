"""Runnable inventory jobs: stock changes from sales, line deletions and status changes.

Jobs that change tables write their outputs under one run folder in the shared
work folder (named by a digest of the inputs) and never touch their inputs:
appended ledger movements as their own table, changed tables as new copies.
Each output is committed once, so a stopped job is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import assign_ids, max_key
from ..functions.times import instant
from ..operators import inventory as I
from ..operators import reports as R
from ..session import work_dir
from ..sources.sinks import all_committed, committed_attempt, input_fingerprint, read_output, write_all, write_and_read, write_once
from ..sources.tables import load_tables, table_path

STOCK_DELTAS_SINCE = "2024-12-01 00:00:00"
STOCK_AS_OF = "2024-06-30 23:59:59.999999"


def job_folder(spark: SparkSession, job: str, root: str, inputs: tuple[str, ...]) -> str:
    digest = input_fingerprint(spark, [table_path(root, n) for n in inputs])
    return f"{work_dir(spark)}/{job}/run={digest}"


def _ledger_rows(moves: DataFrame, order_by: list[str], ledger: DataFrame, at) -> DataFrame:
    """Movements numbered above the ledger's largest id, ready to append."""
    numbered = assign_ids(moves, order_by, "inv_txn_id", max_key(ledger, "inv_txn_id"))
    return numbered.select(
        "inv_txn_id", "product_id", F.col("change_qty").cast("int").alias("change_qty"), "reason",
        (at if not isinstance(at, str) else F.col(at)).alias("created_at"),
    )


def run_deduct_stock(spark: SparkSession, root: str) -> str:
    """Apply every order line as a new sale: lower stock, log one movement per line."""
    inputs = ("products", "order_items", "inventory_transactions")
    out = job_folder(spark, "deduct_stock", root, inputs)
    if committed_attempt(spark, f"{out}/products") is not None:
        return out
    t = load_tables(spark, root)
    now = F.current_timestamp()
    moves = I.sale_movements(t["order_items"], t["products"])
    write_once(_ledger_rows(moves, ["order_item_id"], t["inventory_transactions"], now),
               f"{out}/inventory_transactions")
    logged = read_output(spark, f"{out}/inventory_transactions")
    write_once(I.adjust_stock(t["products"], logged, now), f"{out}/products")
    return out


def deduct_stock(spark: SparkSession, root: str) -> DataFrame:
    out = run_deduct_stock(spark, root)
    return read_output(spark, f"{out}/products").select("product_id", "stock_qty")


def run_restore_stock(spark: SparkSession, root: str) -> str:
    """Apply deleted order lines: give stock back, log a movement each, drop the lines."""
    inputs = ("products", "order_items", "order_changes", "inventory_transactions")
    out = job_folder(spark, "restore_stock", root, inputs)
    if committed_attempt(spark, f"{out}/products") is not None:
        return out
    t = load_tables(spark, root)
    moves = I.line_delete_movements(t["order_changes"], t["products"])
    write_once(_ledger_rows(moves, ["seq"], t["inventory_transactions"], "changed_at"),
               f"{out}/inventory_transactions")
    deleted = I.deleted_lines(t["order_changes"]).select("order_item_id")
    write_once(t["order_items"].join(deleted, "order_item_id", "left_anti"), f"{out}/order_items")
    write_once(I.adjust_stock(t["products"], moves, F.current_timestamp()), f"{out}/products")
    return out


def restore_stock(spark: SparkSession, root: str) -> DataFrame:
    out = run_restore_stock(spark, root)
    return read_output(spark, f"{out}/products").select("product_id", "stock_qty")


def run_restock_orders(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Apply status changes; return stock per product for each cancellation or return."""
    inputs = ("order_headers", "order_items", "order_changes", "products", "inventory_transactions")
    out = out or job_folder(spark, "restock_orders", root, inputs)
    if all_committed(spark, out, ("inventory_transactions", "products", "order_headers")):
        return out
    t = load_tables(spark, root)
    applied = write_and_read(I.applied_status_changes(t["order_headers"], t["order_changes"]), f"{out}/_applied")
    moves = I.restock_movements(t["order_headers"], t["order_items"], t["order_changes"], t["products"], applied)
    # Numbering the movements writes them once, as the restock output.
    numbered = assign_ids(moves, ["seq", "product_id"], "inv_txn_id", max_key(t["inventory_transactions"], "inv_txn_id"),
                          materialise=lambda df: write_and_read(df, f"{out}/restocks"))
    stamped = numbered.join(t["order_changes"].select("seq", "changed_at").dropDuplicates(["seq"]), "seq", "left")
    write_all(spark, out, {
        "inventory_transactions": stamped.select(
            "inv_txn_id", "product_id", F.col("change_qty").cast("int").alias("change_qty"), "reason",
            F.col("changed_at").alias("created_at")),
        "products": I.adjust_stock(t["products"], numbered, F.current_timestamp()),
        "order_headers": I.apply_status_updates(t["order_headers"], t["order_changes"], applied),
    })
    return out


def restock_orders(spark: SparkSession, root: str) -> DataFrame:
    out = run_restock_orders(spark, root)
    return read_output(spark, f"{out}/restocks").select("seq", "order_id", "product_id", "change_qty", "reason")


def apply_status_updates(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the feed's statuses into the order headers and write the merged table."""
    inputs = ("order_headers", "order_changes")
    out = job_folder(spark, "apply_status_updates", root, inputs)
    t = load_tables(spark, root)
    write_once(I.apply_status_updates(t["order_headers"], t["order_changes"]), f"{out}/order_headers")
    return read_output(spark, f"{out}/order_headers").select("order_id", "order_status", "updated_at")


def recompute_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Replace header totals with the sum of their lines and write the new headers."""
    inputs = ("order_headers", "order_items")
    out = job_folder(spark, "recompute_order_totals", root, inputs)
    t = load_tables(spark, root)
    write_once(R.recompute_order_totals(t["order_headers"], t["order_items"]), f"{out}/order_headers")
    return read_output(spark, f"{out}/order_headers").select("order_id", "total_amount")


def run_repair_ledger(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Find sales that the ledger lacks or has wrong, and write the movements to append to it; stock stays as it is."""
    out = out or job_folder(spark, "repair_ledger", root, ("order_items", "inventory_transactions", "products"))
    t = load_tables(spark, root)
    found = write_and_read(I.ledger_corrections(t["products"], t["order_items"], t["inventory_transactions"]), f"{out}/corrections")
    if committed_attempt(spark, f"{out}/inventory_transactions") is None:
        write_once(_ledger_rows(I.correcting_movements(found), ["order_id", "product_id"], t["inventory_transactions"],
                                F.current_timestamp()), f"{out}/inventory_transactions")
    return out


def repair_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per order and product that needed a correction: units sold, units logged and the movement added."""
    return read_output(spark, f"{run_repair_ledger(spark, root)}/corrections")


def restock_transitions(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return I.restock_transitions(t["order_headers"], t["order_changes"])


def double_restocks(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return I.double_restocks(t["order_headers"], t["order_changes"])


def reconcile_stock(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return I.reconcile_stock(t["products"], t["inventory_transactions"])


def apply_stock_deltas(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return I.apply_stock_deltas(t["products"], t["inventory_transactions"], instant(STOCK_DELTAS_SINCE)).select(
        "product_id", "stock_qty", "touched"
    )


def stock_as_of(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return I.stock_as_of(t["inventory_transactions"], instant(STOCK_AS_OF))


def stockout_periods(spark: SparkSession, root: str) -> DataFrame:
    return I.stockout_periods(load_tables(spark, root)["inventory_transactions"])


# Plain-SQL statements of what the inventory queries return.
_BLIND = "lower(strip_accents(rtrim({})))"
_STATES = "('placed','confirmed','packed','shipped','delivered','cancelled','returned')"

_TRANSITIONS_SQL = f"""
WITH h AS (
  SELECT DISTINCT order_id,
         CASE WHEN {_BLIND.format('order_status')} IN {_STATES} THEN {_BLIND.format('order_status')}
              ELSE order_status END AS stored_status
  FROM order_headers),
c AS (
  SELECT DISTINCT seq, order_id, changed_at, {_BLIND.format('new_status')} AS new_status
  FROM order_changes WHERE op = 'status' AND {_BLIND.format('new_status')} IN {_STATES}),
a AS (
  SELECT c.*, COALESCE(LAG(c.new_status) OVER (PARTITION BY c.order_id ORDER BY c.seq), h.stored_status) AS old_status
  FROM c JOIN h ON h.order_id = c.order_id),
q AS (SELECT seq, order_id, old_status, new_status FROM a
      WHERE new_status IN ('cancelled', 'returned') AND new_status <> old_status)
"""

RESTOCK_TRANSITIONS_SQL = _TRANSITIONS_SQL + "SELECT * FROM q"

DOUBLE_RESTOCKS_SQL = _TRANSITIONS_SQL + """
SELECT order_id, COUNT(*) AS restocks FROM q GROUP BY order_id HAVING COUNT(*) >= 2"""

RESTOCK_ORDERS_SQL = _TRANSITIONS_SQL + """,
l AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items
      WHERE product_id IN (SELECT product_id FROM products)),
d AS (SELECT order_item_id, MIN(seq) AS del_seq FROM order_changes WHERE op = 'delete_line' GROUP BY order_item_id)
SELECT q.seq, q.order_id, l.product_id, CAST(SUM(l.quantity) AS BIGINT) AS change_qty,
       'restock for order ' || CAST(q.order_id AS VARCHAR) AS reason
FROM q JOIN l ON l.order_id = q.order_id LEFT JOIN d ON d.order_item_id = l.order_item_id
WHERE d.del_seq IS NULL OR d.del_seq > q.seq
GROUP BY q.seq, q.order_id, l.product_id"""

APPLY_STATUS_UPDATES_SQL = _TRANSITIONS_SQL + """,
f AS (SELECT order_id, arg_max(new_status, seq) AS st,
             arg_max(changed_at, CASE WHEN new_status <> old_status THEN seq END) AS at
      FROM a GROUP BY order_id),
hh AS (SELECT DISTINCT order_id, order_status, updated_at FROM order_headers)
SELECT hh.order_id, COALESCE(f.st, hh.order_status), COALESCE(f.at, hh.updated_at)
FROM hh LEFT JOIN f ON f.order_id = hh.order_id"""

DEDUCT_STOCK_SQL = """
SELECT p.product_id, CAST(p.stock_qty - COALESCE(s.q, 0) AS INTEGER) AS stock_qty
FROM products p LEFT JOIN (SELECT product_id, SUM(quantity) AS q FROM (SELECT DISTINCT * FROM order_items)
                           GROUP BY product_id) s ON s.product_id = p.product_id"""

RESTORE_STOCK_SQL = """
WITH d AS (SELECT order_item_id, arg_min(product_id, seq) AS product_id, arg_min(quantity, seq) AS quantity
           FROM order_changes WHERE op = 'delete_line'
           GROUP BY order_item_id, CASE WHEN order_item_id IS NULL THEN seq END)
SELECT p.product_id, CAST(p.stock_qty + COALESCE(s.q, 0) AS INTEGER) AS stock_qty
FROM products p LEFT JOIN (SELECT product_id, SUM(quantity) AS q FROM d GROUP BY product_id) s
  ON s.product_id = p.product_id"""

RECONCILE_STOCK_SQL = """
WITH b AS (SELECT product_id, SUM(change_qty) AS s FROM (SELECT DISTINCT * FROM inventory_transactions)
           GROUP BY product_id)
SELECT p.product_id, p.stock_qty, CAST(COALESCE(b.s, 0) AS BIGINT) AS ledger_balance,
       CAST(p.stock_qty - COALESCE(b.s, 0) AS BIGINT) AS difference
FROM products p LEFT JOIN b ON b.product_id = p.product_id"""

APPLY_STOCK_DELTAS_SQL = """
WITH b AS (SELECT product_id, SUM(change_qty) AS s FROM (SELECT DISTINCT * FROM inventory_transactions)
           WHERE created_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' GROUP BY product_id)
SELECT p.product_id, CAST(p.stock_qty + COALESCE(b.s, 0) AS INTEGER) AS stock_qty, b.product_id IS NOT NULL AS touched
FROM products p LEFT JOIN b ON b.product_id = p.product_id"""

STOCK_AS_OF_SQL = """
SELECT product_id, CAST(SUM(change_qty) AS BIGINT) AS balance FROM (SELECT DISTINCT * FROM inventory_transactions)
WHERE created_at <= TIMESTAMPTZ '2024-06-30 23:59:59.999999+00' GROUP BY product_id"""

_LINES_TOTAL = """
WITH h AS (SELECT DISTINCT * FROM order_headers),
     t AS (SELECT order_id, SUM(item_total) AS s FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
"""

RECOMPUTE_ORDER_TOTALS_SQL = _LINES_TOTAL + """
SELECT DISTINCT h.order_id, CAST(COALESCE(t.s, 0) AS DECIMAL(12,2)) AS total_amount
FROM h LEFT JOIN t ON t.order_id = h.order_id
"""

STOCKOUT_PERIODS_SQL = """
WITH m AS (SELECT product_id, created_at, SUM(change_qty) AS c FROM (SELECT DISTINCT * FROM inventory_transactions)
           GROUP BY product_id, created_at),
b AS (SELECT product_id, created_at, SUM(c) OVER (PARTITION BY product_id ORDER BY created_at) AS balance FROM m),
f AS (SELECT *, COALESCE(LAG(balance) OVER (PARTITION BY product_id ORDER BY created_at), 1) > 0 AS above_before FROM b),
s AS (SELECT product_id, created_at AS started_at FROM f WHERE balance <= 0 AND above_before),
e AS (SELECT s.*, (SELECT MIN(created_at) FROM b WHERE b.product_id = s.product_id AND b.created_at > started_at AND balance > 0)
             AS ended_at FROM s)
SELECT e.product_id, e.started_at, e.ended_at, CAST(MIN(b.balance) AS BIGINT) AS lowest_balance
FROM e JOIN b ON b.product_id = e.product_id AND b.created_at >= e.started_at
             AND (e.ended_at IS NULL OR b.created_at < e.ended_at)
GROUP BY ALL"""

REPAIR_LEDGER_SQL = r"""
WITH s AS (SELECT order_id, product_id, SUM(quantity) AS q
           FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items) GROUP BY ALL),
n AS (SELECT DISTINCT inv_txn_id, product_id, change_qty, reason FROM inventory_transactions),
o AS (SELECT DISTINCT order_id FROM order_items UNION
      SELECT TRY_CAST(regexp_extract(reason, '#([0-9]+)$', 1) AS BIGINT) FROM n),
l AS (SELECT order_id, product_id, -SUM(change_qty) AS q FROM n
      JOIN o ON reason IN ('order #' || order_id, 'order_item delete order #' || order_id) GROUP BY ALL)
SELECT order_id, product_id, CAST(COALESCE(s.q, 0) AS BIGINT) AS sold_qty, CAST(COALESCE(l.q, 0) AS BIGINT) AS logged_qty,
       CAST(COALESCE(l.q, 0) - COALESCE(s.q, 0) AS BIGINT) AS change_qty
FROM s FULL JOIN l USING (order_id, product_id)
WHERE COALESCE(s.q, 0) <> COALESCE(l.q, 0) AND product_id IN (SELECT product_id FROM products)"""
