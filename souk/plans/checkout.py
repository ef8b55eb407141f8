"""The batch checkout job and the queries that read its outputs.

``run_checkout`` decides a whole table of checkout requests and writes, under one
run folder in the shared work folder: the new order headers and lines, products
with lowered stock, the appended ledger movements, the cart lines that remain,
the receipts and the rejects.  Intermediate results (decided requests, numbered
orders, numbered lines) are written once and read back, so each output derives
from one computed copy.  The run folder is named by a digest of the inputs and
every output is committed once, so a run stopped part-way is simply run again
and creates no order twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import max_key, max_keys
from ..functions.money import REPORT_SUM
from ..operators import checkout as C
from ..operators import pricing
from ..session import work_dir
from ..sources.sinks import all_committed, input_fingerprint, read_output, write_all, write_and_read, write_once
from ..sources.tables import load_tables, table_path

INPUTS = ("checkout_requests", "carts", "cart_items", "products", "coupons", "order_headers", "order_items",
          "inventory_transactions")


def checkout_folder(spark: SparkSession, root: str) -> str:
    digest = input_fingerprint(spark, [table_path(root, n) for n in INPUTS])
    return f"{work_dir(spark)}/checkout/run={digest}"


def checkout_into(t, requests: DataFrame, max_order: int, max_line: int, max_txn: int, out: str,
                  emptied: DataFrame | None = None, keep_discount: bool = False) -> DataFrame:
    """Decide ``requests`` against the stored carts and write every checkout output under ``out``.

    Carts in ``emptied`` were emptied by earlier checkouts.  New order, line and
    ledger ids continue from the given maxima.  Returns the new lines with their
    request time (read from the stored, numbered rows).
    """
    spark = requests.sparkSession
    priced = write_and_read(C.requested_lines(requests, t["carts"], t["cart_items"], t["products"], emptied),
                            f"{out}/_priced")
    decided = write_and_read(C.decide(requests, t["carts"], priced), f"{out}/_decided")
    accepted = C.number_orders(decided, max_order, lambda df: write_and_read(df, f"{out}/_accepted"))
    lines = C.build_lines(accepted, priced, max_line, lambda df: write_and_read(df, f"{out}/_lines"))
    headers = C.build_headers(accepted, lines)
    if keep_discount:
        headers = C.with_discounted_totals(headers, accepted, t["coupons"])
    write_all(spark, out, {
        "order_headers": headers,
        "order_items": lines.drop("requested_at"),
        "inventory_transactions": C.ledger_rows(lines, max_line, max_txn),
        "accepted": accepted.select("request_id", "cart_id", "created_order_id"),
        "rejects": decided.filter(F.col("reason").isNotNull()).select("request_id", "reason"),
    })
    write_once(C.build_receipts(accepted, read_output(spark, f"{out}/order_headers"), t["coupons"]),
               f"{out}/receipts")
    return lines


def run_checkout(spark: SparkSession, root: str, out: str | None = None, keep_discount: bool = False) -> str:
    """Run the batch checkout over the tables at ``root``; returns the output folder.

    Orders store the sum of their lines as their total, or with ``keep_discount``
    the total after the coupon.
    """
    out = out or checkout_folder(spark, root) + ("-discounted" if keep_discount else "")
    if all_committed(spark, out, ("products", "cart_items")):
        return out
    t = load_tables(spark, root)
    maxima = max_keys((t["order_headers"], "order_id"), (t["order_items"], "order_item_id"),
                      (t["inventory_transactions"], "inv_txn_id"))
    lines = checkout_into(t, t["checkout_requests"], *maxima, out, keep_discount=keep_discount)
    # Touched products are stamped with the time of their latest sale.
    write_all(spark, out, {
        "products": C.lower_stock(t["products"], lines),
        "cart_items": C.clear_carts(t["cart_items"], read_output(spark, f"{out}/accepted")),
    })
    return out


def _output(spark: SparkSession, root: str, name: str) -> DataFrame:
    out = checkout_folder(spark, root)
    run_checkout(spark, root, out)
    return read_output(spark, f"{out}/{name}")


def checkout_receipts(spark: SparkSession, root: str) -> DataFrame:
    return _output(spark, root, "receipts").select(
        "request_id", "created_order_id", "subtotal", "discounted_total", "total_amount")


def checkout_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _output(spark, root, "rejects").select("request_id", "reason")


def checkout_order_headers(spark: SparkSession, root: str) -> DataFrame:
    return _output(spark, root, "order_headers")


def checkout_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return _output(spark, root, "order_items").select(
        "order_item_id", "order_id", "product_id", "seller_id", "unit_price", "quantity", "item_total")


def checkout_stock_levels(spark: SparkSession, root: str) -> DataFrame:
    return _output(spark, root, "products").select("product_id", "stock_qty")


def checkout_ledger_entries(spark: SparkSession, root: str) -> DataFrame:
    return _output(spark, root, "inventory_transactions")


def clear_carts(spark: SparkSession, root: str) -> DataFrame:
    return _output(spark, root, "cart_items").select("cart_item_id", "cart_id", "product_id", "quantity", "added_at")


def cart_subtotals(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return pricing.cart_subtotals(t["carts"], t["cart_items"], t["products"])


def price_cart_lines(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return pricing.price_cart_lines(t["cart_items"], t["products"])


def resolve_coupons(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return pricing.resolve_coupons(t["checkout_requests"], t["coupons"])


COUPON_DATE = "2024-12-15"


def coupons_in_window(spark: SparkSession, root: str) -> DataFrame:
    import datetime as dt

    t = load_tables(spark, root)
    return pricing.coupons_in_window(t["coupons"], dt.date.fromisoformat(COUPON_DATE))


def apply_coupons(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return pricing.apply_coupons(t["checkout_requests"], t["carts"], t["cart_items"], t["products"], t["coupons"])


def coupon_outcomes(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return pricing.coupon_outcomes(t["checkout_requests"], t["carts"], t["cart_items"], t["products"], t["coupons"])


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order ids for every checkout request: largest existing order id + rank of request id."""
    from ..functions.ids import assign_ids as number

    t = load_tables(spark, root)
    start = max_key(t["order_headers"], "order_id")
    return number(t["checkout_requests"].select("request_id"), ["request_id"], "order_id", start)


def checkout_keep_discount(spark: SparkSession, root: str) -> DataFrame:
    """Checkout whose new orders store the total after the coupon; their lines keep their prices."""
    out = run_checkout(spark, root, keep_discount=True)
    t = load_tables(spark, root)
    uses = pricing.coupon_uses(read_output(spark, f"{out}/receipts"), t["checkout_requests"], t["coupons"])
    lines = read_output(spark, f"{out}/order_items").groupBy("order_id").agg(F.sum("item_total").cast(REPORT_SUM).alias("lines_total"))
    headers = read_output(spark, f"{out}/order_headers").select("order_id", "total_amount")
    return uses.withColumnRenamed("created_order_id", "order_id").join(headers, "order_id").join(lines, "order_id").select(
        "request_id", "order_id", "coupon_id", "lines_total", "total_amount")


def coupon_overuse(spark: SparkSession, root: str) -> DataFrame:
    """Coupons that the batch checkout applies more often than their limit allows, and the discount beyond it."""
    t = load_tables(spark, root)
    uses = pricing.coupon_uses(_output(spark, root, "receipts"), t["checkout_requests"], t["coupons"])
    return pricing.coupon_overuse(uses, t["coupons"])


# Plain-SQL statements of what the checkout queries return.
_BLIND = "lower(strip_accents(rtrim({})))"

_PRICED_SQL = """
cc AS (SELECT customer_id, MIN(cart_id) AS cart_id FROM carts GROUP BY customer_id),
pl AS (
  SELECT ci.cart_item_id, ci.cart_id, ci.product_id, p.seller_id, ci.quantity, ci.added_at,
         CAST(p.price AS DECIMAL(10,2)) * CAST(100 - p.discount_percent AS DECIMAL(4,0)) * 0.01 AS net
  FROM cart_items ci JOIN products p ON p.product_id = ci.product_id),
pl2 AS (
  SELECT *, CAST(net AS DECIMAL(38,4)) * quantity AS exact,
         TRY_CAST(net AS DECIMAL(10,2)) AS up0,
         TRY_CAST(CAST(net AS DECIMAL(38,4)) * quantity AS DECIMAL(12,2)) AS it0
  FROM pl),
priced AS (
  SELECT *, CASE WHEN up0 IS NOT NULL AND it0 IS NOT NULL THEN up0 END AS unit_price,
            CASE WHEN up0 IS NOT NULL AND it0 IS NOT NULL THEN it0 END AS item_total
  FROM pl2),
ct AS (
  SELECT cart_id, SUM(exact) AS ex, BOOL_OR(unit_price IS NULL) AS bad FROM priced GROUP BY cart_id)
"""

_DECIDED_SQL = "WITH " + _PRICED_SQL + """,
q AS (
  SELECT r.*, cc.cart_id,
     CASE WHEN ct.ex IS NULL THEN CAST(0 AS DECIMAL(12,2)) ELSE TRY_CAST(ct.ex AS DECIMAL(12,2)) END AS subtotal,
     (ct.ex IS NOT NULL AND TRY_CAST(ct.ex AS DECIMAL(12,2)) IS NULL) AS ovf, ct.ex,
     COALESCE(ct.bad, false) AS bad,
     """ + _BLIND.format("r.payment_method") + """ AS pm
  FROM checkout_requests r LEFT JOIN cc ON cc.customer_id = r.customer_id LEFT JOIN ct ON ct.cart_id = cc.cart_id),
q2 AS (
  SELECT *, CASE WHEN cart_id IS NULL THEN 'no_cart'
      WHEN subtotal <= 0 OR ex < 0 THEN 'empty_cart'
      WHEN payment_method IS NOT NULL AND pm NOT IN ('card','netbanking','upi','cod') THEN 'bad_payment_method'
      WHEN bad OR ovf THEN 'invalid_line' END AS r0 FROM q),
fo AS (SELECT customer_id, MIN(request_id) AS first_ok FROM q2 WHERE r0 IS NULL GROUP BY customer_id),
dec AS (
  SELECT q2.*, CASE WHEN r0 = 'no_cart' THEN 'no_cart'
                    WHEN r0 = 'empty_cart' OR request_id > fo.first_ok THEN 'empty_cart' ELSE r0 END AS reason
  FROM q2 LEFT JOIN fo USING (customer_id)),
acc AS (
  SELECT *, (SELECT COALESCE(MAX(order_id), 0) FROM order_headers) + ROW_NUMBER() OVER (ORDER BY request_id) AS oid
  FROM dec WHERE reason IS NULL),
nl AS (
  SELECT (SELECT COALESCE(MAX(order_item_id), 0) FROM order_items)
           + ROW_NUMBER() OVER (ORDER BY acc.oid, priced.cart_item_id) AS order_item_id,
         acc.oid AS order_id, priced.product_id, priced.seller_id, priced.unit_price, priced.quantity,
         priced.item_total, acc.requested_at
  FROM acc JOIN priced ON priced.cart_id = acc.cart_id),
tot AS (SELECT order_id, SUM(item_total) AS s FROM nl GROUP BY order_id)
"""

CHECKOUT_REJECTS_SQL = _DECIDED_SQL + "SELECT request_id, reason FROM dec WHERE reason IS NOT NULL"

CHECKOUT_ORDER_LINES_SQL = _DECIDED_SQL + """
SELECT order_item_id, order_id, product_id, seller_id, unit_price, quantity, item_total FROM nl"""

CHECKOUT_ORDER_HEADERS_SQL = _DECIDED_SQL + """
SELECT acc.oid AS order_id, acc.customer_id, 'placed' AS order_status,
       CAST(COALESCE(tot.s, 0) AS DECIMAL(12,2)) AS total_amount, acc.address AS shipping_address,
       acc.requested_at AS placed_at, acc.requested_at AS updated_at,
       CASE WHEN acc.payment_method IS NULL THEN NULL ELSE acc.pm END AS payment_method,
       CAST(0 AS DECIMAL(8,2)) AS shipping_charge
FROM acc LEFT JOIN tot ON tot.order_id = acc.oid"""

CHECKOUT_STOCK_LEVELS_SQL = _DECIDED_SQL + """
SELECT p.product_id, CAST(p.stock_qty - COALESCE(s.q, 0) AS INTEGER) AS stock_qty
FROM products p LEFT JOIN (SELECT product_id, SUM(quantity) AS q FROM nl GROUP BY product_id) s
  ON s.product_id = p.product_id"""

CLEAR_CARTS_SQL = _DECIDED_SQL + """
SELECT cart_item_id, cart_id, product_id, quantity, added_at FROM cart_items
WHERE cart_id NOT IN (SELECT cart_id FROM acc)"""

_COUPON_SQL = """
cp AS (SELECT """ + _BLIND.format("code") + """ AS k, MIN(coupon_id) AS coupon_id FROM coupons GROUP BY 1),
quoted AS (
  SELECT x.*, cp.coupon_id AS cid,
         CAST(timezone('UTC', x.requested_at) AS DATE) AS d
  FROM quotes x LEFT JOIN cp
    ON rtrim(x.coupon_code) <> '' AND cp.k = """ + _BLIND.format("x.coupon_code") + """),
judged AS (
  SELECT quoted.*, c.discount_value, c.max_discount_amount, """ + _BLIND.format("c.discount_type") + """ AS kind,
         c.valid_from AS vf, c.valid_to AS vt, c.min_order_amount AS mn,
         COALESCE(cid IS NOT NULL
           AND (c.valid_from IS NULL OR (d >= c.valid_from AND (c.valid_to IS NULL OR d <= c.valid_to)))
           AND subtotal >= COALESCE(c.min_order_amount, 0)
           AND """ + _BLIND.format("c.discount_type") + """ IN ('percent', 'flat'), false) AS applies
  FROM quoted LEFT JOIN coupons c ON c.coupon_id = quoted.cid),
discounted AS (
  SELECT judged.*, CASE WHEN applies THEN cid END AS coupon_id,
    CASE WHEN coupon_code IS NULL OR rtrim(coupon_code) = '' THEN 'no_code'
         WHEN cid IS NULL THEN 'unknown_code'
         WHEN NOT COALESCE(vf IS NULL OR (d >= vf AND (vt IS NULL OR d <= vt)), false) THEN 'out_of_window'
         WHEN NOT COALESCE(subtotal >= COALESCE(mn, 0), false) THEN 'under_minimum'
         WHEN kind NOT IN ('percent', 'flat') OR kind IS NULL THEN 'unknown_type'
         WHEN kind = 'percent' AND max_discount_amount IS NOT NULL
              AND subtotal * discount_value * 0.01 > max_discount_amount THEN 'percent_at_cap'
         WHEN kind = 'percent' THEN 'percent'
         WHEN subtotal < discount_value THEN 'flat_floored'
         ELSE 'flat' END AS coupon_outcome,
    CASE WHEN applies AND kind = 'percent' THEN
           TRY_CAST(subtotal - LEAST(subtotal * discount_value * 0.01, COALESCE(max_discount_amount, subtotal))
                    AS DECIMAL(12,2))
         WHEN applies AND kind = 'flat' THEN CAST(GREATEST(0, subtotal - discount_value) AS DECIMAL(12,2))
         ELSE subtotal END AS discounted_total
  FROM judged)
"""

CHECKOUT_RECEIPTS_SQL = _DECIDED_SQL + """,
quotes AS (SELECT request_id, coupon_code, requested_at, subtotal, oid FROM acc),
""" + _COUPON_SQL + """
SELECT d.request_id, d.oid AS created_order_id, d.subtotal, d.discounted_total,
       CAST(COALESCE(tot.s, 0) AS DECIMAL(12,2)) AS total_amount
FROM discounted d LEFT JOIN tot ON tot.order_id = d.oid"""

CART_SUBTOTALS_SQL = "WITH " + _PRICED_SQL + """
SELECT c.cart_id, CASE WHEN ct.ex IS NULL THEN CAST(0 AS DECIMAL(12,2)) ELSE TRY_CAST(ct.ex AS DECIMAL(12,2)) END
FROM carts c LEFT JOIN ct ON ct.cart_id = c.cart_id"""

PRICE_CART_LINES_SQL = "WITH " + _PRICED_SQL + """
SELECT cart_item_id, cart_id, product_id, seller_id, quantity, unit_price, item_total FROM priced"""

RESOLVE_COUPONS_SQL = """
WITH cp AS (SELECT """ + _BLIND.format("code") + """ AS k, MIN(coupon_id) AS coupon_id FROM coupons GROUP BY 1)
SELECT r.request_id, cp.coupon_id FROM checkout_requests r
LEFT JOIN cp ON cp.k = """ + _BLIND.format("r.coupon_code") + """
WHERE r.coupon_code IS NOT NULL AND rtrim(r.coupon_code) <> ''"""

COUPONS_IN_WINDOW_SQL = """
SELECT coupon_id, code FROM coupons
WHERE valid_from IS NULL OR (DATE '2024-12-15' >= valid_from AND (valid_to IS NULL OR DATE '2024-12-15' <= valid_to))"""

APPLY_COUPONS_SQL = "WITH " + _PRICED_SQL + """,
quotes AS (
  SELECT r.request_id, cc.cart_id, r.coupon_code, r.requested_at,
         CASE WHEN ct.ex IS NULL THEN CAST(0 AS DECIMAL(12,2)) ELSE TRY_CAST(ct.ex AS DECIMAL(12,2)) END AS subtotal
  FROM checkout_requests r JOIN cc ON cc.customer_id = r.customer_id LEFT JOIN ct ON ct.cart_id = cc.cart_id),
""" + _COUPON_SQL + """
SELECT request_id, cart_id, subtotal, coupon_id, discounted_total FROM discounted"""

ASSIGN_IDS_SQL = """
SELECT request_id, (SELECT COALESCE(MAX(order_id), 0) FROM order_headers) + ROW_NUMBER() OVER (ORDER BY request_id)
FROM checkout_requests"""

COUPON_OUTCOMES_SQL = "WITH " + _PRICED_SQL + """,
quotes AS (
  SELECT r.request_id, cc.cart_id, r.coupon_code, r.requested_at,
         CASE WHEN ct.ex IS NULL THEN CAST(0 AS DECIMAL(12,2)) ELSE TRY_CAST(ct.ex AS DECIMAL(12,2)) END AS subtotal
  FROM checkout_requests r JOIN cc ON cc.customer_id = r.customer_id LEFT JOIN ct ON ct.cart_id = cc.cart_id),
""" + _COUPON_SQL + """
SELECT request_id, coupon_code, cid AS matched_coupon_id, coupon_outcome, subtotal, discounted_total FROM discounted"""

CHECKOUT_KEEP_DISCOUNT_SQL = _DECIDED_SQL + """,
quotes AS (SELECT request_id, coupon_code, requested_at, subtotal, oid FROM acc),
""" + _COUPON_SQL + """
SELECT d.request_id, d.oid AS order_id, d.coupon_id, CAST(tot.s AS DECIMAL(22,2)) AS lines_total,
       d.discounted_total AS total_amount
FROM discounted d LEFT JOIN tot ON tot.order_id = d.oid"""

COUPON_OVERUSE_SQL = _DECIDED_SQL + """,
quotes AS (SELECT request_id, coupon_code, requested_at, subtotal, oid FROM acc),
""" + _COUPON_SQL + """,
numbered AS (
  SELECT coupon_id, subtotal - discounted_total AS off, ROW_NUMBER() OVER (PARTITION BY coupon_id ORDER BY request_id) AS n
  FROM discounted WHERE coupon_id IS NOT NULL)
SELECT c.coupon_id, c.code, c.usage_limit, COUNT(*) AS uses,
       CAST(SUM(CASE WHEN n > c.usage_limit THEN off END) AS DECIMAL(22,2)) AS excess_discount
FROM numbered JOIN coupons c ON c.coupon_id = numbered.coupon_id
GROUP BY ALL HAVING COUNT(*) > c.usage_limit"""
