"""Jobs over payments: comparing them with orders, and settling what was paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import payments as P
from ..sources.sinks import committed_attempt, read_output, write_and_read, write_once
from ..sources.tables import Tables, load_tables
from .inventory import job_folder


def reconcile_payments(t: Tables, out: str) -> DataFrame:
    """Per order: total, paid and balance. Payments without a valid status go to ``invalid_payments`` under ``out``."""
    write_once(P.invalid_payments(t["payments"]), f"{out}/invalid_payments")
    return P.reconcile_payments(t["order_headers"], t["payments"])


def run_settle_payments(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Settle the money of every order; returns the run folder.

    Writes ``settlements`` and then ``payments``, where refunded money is marked
    as such. The folder is named by a digest of the inputs, so a run that was
    stopped is started again, finds what it had written and settles no order twice.
    """
    out = out or job_folder(spark, "settle_payments", root, ("payments", "order_headers", "order_items"))
    if committed_attempt(spark, f"{out}/payments") is not None:
        return out
    t = load_tables(spark, root)
    money = write_and_read(P.money_of_orders(t["order_headers"], t["payments"]), f"{out}/_money")
    write_once(P.settlements(money, t["order_items"]), f"{out}/settlements")
    write_once(P.mark_refunded(t["payments"], money), f"{out}/payments")
    return out


def settle_payments(spark: SparkSession, root: str) -> DataFrame:
    """Per order and payee: the refund, payout or held amount."""
    return read_output(spark, f"{run_settle_payments(spark, root)}/settlements")


# The result in plain SQL.
SETTLE_PAYMENTS_SQL = """
WITH m AS (SELECT order_id, CAST(SUM(amount) * 100 AS HUGEINT) AS c
           FROM (SELECT DISTINCT payment_id, order_id, amount, payment_status FROM payments)
           WHERE lower(strip_accents(rtrim(payment_status, ' '))) = 'success' GROUP BY order_id HAVING SUM(amount) > 0),
h AS (SELECT DISTINCT order_id, customer_id,
             COALESCE(lower(strip_accents(rtrim(order_status, ' '))) IN ('cancelled', 'returned'), false) AS refund FROM order_headers),
w AS (SELECT order_id, seller_id, CAST(SUM(item_total) * 100 AS HUGEINT) AS w
      FROM (SELECT DISTINCT order_item_id, order_id, seller_id, item_total FROM order_items) GROUP BY ALL HAVING SUM(item_total) > 0),
s AS (SELECT m.order_id, w.seller_id, m.c, m.c * w.w // SUM(w.w) OVER o AS share, m.c * w.w % SUM(w.w) OVER o AS lost
      FROM m JOIN h ON h.order_id = m.order_id AND NOT h.refund JOIN w ON w.order_id = m.order_id WINDOW o AS (PARTITION BY m.order_id)),
p AS (SELECT order_id, seller_id, share + CASE WHEN ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY lost DESC, seller_id)
                                               <= c - SUM(share) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END AS c FROM s),
a AS (SELECT order_id, seller_id AS payee_id, 'payout' AS kind, c FROM p
      UNION ALL SELECT m.order_id, customer_id, 'refund', c FROM m JOIN h ON h.order_id = m.order_id AND h.refund
      UNION ALL SELECT m.order_id, NULL, 'held', c FROM m
      WHERE order_id NOT IN (SELECT order_id FROM p) AND order_id NOT IN (SELECT order_id FROM h WHERE refund))
SELECT order_id, payee_id, kind, CAST(CAST(c AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS amount FROM a"""
