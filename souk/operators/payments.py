"""What was paid for orders, and whom the money belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import REPORT_SUM, cent
from ..functions.sequence import place_in_order, running_total
from ..functions.text import blind_equals, in_domain
from ..session import ensure_checkpoint_dir
from ..sources.schemas import PAYMENT_STATES, RESTOCK_STATES
from .reports import distinct_lines, distinct_orders

# Whole cents of one order, small enough for exact products of two of them.
CENTS = "decimal(18,0)"


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Payments with identical repeated rows once (copies share ``payment_id``)."""
    return payments.dropDuplicates(["payment_id"])


def invalid_payments(payments: DataFrame) -> DataFrame:
    """Payments whose status is missing or none of the declared ones, ignoring case, accents and trailing spaces."""
    return distinct_payments(payments).filter(~F.coalesce(in_domain("payment_status", PAYMENT_STATES), F.lit(False)))


def reconcile_payments(order_headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: its total, what successful payments brought, and the balance (negative when overpaid).

    Payments without a valid status pay nothing and are counted.
    """
    paid = distinct_payments(payments).groupBy("order_id").agg(
        F.sum(F.when(blind_equals("payment_status", "success"), F.col("amount"))).alias("_paid"),
        F.count_if(~F.coalesce(in_domain("payment_status", PAYMENT_STATES), F.lit(False))).alias("_invalid"),
    )
    received = F.coalesce("_paid", F.lit(0)).cast(REPORT_SUM)
    return distinct_orders(order_headers).select("order_id", "total_amount").join(paid, "order_id", "left").select(
        "order_id", "total_amount", received.alias("paid"),
        (F.col("total_amount") - received).cast("decimal(23,2)").alias("balance"),
        F.coalesce("_invalid", F.lit(0)).cast("bigint").alias("invalid_payments"),
    )


def money_of_orders(order_headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order with money in hand: ``cents`` from successful payments, its customer, and whether it goes back to them.

    ``refund`` is true for cancelled and returned orders, false for others and NULL for orders without a header.
    """
    received = distinct_payments(payments).filter(blind_equals("payment_status", "success")).groupBy("order_id").agg(
        (F.sum("amount") * 100).cast(CENTS).alias("cents")).filter("cents > 0")
    headers = distinct_orders(order_headers).select(
        "order_id", "customer_id", F.coalesce(in_domain("order_status", RESTOCK_STATES), F.lit(False)).alias("refund"))
    return received.join(headers, "order_id", "left")


def split_among_sellers(due: DataFrame, order_items: DataFrame) -> DataFrame:
    """Split the ``cents`` of each order in proportion to what its sellers' lines add up to: order, seller, cents.

    Shares are rounded down. The cents left over go one each to the shares that
    lost most by rounding, ties to the lower seller. Sellers whose lines add up
    to zero or less get nothing. One task adds up an order's sellers, whose lines
    are summed before; ranking very many of them spreads over several tasks.
    """
    ensure_checkpoint_dir(order_items.sparkSession)
    # Summed once and stored, so that the tasks that split an order's money hold little else.
    weights = distinct_lines(order_items).filter("seller_id is not null").groupBy("order_id", "seller_id").agg(
        (F.sum("item_total") * 100).cast(CENTS).alias("_weight")).filter("_weight > 0").checkpoint()
    # An order's seller sums meet once: its total, the shares and the cents left over all come from that exchange.
    order = Window.partitionBy("order_id")
    shares = weights.join(due.filter("cents > 0").select("order_id", "cents"), "order_id").withColumn(
        "_whole", F.sum("_weight").over(order).cast(CENTS)).select(
        "order_id", "seller_id", "_whole", F.expr("cents * _weight div _whole").alias("_share"),
        F.expr("-(cents * _weight % _whole)").cast(CENTS).alias("_lost"))
    # What all shares of an order lost adds up to whole cents.
    shares = shares.withColumn("_all_lost", F.sum("_lost").over(order)).selectExpr(
        "order_id", "seller_id", "_share", "_lost", "-_all_lost div _whole as _left")
    placed = place_in_order(shares, "order_id", "_lost", "seller_id")
    # There are fewer cents left over than shares that lost something, so only these are ranked.
    ranked = running_total(placed.filter("_lost < 0").withColumn("_one", F.lit(1)), "order_id", "_one", "_rank")
    rounded = ranked.select("order_id", "seller_id", (F.col("_share") + (F.col("_rank") <= F.col("_left")).cast("int")).alias("cents"))
    return rounded.unionByName(placed.filter("_lost = 0").select("order_id", "seller_id", F.col("_share").alias("cents")))


def settlements(money: DataFrame, order_items: DataFrame) -> DataFrame:
    """Who gets the money of each order (``money_of_orders``), to the cent.

    ``refund`` goes back to the customer, ``payout`` on to the sellers. ``held``
    money has nobody to go to: its order has no header, or no line that earned
    anything. The amounts of an order add up to its money.
    """
    paid_out = split_among_sellers(money.filter("not refund"), order_items)
    without_seller = money.filter("not refund").join(paid_out.select("order_id"), "order_id", "left_anti")
    held = money.filter("refund is null").unionByName(without_seller)

    def rows(df: DataFrame, payee: str, kind: str) -> DataFrame:
        amount = (F.col("cents").cast("decimal(20,0)") * cent()).cast(REPORT_SUM)
        return df.select("order_id", F.expr(payee).alias("payee_id"), F.lit(kind).alias("kind"), amount.alias("amount"))

    return rows(money.filter("refund"), "customer_id", "refund").unionByName(rows(paid_out, "seller_id", "payout")).unionByName(
        rows(held, "cast(null as bigint)", "held"))


def mark_refunded(payments: DataFrame, money: DataFrame) -> DataFrame:
    """All payments; the successful ones of orders whose money went back to the customer become ``refunded``."""
    back = money.filter("refund").select("order_id", F.lit(True).alias("_back"))
    status = F.when(F.col("_back") & blind_equals("payment_status", "success"), F.lit("refunded")).otherwise(F.col("payment_status"))
    return distinct_payments(payments).join(back, "order_id", "left").withColumn("payment_status", status).select(*payments.columns)
