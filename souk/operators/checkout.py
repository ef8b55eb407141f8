"""Batch checkout: turn a DataFrame of cart requests into orders.

One call of the marketplace's checkout takes a customer's cart, prices it,
applies a coupon, writes an order header and its lines, lowers stock, logs one
sale movement per line and empties the cart.  Here a whole batch of requests is
decided at once.  Decisions never read stock or coupon usage and every customer
has one cart, so requests of different customers commute; for one customer the
first valid request by ``request_id`` wins and later ones find an empty cart.

Reject reasons, first match wins: ``no_cart``, ``empty_cart`` (subtotal at most
zero, or already emptied by an earlier accepted request), ``bad_payment_method``
and ``invalid_line`` (an unstorable line price or subtotal).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import assign_ids
from ..functions.ledger import SALE_PREFIX, reason
from ..functions.money import LINE_TOTAL
from ..functions.text import canonical
from ..sources.schemas import PAYMENT_METHODS
from . import pricing


def requested_lines(requests: DataFrame, carts: DataFrame, cart_items: DataFrame, products: DataFrame,
                    emptied: DataFrame | None = None) -> DataFrame:
    """Priced cart lines of the carts the requests name, and only those.

    A micro-batch of a few requests then prices a few carts, not every cart.
    Carts in ``emptied`` (``cart_id``, emptied by earlier checkouts) have no lines.
    """
    wanted = pricing.resolve_carts(requests.select("customer_id").distinct(), carts).select("cart_id").filter(
        F.col("cart_id").isNotNull()).distinct()
    if emptied is not None:
        wanted = wanted.join(emptied.select("cart_id"), "cart_id", "left_anti")
    return pricing.price_lines(cart_items.join(wanted, "cart_id", "left_semi"), products)


def decide(requests: DataFrame, carts: DataFrame, priced: DataFrame) -> DataFrame:
    """Every request with its cart, subtotal and ``reason`` (NULL when accepted).

    ``priced`` holds the priced lines of (at least) the requested carts.
    """
    totals = pricing.cart_totals(priced)
    q = pricing.resolve_carts(requests, carts).join(totals, "cart_id", "left")
    subtotal = F.coalesce(F.col("subtotal"), F.when(~F.coalesce("subtotal_overflow", F.lit(False)), F.lit(0)))
    method = canonical("payment_method", PAYMENT_METHODS)
    bad_method = F.col("payment_method").isNotNull() & method.isNull()
    invalid = F.coalesce(F.col("has_invalid_line"), F.lit(False)) | F.coalesce(F.col("subtotal_overflow"), F.lit(False))
    q = q.select(
        *requests.columns, "cart_id",
        subtotal.cast(LINE_TOTAL).alias("subtotal"),
        method.alias("method"),
        F.when(F.col("cart_id").isNull(), "no_cart")
        .when((subtotal <= 0) | F.col("below_zero"), "empty_cart")
        .when(bad_method, "bad_payment_method")
        .when(invalid, "invalid_line")
        .alias("cart_reason"),
    )
    # The first request of each customer that passes every test empties the
    # cart; later requests of that customer then see an empty cart.  A grouped
    # minimum (partially aggregated) handles a customer with very many requests.
    first_ok = (
        q.filter(F.col("cart_reason").isNull())
        .groupBy("customer_id")
        .agg(F.min("request_id").alias("_first_ok"))
    )
    q = q.join(first_ok, "customer_id", "left")
    emptied = F.col("_first_ok").isNotNull() & (F.col("request_id") > F.col("_first_ok"))
    why = (
        F.when(F.col("cart_reason") == "no_cart", F.lit("no_cart"))
        .when((F.col("cart_reason") == "empty_cart") | emptied, F.lit("empty_cart"))
        .otherwise(F.col("cart_reason"))
    )
    return q.withColumn("reason", why).drop("cart_reason", "_first_ok")


@dataclass
class CheckoutResult:
    """Everything a batch checkout produces; all lazily defined DataFrames."""

    receipts: DataFrame
    rejects: DataFrame
    order_headers: DataFrame
    order_lines: DataFrame
    products: DataFrame
    movements: DataFrame
    cart_items: DataFrame
    accepted: DataFrame


def number_orders(decided: DataFrame, max_order_id: int, materialise=None) -> DataFrame:
    """Accepted requests with ``created_order_id`` = max existing id + rank by request id."""
    accepted = decided.filter(F.col("reason").isNull())
    return assign_ids(accepted, ["request_id"], "created_order_id", max_order_id, materialise=materialise)


def build_lines(accepted: DataFrame, priced: DataFrame, max_line_id: int, materialise=None) -> DataFrame:
    """One order line per priced cart line (a known product) in each accepted cart."""
    lines = priced.join(
        accepted.select("cart_id", F.col("created_order_id").alias("order_id"), "requested_at"), "cart_id"
    )
    numbered = assign_ids(lines, ["order_id", "cart_item_id"], "order_item_id", max_line_id, materialise=materialise)
    return numbered.select(
        "order_item_id", "order_id", "product_id", "seller_id", "unit_price", "quantity", "item_total",
        "requested_at",
    )


def build_headers(accepted: DataFrame, lines: DataFrame) -> DataFrame:
    totals = lines.groupBy("order_id").agg(F.sum("item_total").alias("_total"))
    return accepted.join(totals, accepted["created_order_id"] == totals["order_id"], "left").select(
        F.col("created_order_id").alias("order_id"),
        "customer_id",
        F.lit("placed").alias("order_status"),
        F.coalesce(F.col("_total"), F.lit(0)).cast(LINE_TOTAL).alias("total_amount"),
        F.col("address").alias("shipping_address"),
        F.col("requested_at").alias("placed_at"),
        F.col("requested_at").alias("updated_at"),
        F.col("method").alias("payment_method"),
        F.lit(0).cast("decimal(8,2)").alias("shipping_charge"),
    )


def with_discounted_totals(headers: DataFrame, accepted: DataFrame, coupons: DataFrame) -> DataFrame:
    """Headers that store what the customer pays after the coupon, not the sum of their lines."""
    quotes = accepted.select("request_id", "coupon_code", "requested_at", "subtotal", "created_order_id")
    totals = pricing.discounted(quotes, coupons).select(
        F.col("created_order_id").alias("order_id"), F.col("discounted_total").cast(LINE_TOTAL).alias("total_amount"))
    return headers.drop("total_amount").join(totals, "order_id").select(headers.columns)


def build_receipts(accepted: DataFrame, headers: DataFrame, coupons: DataFrame) -> DataFrame:
    quotes = accepted.select("request_id", "coupon_code", "requested_at", "subtotal", "created_order_id")
    with_coupon = pricing.discounted(quotes, coupons)
    return with_coupon.join(
        headers.select(F.col("order_id").alias("created_order_id"), "total_amount"), "created_order_id"
    ).select("request_id", "created_order_id", "subtotal", "discounted_total", "total_amount")


def lower_stock(products: DataFrame, lines: DataFrame, now=None) -> DataFrame:
    """Products with stock lowered by their new lines (NULL stays NULL), touched ones stamped."""
    sold = lines.groupBy("product_id").agg(F.sum("quantity").alias("_sold"), F.max("requested_at").alias("_at"))
    stamp = F.col("_at") if now is None else F.lit(now)
    return products.join(sold, "product_id", "left").select(
        *[
            (F.col("stock_qty") - F.coalesce(F.col("_sold"), F.lit(0))).cast("int").alias("stock_qty")
            if c == "stock_qty"
            else F.when(F.col("_sold").isNotNull(), stamp).otherwise(F.col("updated_at")).alias("updated_at")
            if c == "updated_at"
            else F.col(c)
            for c in products.columns
        ]
    )


def ledger_rows(lines: DataFrame, max_line_id: int, max_txn_id: int) -> DataFrame:
    """One sale movement per new line.

    Line ids run consecutively from ``max_line_id``, so
    ``max_txn_id + (order_item_id - max_line_id)`` is a new, unique ledger id
    without another ranking pass.
    """
    txn = (F.lit(max_txn_id) + F.col("order_item_id") - F.lit(max_line_id)).cast("bigint")
    return lines.select(
        txn.alias("inv_txn_id"),
        "product_id",
        (-F.col("quantity")).cast("int").alias("change_qty"),
        reason(SALE_PREFIX, "order_id").alias("reason"),
        F.col("requested_at").alias("created_at"),
    )


def clear_carts(cart_items: DataFrame, accepted: DataFrame) -> DataFrame:
    """Cart lines left after the accepted carts are emptied (lines of unknown products too)."""
    return cart_items.join(accepted.select("cart_id"), "cart_id", "left_anti").select(*cart_items.columns)
