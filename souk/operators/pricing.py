"""Cart pricing and coupons, as checkout computes them.

A cart line is priced from the product's current price and discount.  Unit price
and line total are each rounded from the exact net price; the cart subtotal sums
the exact lines and is rounded once, so it can differ from the sum of rounded
line totals by a few cents.  Coupons are matched by code under the case-,
accent- and trailing-space-blind comparison and applied by their own rules.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import LINE_TOTAL, REPORT_SUM, UNIT_PRICE, exact_line, flat_off, net_price, percent_off, to_money
from ..functions.sequence import place_in_order, running_total
from ..functions.text import blind, blind_equals, is_blank
from ..functions.times import utc_date


def price_lines(cart_items: DataFrame, products: DataFrame) -> DataFrame:
    """Cart lines of known products with seller, exact line value and stored prices.

    Adds ``exact_total`` (unrounded, NULL without a discount), ``unit_price`` and
    ``item_total`` (both NULL when the discount is NULL or either overflows its
    column), and ``invalid`` for lines checkout cannot store.
    """
    prod = products.select("product_id", "seller_id", "price", "discount_percent")
    joined = cart_items.join(prod, "product_id")
    net = net_price("price", "discount_percent")
    exact = exact_line(net, "quantity")
    unit = to_money(net, UNIT_PRICE)
    total = to_money(exact, LINE_TOTAL)
    ok = unit.isNotNull() & total.isNotNull()
    return joined.select(
        "cart_item_id", "cart_id", "product_id", "seller_id", "quantity", "added_at",
        exact.alias("exact_total"),
        F.when(ok, unit).alias("unit_price"),
        F.when(ok, total).alias("item_total"),
        (~ok).alias("invalid"),
    )


def price_cart_lines(cart_items: DataFrame, products: DataFrame) -> DataFrame:
    return price_lines(cart_items, products).select(
        "cart_item_id", "cart_id", "product_id", "seller_id", "quantity", "unit_price", "item_total"
    )


def cart_totals(priced: DataFrame) -> DataFrame:
    """Per cart: rounded subtotal of exact lines, and whether any line is unstorable."""
    return priced.groupBy("cart_id").agg(
        F.sum("exact_total").alias("_exact"),
        F.max(F.col("invalid").cast("int")).alias("_invalid"),
    ).select(
        "cart_id",
        to_money(F.col("_exact"), LINE_TOTAL).alias("_rounded"),
        F.col("_exact").isNotNull().alias("_has_priced"),
        (F.col("_exact") < 0).alias("below_zero"),
        (F.col("_invalid") == 1).alias("has_invalid_line"),
    ).select(
        "cart_id",
        # No priced line gives 0.00; a subtotal beyond decimal(12,2) stays NULL.
        F.when(F.col("_has_priced"), F.col("_rounded")).otherwise(F.lit(0).cast(LINE_TOTAL)).alias("subtotal"),
        (F.col("_has_priced") & F.col("_rounded").isNull()).alias("subtotal_overflow"),
        "has_invalid_line", "below_zero",
    )


def cart_subtotals(carts: DataFrame, cart_items: DataFrame, products: DataFrame) -> DataFrame:
    """The current priced subtotal of every cart; 0.00 for a cart with nothing priced."""
    totals = cart_totals(price_lines(cart_items, products))
    return carts.select("cart_id").join(totals, "cart_id", "left").select(
        "cart_id",
        F.when(F.col("subtotal_overflow"), F.lit(None))
        .otherwise(F.coalesce("subtotal", F.lit(0).cast(LINE_TOTAL))).cast(LINE_TOTAL).alias("subtotal"),
    )


def customer_carts(carts: DataFrame) -> DataFrame:
    """Each customer's cart: the lowest ``cart_id`` they own."""
    return carts.groupBy("customer_id").agg(F.min("cart_id").alias("cart_id"))


def resolve_carts(requests: DataFrame, carts: DataFrame) -> DataFrame:
    """Requests with their customer's cart id, NULL when the customer has none.

    Carts are first narrowed to the requesting customers, so a small batch of
    requests aggregates a few carts, not the whole table.
    """
    asking = requests.select("customer_id").distinct()
    mine = carts.join(asking, "customer_id", "left_semi")
    return requests.join(customer_carts(mine), "customer_id", "left")


def coupon_codes(coupons: DataFrame) -> DataFrame:
    """One row per code under the blind comparison, holding the lowest ``coupon_id``."""
    return coupons.groupBy(blind("code").alias("_code")).agg(F.min("coupon_id").alias("coupon_id"))


def code_matches(codes: DataFrame, coupons: DataFrame) -> DataFrame:
    """``coupon_code, coupon_id`` for each distinct non-blank code; NULL id for an unknown code.

    Only the distinct codes are compared under the collation, so callers join
    the result back to their rows on the raw text, an ordinary hash join.
    """
    distinct = codes.select("coupon_code").filter(~is_blank("coupon_code")).distinct()
    return distinct.join(coupon_codes(coupons), blind("coupon_code") == F.col("_code"), "left").select(
        "coupon_code", "coupon_id")


def resolve_coupons(requests: DataFrame, coupons: DataFrame) -> DataFrame:
    """``request_id, coupon_id`` for requests naming a code; NULL id for an unknown code."""
    named = requests.filter(~is_blank("coupon_code"))
    return named.join(code_matches(named, coupons), "coupon_code", "left").select("request_id", "coupon_id")


def in_window(as_of: Column) -> Column:
    """A coupon's date test; a NULL start skips it, a NULL end never expires."""
    return F.col("valid_from").isNull() | (
        (as_of >= F.col("valid_from")) & (F.col("valid_to").isNull() | (as_of <= F.col("valid_to")))
    )


def coupons_in_window(coupons: DataFrame, as_of: dt.date) -> DataFrame:
    return coupons.filter(in_window(F.lit(as_of))).select("coupon_id", "code")


def discounted(quotes: DataFrame, coupons: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Add ``coupon_id`` (the applied coupon, else NULL) and ``discounted_total``.

    ``quotes`` holds ``request_id``, ``coupon_code``, ``requested_at`` and
    ``subtotal``.  A coupon applies on the UTC date of the request when it is in
    its window, the subtotal reaches its minimum (NULL as 0) and its type is known.
    ``codes`` is a cheaper frame holding every ``coupon_code`` of the quotes (the
    requests they came from); without it the codes are taken from ``quotes``.
    """
    matched = code_matches(codes if codes is not None else quotes, coupons)
    terms = coupons.select(
        F.col("coupon_id").alias("_cid"), "discount_type", "discount_value", "valid_from", "valid_to",
        "min_order_amount", "max_discount_amount",
    )
    q = quotes.join(matched, "coupon_code", "left").join(terms, F.col("coupon_id") == F.col("_cid"), "left")
    s = F.col("subtotal")
    is_pct = blind_equals("discount_type", "percent")
    is_flat = blind_equals("discount_type", "flat")
    applies = (
        F.col("_cid").isNotNull()
        & in_window(utc_date("requested_at"))
        & (s >= F.coalesce(F.col("min_order_amount"), F.lit(0)))
        & (is_pct | is_flat)
    )
    applies = F.coalesce(applies, F.lit(False))
    total = (
        F.when(applies & is_pct, to_money(percent_off(s, "discount_value", "max_discount_amount"), LINE_TOTAL))
        .when(applies & is_flat, to_money(flat_off(s, "discount_value"), LINE_TOTAL))
        .otherwise(s)
    )
    off = s * F.col("discount_value") * F.lit(Decimal("0.01"))
    outcome = (
        F.when(is_blank("coupon_code"), F.lit("no_code"))
        .when(F.col("_cid").isNull(), F.lit("unknown_code"))
        .when(~F.coalesce(in_window(utc_date("requested_at")), F.lit(False)), F.lit("out_of_window"))
        .when(~F.coalesce(s >= F.coalesce(F.col("min_order_amount"), F.lit(0)), F.lit(False)), F.lit("under_minimum"))
        .when(~(is_pct | is_flat), F.lit("unknown_type"))
        .when(is_pct & F.col("max_discount_amount").isNotNull() & (off > F.col("max_discount_amount")),
              F.lit("percent_at_cap"))
        .when(is_pct, F.lit("percent"))
        .when(s < F.col("discount_value"), F.lit("flat_floored"))
        .otherwise(F.lit("flat"))
    )
    return q.select(
        *quotes.columns,
        F.when(applies, F.col("_cid")).alias("coupon_id"),
        total.alias("discounted_total"),
        F.col("_cid").alias("matched_coupon_id"),
        outcome.alias("coupon_outcome"),
    )


def apply_coupons(requests: DataFrame, carts: DataFrame, cart_items: DataFrame, products: DataFrame,
                  coupons: DataFrame) -> DataFrame:
    """Quote each request whose customer has a cart, on the stored carts, and apply its coupon."""
    subtotals = cart_subtotals(carts, cart_items, products)
    quotes = resolve_carts(requests, carts).filter(F.col("cart_id").isNotNull()).join(subtotals, "cart_id", "left")
    quotes = quotes.select("request_id", "cart_id", "coupon_code", "requested_at", "subtotal")
    return discounted(quotes, coupons, codes=requests).select(
        "request_id", "cart_id", "subtotal", "coupon_id", "discounted_total"
    )


def coupon_outcomes(requests: DataFrame, carts: DataFrame, cart_items: DataFrame, products: DataFrame,
                    coupons: DataFrame) -> DataFrame:
    """Why each quoted request's coupon did or did not apply.

    Outcomes, first match wins: ``no_code``, ``unknown_code``, ``out_of_window``,
    ``under_minimum``, ``unknown_type``, ``percent_at_cap`` (the percentage
    exceeds the coupon's cap), ``percent``, ``flat_floored`` (the amount exceeds
    the subtotal, so the total stops at zero) and ``flat``.
    """
    subtotals = cart_subtotals(carts, cart_items, products)
    quotes = resolve_carts(requests, carts).filter(F.col("cart_id").isNotNull()).join(subtotals, "cart_id", "left")
    quotes = quotes.select("request_id", "cart_id", "coupon_code", "requested_at", "subtotal")
    return discounted(quotes, coupons, codes=requests).select(
        "request_id", "coupon_code", "matched_coupon_id", "coupon_outcome", "subtotal", "discounted_total")


def coupon_uses(receipts: DataFrame, requests: DataFrame, coupons: DataFrame) -> DataFrame:
    """``request_id, created_order_id, coupon_id, subtotal, discounted_total`` of every accepted request.

    ``coupon_id`` is the coupon that applied, NULL if none did.
    """
    quotes = receipts.select("request_id", "created_order_id", "subtotal").join(
        requests.select("request_id", "coupon_code", "requested_at"), "request_id")
    return discounted(quotes, coupons).select(
        "request_id", "created_order_id", "coupon_id", "subtotal", "discounted_total")


def coupon_overuse(uses: DataFrame, coupons: DataFrame) -> DataFrame:
    """Coupons used more often than their limit allows, and the discount given beyond it.

    ``uses`` comes from ``coupon_uses``; uses count by ``request_id``, and a NULL
    limit means none.  Only uses of overused coupons are numbered, and those of a
    very popular one spread over several tasks.
    """
    counts = uses.filter("coupon_id is not null").groupBy("coupon_id").agg(F.count(F.lit(1)).alias("uses"))
    over = coupons.select("coupon_id", "code", "usage_limit").join(counts, "coupon_id").filter("uses > usage_limit")
    spent = uses.join(over.select("coupon_id", "usage_limit"), "coupon_id").select(
        "coupon_id", "request_id", "usage_limit", (F.col("subtotal") - F.col("discounted_total")).alias("_off"),
        F.lit(1).alias("_one"))
    numbered = running_total(place_in_order(spent, "coupon_id", "request_id"), "coupon_id", "_one", "_use")
    excess = numbered.filter("_use > usage_limit").groupBy("coupon_id").agg(F.sum("_off").alias("_excess"))
    return over.join(excess, "coupon_id").select(
        "coupon_id", "code", "usage_limit", "uses", F.col("_excess").cast(REPORT_SUM).alias("excess_discount"))
