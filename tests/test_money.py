"""Cart pricing against a plain Decimal model on random lines, odd values included."""

import random
from decimal import ROUND_HALF_UP, Decimal

from souk.operators import pricing

CENT = Decimal("0.01")


def _money(v, digits):
    r = v.quantize(CENT, rounding=ROUND_HALF_UP)
    return r if abs(r) < Decimal(10) ** (digits - 2) else None


def _lines(n=600, seed=7):
    rnd = random.Random(seed)
    products, items = [], []
    for p in range(1, 61):
        price = Decimal(rnd.choice([rnd.randint(0, 500000), rnd.randint(0, 9999999999)])) / 100
        disc = rnd.choice([None, 0, 10, 15, 33, 99, 100, 101, 127, -5, -128, rnd.randint(0, 100)])
        products.append((p, 1, price, disc))
    for i in range(n):
        q = rnd.choice([1, 2, 3, 0, -1, 7, 2147483647, rnd.randint(1, 50)])
        items.append((i, rnd.randint(1, 80), rnd.randint(1, 70), q))  # some carts, some unknown products
    return products, items


def test_prices_and_subtotals_match_a_decimal_model(spark):
    products, items = _lines()
    pdf = spark.createDataFrame(products, "product_id bigint, seller_id bigint, price decimal(10,2), "
                                          "discount_percent tinyint")
    cdf = spark.createDataFrame(items, "cart_item_id bigint, cart_id bigint, product_id bigint, quantity int")
    cdf = cdf.withColumn("added_at", cdf.cart_item_id.cast("timestamp"))
    priced = {r.cart_item_id: (r.unit_price, r.item_total) for r in pricing.price_cart_lines(cdf, pdf).collect()}
    byid = {p: (price, d) for p, _, price, d in products}
    exact_by_cart, invalid_by_cart, want = {}, {}, {}
    for i, cart, p, q in items:
        if p not in byid:
            continue
        price, d = byid[p]
        if d is None:
            want[i] = (None, None)
            invalid_by_cart[cart] = True
            continue
        net = price * (100 - d) / 100
        unit, total = _money(net, 10), _money(net * q, 12)
        ok = unit is not None and total is not None
        want[i] = (unit, total) if ok else (None, None)
        invalid_by_cart[cart] = invalid_by_cart.get(cart, False) or not ok
        exact_by_cart[cart] = exact_by_cart.get(cart, Decimal(0)) + net * q
    assert priced == want
    totals = {r.cart_id: (r.subtotal, r.has_invalid_line)
              for r in pricing.cart_totals(pricing.price_lines(cdf, pdf)).collect()}
    for cart, (sub, bad) in totals.items():
        exact = exact_by_cart.get(cart)
        expected = Decimal("0.00") if exact is None else _money(exact, 12)
        assert sub == expected, cart
        assert bad == invalid_by_cart[cart], cart
