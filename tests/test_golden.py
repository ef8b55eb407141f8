"""Hand-worked cases on a small made-up marketplace: rounding, reject reasons,
coupons, restocks and deletes, with values worked out by hand."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from souk.operators import changes as CH
from souk.operators import pricing
from souk.operators.inventory import stockout_periods
from souk.plans import checkout as CP
from souk.plans import inventory as IP
from souk.plans import reports as RP
from souk.sources.sinks import read_output
from souk.sources.tables import Tables
from souk.streaming.stock import stock_movements
from tests.oracle import table_frame

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 6, 15, 12, 0, tzinfo=UTC)
T0 = dt.datetime(2025, 1, 1, tzinfo=UTC)

# Made-up rows: sellers 2, 3 and 4 (4 never sells), customers 10 to 15.
USERS = [dict(user_id=u, user_type=r, username=f"user{u}", email=f"u{u}@example.org", password_hash="x", created_at=T0)
         for u, r in [(2, "seller"), (3, "seller"), (4, "seller")] + [(c, "customer") for c in range(10, 16)]]
CATEGORIES = [dict(category_id=1, name="home", created_at=T0), dict(category_id=2, name="lamps", parent_id=1, created_at=T0)]
PRODUCTS = [
    dict(product_id=p, seller_id=s, category_id=2, name=n, price=D(pr), discount_percent=dp, stock_qty=st, is_active=a,
         sku=f"SKU{p}", created_at=T0, updated_at=T0)
    for p, s, n, pr, dp, st, a in [
        (101, 2, "lamp", "10.05", 10, 12, True), (102, 2, "desk", "400.00", 0, 10, True),
        (103, 3, "mug", "19.99", 15, 1, False), (104, 3, "rug", "50.00", None, None, True),
        (105, 3, "pen", "2.00", 0, 11, True),
    ]
]
CARTS = [dict(cart_id=c, customer_id=c, created_at=T0) for c in (10, 11, 12, 14, 15)]
CART_ITEMS = [dict(cart_item_id=i, cart_id=c, product_id=p, quantity=q, added_at=T0) for i, (c, p, q) in enumerate([
    (10, 101, 3), (10, 102, 1), (10, 101, 1), (11, 103, 4), (14, 104, 1), (15, 104, 1), (15, 102, 1)], start=1)]
REQUESTS = [dict(request_id=r, customer_id=c, payment_method=m, requested_at=NOW) for r, c, m in [
    (1, 10, "card"), (2, 11, "cheque"), (3, 11, "Card "), (4, 12, "upi"), (5, 13, "cod"), (6, 14, "cod"),
    (7, 15, "cod"), (8, 10, "cod")]]
LEDGER = [dict(inv_txn_id=p, product_id=p, change_qty=st, reason="initial stock via proc", created_at=T0)
          for p, st in [(101, 12), (102, 10), (103, 1), (105, 11)]]


def _write(spark, folder, tables):
    for name, rows in tables.items():
        table_frame(spark, name, rows).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def shop(spark):
    folder = tempfile.mkdtemp(prefix="souk-shop-")
    _write(spark, folder, {
        "users": USERS, "categories": CATEGORIES, "products": PRODUCTS, "carts": CARTS, "cart_items": CART_ITEMS,
        "checkout_requests": REQUESTS, "inventory_transactions": LEDGER, "coupons": [],
        "order_headers": [], "order_items": [], "reviews": [], "order_changes": [],
    })
    return folder


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_checkout_decisions_and_rounding(spark, shop):
    rejects = dict(_rows(CP.checkout_rejects(spark, shop), "request_id", "reason"))
    assert rejects == {2: "bad_payment_method", 4: "empty_cart", 5: "no_cart", 6: "empty_cart", 7: "invalid_line",
                       8: "empty_cart"}
    receipts = _rows(CP.checkout_receipts(spark, shop), "request_id", "created_order_id", "subtotal", "total_amount")
    assert receipts == [(1, 1, D("436.18"), D("436.19")), (3, 2, D("67.97"), D("67.97"))]
    lines = _rows(CP.checkout_order_lines(spark, shop), "order_item_id", "order_id", "product_id", "unit_price",
                  "item_total")
    assert lines == [(1, 1, 101, D("9.05"), D("27.14")), (2, 1, 102, D("400.00"), D("400.00")),
                     (3, 1, 101, D("9.05"), D("9.05")), (4, 2, 103, D("16.99"), D("67.97"))]
    headers = _rows(CP.checkout_order_headers(spark, shop), "order_id", "payment_method", "order_status")
    assert headers == [(1, "card", "placed"), (2, "card", "placed")]
    stock = dict(_rows(CP.checkout_stock_levels(spark, shop), "product_id", "stock_qty"))
    assert stock == {101: 8, 102: 9, 103: -3, 104: None, 105: 11}
    ledger = _rows(CP.checkout_ledger_entries(spark, shop), "product_id", "change_qty", "reason")
    assert ledger == [(101, -3, "order #1"), (101, -1, "order #1"), (102, -1, "order #1"), (103, -4, "order #2")]
    assert all(r.inv_txn_id > 105 for r in CP.checkout_ledger_entries(spark, shop).collect())
    left = _rows(CP.clear_carts(spark, shop), "cart_id")
    assert left == [(14,), (15,), (15,)]


@pytest.mark.parametrize(("keep_discount", "stored"), [(False, "436.19"), (True, "392.56")])
def test_checkout_may_store_the_discounted_total(spark, shop, tmp_path, keep_discount, stored):
    tables = {n: Tables(spark, shop)[n] for n in ("products", "carts", "cart_items", "order_headers", "order_items", "inventory_transactions")}
    for n, df in tables.items():
        df.write.parquet(f"{tmp_path}/{n}.parquet")
    _write(spark, str(tmp_path), {
        "checkout_requests": [dict(request_id=1, customer_id=10, payment_method="card", requested_at=NOW, coupon_code="TENTH")],
        "coupons": [dict(coupon_id=1, code="tenth", discount_type="percent", discount_value=D("10"), min_order_amount=D("100"),
                         valid_from=dt.date(2025, 1, 1), valid_to=dt.date(2025, 12, 31), created_at=T0)],
    })
    out = CP.run_checkout(spark, str(tmp_path), keep_discount=keep_discount)
    assert _rows(read_output(spark, f"{out}/order_headers"), "order_id", "total_amount") == [(1, D(stored))]
    assert _rows(read_output(spark, f"{out}/receipts"), "discounted_total", "total_amount") == [(D("392.56"), D(stored))]


@pytest.fixture(scope="module")
def after_checkout(spark, shop):
    """The shop with the checkout's orders, lines, stock and ledger rows in place."""
    out = CP.run_checkout(spark, shop)
    folder = tempfile.mkdtemp(prefix="souk-after-")
    frames = {
        "order_headers": read_output(spark, f"{out}/order_headers"),
        "order_items": read_output(spark, f"{out}/order_items"),
        "products": read_output(spark, f"{out}/products"),
        "inventory_transactions": Tables(spark, shop)["inventory_transactions"].unionByName(
            read_output(spark, f"{out}/inventory_transactions")),
        "cart_items": read_output(spark, f"{out}/cart_items"),
    }
    for n in ("users", "categories", "carts", "coupons", "reviews", "checkout_requests"):
        frames[n] = Tables(spark, shop)[n]
    frames["order_changes"] = table_frame(spark, "order_changes", [])
    for n, df in frames.items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{n}.parquet"))
    return folder


def test_reports_after_checkout(spark, after_checkout):
    top = [tuple(r) for r in RP.top_products(spark, after_checkout).select("product_id", "total_sold", "revenue").collect()]
    assert top == [(101, 4, D("36.19")), (103, 4, D("67.97")), (102, 1, D("400.00"))]
    sellers = _rows(RP.seller_sales(spark, after_checkout), "seller_id", "num_orders", "total_items_sold", "total_revenue")
    assert sellers == [(2, 1, 5, D("436.19")), (3, 1, 4, D("67.97")), (4, 0, None, None)]
    ranked = [r.seller_id for r in RP.sellers_by_revenue(spark, after_checkout).collect()]
    assert ranked == [2, 3, 4]
    low = dict(_rows(RP.low_stock_products(spark, after_checkout), "product_id", "stock_qty"))
    assert low == {101: 8, 102: 9, 103: -3}
    assert _rows(RP.monthly_revenue(spark, after_checkout), "month", "revenue") == [("2025-06", D("504.16"))]
    recon = {r.product_id: (r.stock_qty, r.ledger_balance, r.difference)
             for r in IP.reconcile_stock(spark, after_checkout).collect()}
    assert recon[101] == (8, 8, 0) and recon[104] == (None, 0, None)


def _with_changes(spark, base, changes):
    folder = tempfile.mkdtemp(prefix="souk-changes-")
    t = Tables(spark, base)
    for n in t:
        df = table_frame(spark, "order_changes", changes) if n == "order_changes" else t[n]
        df.coalesce(1).write.parquet(os.path.join(folder, f"{n}.parquet"))
    return folder


def _status(seq, order_id, status):
    return dict(seq=seq, changed_at=NOW + dt.timedelta(days=seq), op="status", order_id=order_id, new_status=status)


def test_cancel_twice_restocks_once(spark, after_checkout):
    root = _with_changes(spark, after_checkout, [_status(1, 1, "cancelled"), _status(2, 1, "Cancelled ")])
    moves = _rows(IP.restock_orders(spark, root), "product_id", "change_qty", "reason")
    assert moves == [(101, 4, "restock for order 1"), (102, 1, "restock for order 1")]
    out = IP.run_restock_orders(spark, root)
    stock = dict(_rows(read_output(spark, f"{out}/products"), "product_id", "stock_qty"))
    assert (stock[101], stock[102]) == (12, 10)
    assert RP.top_products(spark, root).count() == 3


def test_cancel_then_return_restocks_twice(spark, after_checkout):
    root = _with_changes(spark, after_checkout, [_status(1, 1, "cancelled"), _status(2, 1, "returned")])
    assert len(_rows(IP.restock_orders(spark, root), "seq", "product_id")) == 4
    out = IP.run_restock_orders(spark, root)
    stock = dict(_rows(read_output(spark, f"{out}/products"), "product_id", "stock_qty"))
    assert (stock[101], stock[102]) == (16, 11)
    assert _rows(IP.double_restocks(spark, root), "order_id", "restocks") == [(1, 2)]


def test_deleting_a_line_restores_stock_only(spark, after_checkout):
    change = dict(seq=1, changed_at=NOW, op="delete_line", order_id=2, order_item_id=4, product_id=103, quantity=4)
    root = _with_changes(spark, after_checkout, [change, change])  # a redelivered copy counts once
    assert dict(_rows(IP.restore_stock(spark, root), "product_id", "stock_qty"))[103] == 1
    out = IP.run_restore_stock(spark, root)
    assert read_output(spark, f"{out}/order_items").filter("order_id = 2").count() == 0
    assert _rows(read_output(spark, f"{out}/inventory_transactions"), "product_id", "change_qty", "reason") == [
        (103, 4, "order_item delete order #2")]


def test_deletes_cascade_block_and_detach(spark, after_checkout):
    t = Tables(spark, after_checkout)
    keys = spark.createDataFrame([(11,), (2,), (4,)], "user_id bigint")
    assert _rows(CH.blocked_user_deletes(t, keys), "user_id") == [(2,)]
    after = CH.delete_users(t, keys)
    assert _rows(after["order_headers"], "order_id") == [(1,)]
    assert _rows(after["order_items"], "order_id") == [(1,), (1,), (1,)]
    assert 11 not in {r.cart_id for r in after["carts"].collect()}
    assert {r.user_id for r in after["users"].collect()} == {2, 3, 10, 12, 13, 14, 15}
    assert dict(_rows(after["products"], "product_id", "stock_qty"))[103] == -3
    cats, prods = CH.delete_categories(t["categories"], t["products"], spark.createDataFrame([(1,)], "category_id bigint"))
    assert _rows(cats, "category_id", "parent_id") == [(2, None)]
    assert {r.category_id for r in prods.collect()} == {2}


COUPON_CASES = [
    # (discount_type, value, min, cap, valid_from, valid_to, code given, expected)
    ("percent", "10", None, None, None, None, "SAVE", "392.56"),
    ("percent", "10", None, None, None, None, "save ", "392.56"),
    ("percent", "10", None, "25", None, None, "SAVE", "411.18"),
    ("percent", "150", None, None, None, None, "SAVE", "0.00"),
    ("percent", "150", None, "1000", None, None, "SAVE", "-218.09"),
    ("flat", "30", None, "5", None, None, "SAVE", "406.18"),
    ("Flat", "999", None, None, None, None, "SAVE", "0.00"),
    ("flat", "30", "436.18", None, None, None, "SAVE", "406.18"),
    ("flat", "30", "436.19", None, None, None, "SAVE", "436.18"),
    ("flat", "30", None, None, "2025-06-15", "2025-06-15", "SAVE", "406.18"),
    ("flat", "30", None, None, "2025-01-01", "2025-06-14", "SAVE", "436.18"),
    ("flat", "30", None, None, "2025-06-16", "2025-12-31", "SAVE", "436.18"),
    ("flat", "30", None, None, None, "2025-06-14", "SAVE", "406.18"),
    ("flat", "30", None, None, "2025-01-01", None, "SAVE", "406.18"),
    ("flat", "30", None, None, None, None, "NOPE", "436.18"),
    ("flat", "30", None, None, None, None, "  ", "436.18"),
    ("flat", "30", None, None, None, None, None, "436.18"),
]


@pytest.mark.parametrize("case", COUPON_CASES)
def test_coupon_rules(spark, case):
    kind, value, minimum, cap, start, end, code, expected = case
    day = (lambda s: dt.date.fromisoformat(s) if s else None)
    coupons = table_frame(spark, "coupons", [dict(
        coupon_id=7, code="SAVE", discount_type=kind, discount_value=D(value),
        min_order_amount=D(minimum) if minimum else None, max_discount_amount=D(cap) if cap else None,
        valid_from=day(start), valid_to=day(end), created_at=T0)])
    quotes = spark.createDataFrame([(1, code, NOW, D("436.18"))],
                                   "request_id bigint, coupon_code string, requested_at timestamp, subtotal decimal(12,2)")
    got = pricing.discounted(quotes, coupons).select("discounted_total").first()[0]
    assert got == D(expected)


def test_percent_net_price_is_exact(spark):
    from souk.functions.money import exact_line, net_price
    df = spark.createDataFrame([(D("10.05"), 10, 3)], "price decimal(10,2), d tinyint, q int")
    r = df.select(net_price("price", "d").alias("n"), exact_line(net_price("price", "d"), "q").alias("l")).first()
    assert (r.n, r.l) == (D("9.0450"), D("27.1350"))
    assert df.select(F.round(exact_line(net_price("price", "d"), "q"), 2)).first()[0] == D("27.14")


def test_one_request_at_a_time_equals_the_batch(spark, shop):
    from souk.streaming import checkout as SC

    import pyarrow.parquet as pq

    src = tempfile.mkdtemp(prefix="souk-one-by-one-")
    for r in REQUESTS:
        path = os.path.join(src, f"checkout_requests-{r['request_id']:03d}.parquet")
        pq.write_table(table_frame(spark, "checkout_requests", [r]).toArrow(), path)
        stamp = 1_700_000_000 + 10 * r["request_id"]
        os.utime(path, (stamp, stamp))
    # One file per request, arriving in request order (a file stream orders files by
    # modification time); the stream takes one per micro-batch.
    out = tempfile.mkdtemp(prefix="souk-one-by-one-out-")
    SC.run_checkout_stream(spark, shop, src, out, max_files_per_trigger=1)
    batches = SC._batches(spark, out)
    assert len(batches) == len(REQUESTS)
    receipts = SC._read_all(spark, batches, "receipts", "request_id bigint, created_order_id bigint, "
                            "subtotal decimal(12,2), discounted_total decimal(12,2), total_amount decimal(12,2)")
    assert _rows(receipts, "*") == _rows(CP.checkout_receipts(spark, shop), "*")
    rejects = SC._read_all(spark, batches, "rejects", "request_id bigint, reason string")
    assert _rows(rejects, "*") == _rows(CP.checkout_rejects(spark, shop), "*")
    stock = SC.stock_after(spark, out, Tables(spark, shop)["products"])
    assert _rows(stock, "*") == _rows(CP.checkout_stock_levels(spark, shop), "*")


def test_stock_matches_ledger_after_checkout_and_restocks(spark, after_checkout):
    from souk.operators.inventory import reconcile_stock

    root = _with_changes(spark, after_checkout, [_status(1, 1, "cancelled"), _status(2, 1, "returned"),
                                                 _status(3, 2, "returned")])
    out = IP.run_restock_orders(spark, root)
    ledger = Tables(spark, root)["inventory_transactions"].unionByName(
        read_output(spark, f"{out}/inventory_transactions"))
    recon = reconcile_stock(read_output(spark, f"{out}/products"), ledger).collect()
    assert {r.product_id: r.difference for r in recon} == {101: 0, 102: 0, 103: 0, 104: None, 105: 0}


def test_deletes_leave_no_orphans(spark, after_checkout):
    from souk.operators import quality as Q

    t = Tables(spark, after_checkout)
    for name, keys in [("users", [(11,), (4,), (2,)]), ("order_headers", [(1,)]), ("carts", [(10,)])]:
        key = t[name].columns[0]
        changed, _ = CH.delete_cascade(t, name, spark.createDataFrame(keys, f"{key} bigint"))
        assert Q.check_foreign_keys(t.replace(**changed)).count() == 0, name


def test_deletions_without_a_line_each_give_stock_back(spark, after_checkout):
    def deletion(seq, product_id, quantity, line=None):
        return dict(seq=seq, changed_at=NOW, op="delete_line", order_id=1, order_item_id=line, product_id=product_id, quantity=quantity)

    changes = [deletion(1, 101, 1), deletion(2, 101, 1), deletion(2, 101, 1), deletion(3, 102, None), deletion(4, 102, 1, 2),
               deletion(5, 102, 1, 2), deletion(6, None, 3)]
    root = _with_changes(spark, after_checkout, changes)
    stock = dict(_rows(IP.restore_stock(spark, root), "product_id", "stock_qty"))
    assert (stock[101], stock[102]) == (10, 10)
    out = IP.run_restore_stock(spark, root)
    moves = _rows(read_output(spark, f"{out}/inventory_transactions"), "product_id", "change_qty", "reason")
    assert moves == [(101, 1, "order_item delete order #1"), (101, 1, "order_item delete order #1"), (102, 1, "order_item delete order #1")]
    streamed = stock_movements(Tables(spark, root)["order_items"].limit(0), Tables(spark, root)["order_changes"])
    assert _rows(streamed.filter("change_qty > 0 and product_id > 0"), "product_id", "change_qty") == [(101, 1), (101, 1), (102, 1)]


def test_stockouts(spark):
    def move(i, product_id, qty, day):
        return dict(inv_txn_id=i, product_id=product_id, change_qty=qty, created_at=T0 + dt.timedelta(days=day))

    # Product 2 is sold out and restocked at the same moment, which is no stockout.
    rows = [move(1, 1, 5, 0), move(2, 1, -5, 1), move(3, 1, -2, 2), move(4, 1, 3, 3), move(4, 1, 3, 3), move(5, 1, -1, 4),
            move(6, 2, 5, 0), move(7, 2, -5, 1), move(8, 2, 4, 1), move(9, 3, 0, 2)]
    got = [(r[0], r[1].day, r[2] and r[2].day, r[3]) for r in _rows(stockout_periods(table_frame(spark, "inventory_transactions", rows)),
           "product_id", "started_at", "ended_at", "lowest_balance")]
    assert got == [(1, 2, 4, -2), (1, 5, None, 0), (3, 3, None, 0)]


def test_coupon_uses_beyond_the_limit(spark):
    uses = spark.createDataFrame([(r, r, c, D("10.00"), D("10.00") - r) for r, c in [(1, 7), (2, 7), (3, 7), (4, 8), (5, None), (6, 9)]],
                                 "request_id bigint, created_order_id bigint, coupon_id bigint, subtotal decimal(12,2), discounted_total decimal(12,2)")
    coupons = table_frame(spark, "coupons", [dict(coupon_id=7, code="a", usage_limit=1), dict(coupon_id=8, code="b"),
                                             dict(coupon_id=9, code="c", usage_limit=-1)])
    assert _rows(pricing.coupon_overuse(uses, coupons), "coupon_id", "uses", "excess_discount") == [
        (7, 3, D("5.00")), (9, 1, D("6.00"))]
