import pytest

from souk.plans import checkout as P
from tests.oracle import assert_same_rows

CASES = [
    ("checkout_rejects", P.CHECKOUT_REJECTS_SQL),
    ("checkout_receipts", P.CHECKOUT_RECEIPTS_SQL),
    ("checkout_order_headers", P.CHECKOUT_ORDER_HEADERS_SQL),
    ("checkout_order_lines", P.CHECKOUT_ORDER_LINES_SQL),
    ("checkout_stock_levels", P.CHECKOUT_STOCK_LEVELS_SQL),
    ("clear_carts", P.CLEAR_CARTS_SQL),
    ("cart_subtotals", P.CART_SUBTOTALS_SQL),
    ("price_cart_lines", P.PRICE_CART_LINES_SQL),
    ("resolve_coupons", P.RESOLVE_COUPONS_SQL),
    ("coupons_in_window", P.COUPONS_IN_WINDOW_SQL),
    ("apply_coupons", P.APPLY_COUPONS_SQL),
    ("assign_ids", P.ASSIGN_IDS_SQL),
    ("checkout_keep_discount", P.CHECKOUT_KEEP_DISCOUNT_SQL),
    ("coupon_overuse", P.COUPON_OVERUSE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_checkout_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    df = getattr(P, name)(spark, root)
    assert_same_rows(df, root, sql)


@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_ledger_entries_mirror_new_lines(spark, request, which):
    root = request.getfixturevalue(which)
    from souk.sources.tables import Tables

    ledger = [tuple(r) for r in P.checkout_ledger_entries(spark, root).collect()]
    lines = {r.order_item_id: r for r in P.checkout_order_lines(spark, root).collect()}
    headers = {r.order_id: r for r in P.checkout_order_headers(spark, root).collect()}
    assert len(ledger) == len(lines)
    ids = [r[0] for r in ledger]
    top = Tables(spark, root)["inventory_transactions"].agg({"inv_txn_id": "max"}).first()[0]
    assert len(set(ids)) == len(ids) and min(ids) > top
    want = sorted((l.product_id, -l.quantity, f"order #{l.order_id}", headers[l.order_id].placed_at)
                  for l in lines.values())
    assert sorted(r[1:] for r in ledger) == want


@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_coupon_outcomes_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(P.coupon_outcomes(spark, root), root, P.COUPON_OUTCOMES_SQL)
    kinds = {r.coupon_outcome for r in P.coupon_outcomes(spark, root).collect()}
    assert {"no_code", "unknown_code", "out_of_window", "percent", "flat"} <= kinds
