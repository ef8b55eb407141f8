"""Settling payments: against SQL, by hand-worked splits, and after a stop."""

from decimal import Decimal as D

import pytest

from souk.functions.sequence import place_in_order, running_total
from souk.operators import payments as P
from souk.plans import payments as jobs
from souk.sources import sinks
from tests.oracle import assert_same_rows, table_frame


@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_settlements_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(jobs.settle_payments(spark, root), root, jobs.SETTLE_PAYMENTS_SQL)


def settled(spark, paid, headers, lines):
    payments = table_frame(spark, "payments", [
        dict(payment_id=i, order_id=o, amount=D(a), payment_status=s) for i, (o, a, s) in enumerate(paid)])
    orders = table_frame(spark, "order_headers", [dict(order_id=o, customer_id=c, order_status=s) for o, c, s in headers])
    items = table_frame(spark, "order_items", [
        dict(order_item_id=i, order_id=o, seller_id=s, item_total=D(a)) for i, (o, s, a) in enumerate(lines)])
    money = P.money_of_orders(orders, payments)
    rows = {(r.order_id, r.payee_id): (r.kind, str(r.amount)) for r in P.settlements(money, items).collect()}
    return rows, {r.payment_id: r.payment_status for r in P.mark_refunded(payments, money).collect()}


def test_cents_left_over_go_to_the_shares_that_lost_most(spark):
    rows, _ = settled(
        spark,
        [(1, "10.00", "success"), (2, "0.02", "success"), (3, "1.00", "success")],
        [(1, 90, "delivered"), (2, 90, "placed"), (3, 90, None)],
        [(1, 5, "1.00"), (1, 6, "1.00"), (1, 7, "1.00"),          # thirds: the odd cent goes to the lowest seller
         (2, 5, "1.00"), (2, 6, "1.00"), (2, 7, "1.00"),          # two cents for three sellers
         (3, 5, "1.00"), (3, 6, "5.00"), (3, 7, "-2.00"), (3, 8, "0.00")])
    assert rows == {
        (1, 5): ("payout", "3.34"), (1, 6): ("payout", "3.33"), (1, 7): ("payout", "3.33"),
        (2, 5): ("payout", "0.01"), (2, 6): ("payout", "0.01"), (2, 7): ("payout", "0.00"),
        (3, 5): ("payout", "0.17"), (3, 6): ("payout", "0.83")}


def test_refunded_and_held_money(spark):
    rows, statuses = settled(
        spark,
        [(1, "4.00", "Success "), (1, "1.00", "success"), (1, "9.00", "failed"), (2, "3.00", "success"),
         (3, "2.00", "success"), (4, "5.00", "success"), (4, "-5.00", "success"), (5, "1.00", None)],
        [(1, 90, "RETURNED"), (3, 91, "shipped"), (4, 92, "cancelled"), (5, 93, "cancelled")],
        [(1, 5, "5.00"), (2, 5, "3.00"), (3, 6, "-1.00")])
    assert rows == {(1, 90): ("refund", "5.00"), (2, None): ("held", "3.00"), (3, None): ("held", "2.00")}
    assert statuses == {0: "refunded", 1: "refunded", 2: "failed", 3: "success", 4: "success", 5: "success", 6: "success", 7: None}


def test_sellers_lines_are_summed_once(spark):
    """Totals and shares come from the same stored sums, so no task holds the lines of its orders twice."""
    due = spark.createDataFrame([(1, D(1000))], f"order_id bigint, cents {P.CENTS}")
    items = table_frame(spark, "order_items", [dict(order_item_id=i, order_id=1, seller_id=i % 2, item_total=D("1.00")) for i in range(4)])
    placed = []

    def kept(df, *order):
        placed.append(df._jdf.queryExecution().optimizedPlan().toString())
        return place_in_order(df, *order)

    with pytest.MonkeyPatch.context() as m:
        m.setattr(P, "place_in_order", kept)
        assert sorted(map(tuple, P.split_among_sellers(due, items).collect())) == [(1, 0, 500), (1, 1, 500)]
    assert "item_total" not in placed[0]


def test_only_rounded_shares_are_ranked(spark):
    # Made-up orders: an even split, one seller, thirds, and one without money; a repeated line, lines without order or seller.
    due = spark.createDataFrame([(1, D(1000)), (2, D(999)), (3, D(100)), (None, D(5))], f"order_id bigint, cents {P.CENTS}")
    lines = [(1, 1, 5), (2, 1, 6), (3, 2, 5), (4, 3, 7), (5, 3, 6), (6, 3, 5), (6, 3, 5), (7, 4, 5), (8, None, 5), (9, 1, None)]
    items = table_frame(spark, "order_items", [
        dict(order_item_id=i, order_id=o, seller_id=s, item_total=D("2.00")) for i, o, s in lines])
    ranked = []

    def kept(placed, *more):
        ranked.extend(r.order_id for r in placed.collect())
        return running_total(placed, *more)

    with pytest.MonkeyPatch.context() as m:
        m.setattr(P, "running_total", kept)
        rows = sorted(map(tuple, P.split_among_sellers(due, items).collect()))
    assert rows == [(1, 5, 500), (1, 6, 500), (2, 5, 999), (3, 5, 34), (3, 6, 33), (3, 7, 33)]
    assert ranked == [3, 3, 3]


def test_no_payments(spark):
    assert settled(spark, [], [(1, 90, "returned")], [(1, 5, "5.00")]) == ({}, {})


def test_a_stopped_run_settles_nothing_twice(spark, sf0001, scratch, monkeypatch):
    real = jobs.write_once

    def stopped_at_payments(df, path, *more):
        if path.endswith("/payments"):
            raise RuntimeError("stopped")
        return real(df, path, *more)

    monkeypatch.setattr(jobs, "write_once", stopped_at_payments)
    with pytest.raises(RuntimeError):
        jobs.run_settle_payments(spark, sf0001, scratch)
    first = sinks.committed_attempt(spark, f"{scratch}/settlements")
    monkeypatch.setattr(jobs, "write_once", real)
    jobs.run_settle_payments(spark, sf0001, scratch)
    assert sinks.committed_attempt(spark, f"{scratch}/settlements") == first
    assert sinks.committed_attempt(spark, f"{scratch}/payments")
