"""Order changes and checkout in one run: against SQL, and stopped after every step."""

import pytest

from souk.plans import activity, checkout
from souk.sources import sinks
from souk.sources.tables import load_tables
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_account_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(activity.process_order_activity(spark, root), root, activity.PROCESS_ORDER_ACTIVITY_SQL)


class Stopped(Exception):
    pass


def test_a_run_stopped_after_every_step_ends_like_one_that_was_not(spark, sf0001, scratch, monkeypatch):
    activity.run_order_activity(spark, sf0001, f"{scratch}/whole")
    real, steps = sinks.write_once, 0
    left = [0]

    def one_write(df, path, *more):
        if sinks.committed_attempt(spark, path) is None:
            if not left[0]:
                raise Stopped
            left[0] -= 1
        return real(df, path, *more)

    for module in (sinks, activity, checkout):
        monkeypatch.setattr(module, "write_once", one_write)
    while True:
        left[0] = 1
        try:
            activity.run_order_activity(spark, sf0001, f"{scratch}/stopped")
            break
        except Stopped:
            steps += 1
            # Nothing of an unfinished run can be seen.
            with pytest.raises(FileNotFoundError):
                activity.tables_after(spark, sf0001, f"{scratch}/stopped")
    assert steps > 10
    whole, stopped = (activity.tables_after(spark, sf0001, f"{scratch}/{n}") for n in ("whole", "stopped"))
    for name in activity.CHANGED:
        a, b = whole[name], stopped[name]
        assert a.count() == b.count() and a.exceptAll(b).isEmpty(), name


def test_the_ledger_moves_as_stock_does(spark, sf0001, scratch):
    before = load_tables(spark, sf0001)
    after = activity.tables_after(spark, sf0001, activity.run_order_activity(spark, sf0001, scratch + "/run"))

    def total(t, table, column):
        rows = t[table].dropDuplicates([t[table].columns[0]]).groupBy("product_id").sum(column).collect()
        return {r[0]: r[1] for r in rows}

    stock, moved = (({k: v - (b.get(k) or 0) for k, v in a.items() if v is not None}) for a, b in (
        (total(after, "products", "stock_qty"), total(before, "products", "stock_qty")),
        (total(after, "inventory_transactions", "change_qty"), total(before, "inventory_transactions", "change_qty"))))
    assert any(stock.values())
    assert all(moved.get(p, 0) == change for p, change in stock.items())
    ids = after["inventory_transactions"].select("inv_txn_id")
    assert ids.count() == ids.distinct().count()
