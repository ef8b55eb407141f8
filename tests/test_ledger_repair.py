"""Ledger repair: against SQL, on reasons that almost match, and run again on its own result."""

import pytest

from souk.operators import inventory as I
from souk.plans import inventory as jobs
from souk.sources.sinks import read_output
from souk.sources.tables import load_tables
from tests.oracle import assert_same_rows, table_frame


@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_corrections_match_sql_and_leave_nothing_to_correct(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(jobs.repair_ledger(spark, root), root, jobs.REPAIR_LEDGER_SQL)
    t = load_tables(spark, root)
    added = read_output(spark, f"{jobs.run_repair_ledger(spark, root)}/inventory_transactions")
    assert added.count() == jobs.repair_ledger(spark, root).count() > 0
    repaired = t["inventory_transactions"].unionByName(added)
    assert I.ledger_corrections(t["products"], t["order_items"], repaired).isEmpty()
    assert added.join(t["inventory_transactions"], "inv_txn_id").isEmpty()


def test_only_exact_reasons_count(spark):
    products = table_frame(spark, "products", [dict(product_id=1), dict(product_id=2)])
    lines = table_frame(spark, "order_items", [
        dict(order_item_id=i, order_id=o, product_id=p, quantity=q) for i, o, p, q in [
            (1, 7, 1, 3), (1, 7, 1, 3), (2, 7, 1, 2), (3, 8, 1, 4), (4, 7, 9, 5)]])
    ledger = table_frame(spark, "inventory_transactions", [
        dict(inv_txn_id=i, product_id=p, change_qty=q, reason=r) for i, (p, q, r) in enumerate([
            (1, -6, "order #7"), (1, 1, "order_item delete order #7"),
            (1, -4, "Order #8"), (1, -4, "order #08"), (1, -4, "order #8 "), (1, -4, "order #8\n"), (1, 4, "restock for order 8"), (1, -1, None),
            (2, -2, "order #12"), (2, -2, "order #99999999999999999999"), (3, -2, "order #12")])])
    rows = {tuple(r) for r in I.ledger_corrections(products, lines, ledger).collect()}
    assert rows == {(8, 1, 4, 0, -4), (12, 2, 0, 2, 2)}
