import pytest

from souk.plans import inventory as P
from tests.oracle import assert_same_rows

CASES = [
    ("restock_transitions", P.RESTOCK_TRANSITIONS_SQL),
    ("double_restocks", P.DOUBLE_RESTOCKS_SQL),
    ("restock_orders", P.RESTOCK_ORDERS_SQL),
    ("apply_status_updates", P.APPLY_STATUS_UPDATES_SQL),
    ("deduct_stock", P.DEDUCT_STOCK_SQL),
    ("restore_stock", P.RESTORE_STOCK_SQL),
    ("reconcile_stock", P.RECONCILE_STOCK_SQL),
    ("apply_stock_deltas", P.APPLY_STOCK_DELTAS_SQL),
    ("stock_as_of", P.STOCK_AS_OF_SQL),
    ("recompute_order_totals", P.RECOMPUTE_ORDER_TOTALS_SQL),
    ("stockout_periods", P.STOCKOUT_PERIODS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_inventory_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    df = getattr(P, name)(spark, root)
    assert_same_rows(df, root, sql)
