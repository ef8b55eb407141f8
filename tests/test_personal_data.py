"""The export of personal data: against SQL, whole records, and no secrets."""

import json

import pytest

from souk.operators.personal_data import records_of_users
from souk.plans import personal_data as jobs
from souk.sources.tables import Tables
from tests.oracle import assert_same_rows, table_frame


@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_export_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(jobs.export_user_data(spark, root), root, jobs.EXPORT_USER_DATA_SQL)
    assert jobs.export_records(spark, root).filter("record like '%password_hash%'").isEmpty()


def test_records_are_whole_and_belong_to_the_customer(spark):
    rows = {
        "users": [dict(user_id=1, username="ann", password_hash="made up"), dict(user_id=2, username="bob")],
        "products": [dict(product_id=5, seller_id=2), dict(product_id=6, seller_id=99)],
        "order_headers": [dict(order_id=7, customer_id=1), dict(order_id=7, customer_id=1), dict(order_id=8, customer_id=99)],
        "order_items": [dict(order_item_id=3, order_id=7, product_id=5, seller_id=2), dict(order_item_id=4, order_id=8, product_id=5)],
        "reviews": [dict(review_id=1, product_id=5, customer_id=1)],
        "carts": [], "cart_items": [], "checkout_requests": [], "order_changes": [],
    }
    found = records_of_users(Tables(spark, None, {n: table_frame(spark, n, r) for n, r in rows.items()})).collect()
    assert sorted(tuple(r)[:3] for r in found) == [
        (1, "order_headers", 7), (1, "order_items", 3), (1, "reviews", 1), (1, "users", 1), (2, "products", 5), (2, "users", 2)]
    ann = json.loads(next(r.record for r in found if r.row_key == 1 and r.table_name == "users"))
    assert ann["username"] == "ann" and ann["email"] is None and "password_hash" not in ann


def test_whole_records_are_exchanged_twice_at_most(spark, sf0001):
    """Once to find their user and once to be sorted; copies are found while sorting."""
    found = records_of_users(Tables(spark, sf0001))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1
    above, below = plan.split("RepartitionByExpression")
    assert "first(order_items" in above and "first(quantity" not in below and "StructsToJson" not in below
