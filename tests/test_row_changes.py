"""Row-level changes: conditional updates, deletes by key, change stamps, validated appends,
appends to stored tables and schema-driven cascades."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from souk.functions.times import instant
from souk.operators import changes as CH
from souk.operators.loading import append_rows
from souk.sources.sinks import append_query
from souk.sources.tables import Tables, scan_table
from tests.oracle import table_frame

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_update_where_and_delete_rows(spark):
    df = spark.createDataFrame([(1, 5), (2, 7), (3, None)], "k bigint, v int")
    up = CH.update_where(df, F.col("v") > 6, {"v": F.col("v") * 10})
    assert sorted(tuple(r) for r in up.collect()) == [(1, 5), (2, 70), (3, None)]
    keys = spark.createDataFrame([(2,), (2,), (9,)], "k bigint")
    assert sorted(r.k for r in CH.delete_rows(df, keys, "k").collect()) == [1, 3]


def test_touch_updated_at_stamps_only_changes(spark):
    old = spark.createDataFrame([(1, "a", None, T0), (2, "b", 3, T0)], "id bigint, x string, y int, updated_at timestamp")
    new = spark.createDataFrame([(1, "a", None, T0), (2, "b", 4, T0), (3, "c", 1, T0)],
                                "id bigint, x string, y int, updated_at timestamp")
    now = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    got = {r.id: r.updated_at.replace(tzinfo=dt.timezone.utc) for r in
           CH.touch_updated_at(old, new, "id", instant(now)).collect()}
    assert got == {1: T0, 2: now, 3: now}


def _shop(spark):
    # Made-up rows for the test.
    return Tables(spark, None, {
        "users": table_frame(spark, "users", [
            dict(user_id=u, user_type=r, username=f"n{u}", email=f"e{u}@x", password_hash="h", created_at=T0)
            for u, r in [(1, "seller"), (2, "customer"), (3, "customer")]]),
        "categories": table_frame(spark, "categories", [dict(category_id=1, name="c", created_at=T0)]),
        "products": table_frame(spark, "products", [
            dict(product_id=10, seller_id=1, category_id=1, name="p", price=D("1.00"), sku="AB", created_at=T0,
                 updated_at=T0)]),
        "order_headers": table_frame(spark, "order_headers", [
            dict(order_id=100, customer_id=2, order_status="placed", total_amount=D("2.00"), updated_at=T0),
            dict(order_id=101, customer_id=3, order_status="placed", total_amount=D("2.00"), updated_at=T0)]),
        "order_items": table_frame(spark, "order_items", [
            dict(order_item_id=1000, order_id=100, product_id=10, seller_id=1, unit_price=D("1.00"), quantity=2,
                 item_total=D("2.00")),
            dict(order_item_id=1001, order_id=101, product_id=10, seller_id=1, unit_price=D("1.00"), quantity=2,
                 item_total=D("2.00"))]),
        "reviews": table_frame(spark, "reviews", []),
        "carts": table_frame(spark, "carts", [dict(cart_id=5, customer_id=2, created_at=T0)]),
        "cart_items": table_frame(spark, "cart_items", [
            dict(cart_item_id=50, cart_id=5, product_id=10, quantity=1, added_at=T0)]),
        "inventory_transactions": table_frame(spark, "inventory_transactions", []),
    })


def test_append_rows_fills_defaults_and_rejects_bad_rows(spark):
    t = _shop(spark)
    batch = spark.createDataFrame([
        (11, 1, 1, "new", D("3.00"), "CD"),
        (12, 1, 1, "dup sku", D("3.00"), "ab "),   # repeats an existing SKU under the blind comparison
        (13, 9, 1, "no seller", D("3.00"), None),
        (10, 1, 1, "used key", D("3.00"), None),
        (14, 1, 1, None, D("3.00"), None),
    ], "product_id bigint, seller_id bigint, category_id bigint, name string, price decimal(10,2), sku string")
    t2, rejects = append_rows(t, "products", batch, instant("2025-06-01 00:00:00"))
    bad = {r.row_key: r.rules for r in rejects.collect()}
    assert bad == {12: ["unique:sku"], 13: ["foreign_key:seller_id"], 10: ["duplicate_key"], 14: ["not_null:name"]}
    added = t2["products"].filter("product_id = 11").first()
    assert (added.discount_percent, added.stock_qty, added.is_active) == (0, 0, True)
    assert t2["products"].count() == 2 and t["products"].count() == 1


def test_append_query_adds_files_to_a_stored_table(spark):
    root = tempfile.mkdtemp(prefix="souk-store-")
    rows = spark.createDataFrame([(1, 10, 5)], "inv_txn_id long, product_id long, change_qty long")
    append_query(rows, root, "inventory_transactions")
    append_query(rows.withColumn("inv_txn_id", F.lit(2)), root, "inventory_transactions")
    got = scan_table(spark, root, "inventory_transactions")
    assert got.count() == 2 and dict(got.dtypes)["change_qty"] == "int"
    assert os.path.isdir(os.path.join(root, "inventory_transactions.parquet"))


def test_cascade_from_orders_and_carts(spark):
    t = _shop(spark)
    changed, blocked = CH.delete_cascade(t, "order_headers", spark.createDataFrame([(100,)], "order_id bigint"))
    assert blocked.count() == 0
    assert sorted(changed) == ["order_headers", "order_items"]
    assert [r.order_item_id for r in changed["order_items"].collect()] == [1001]
    changed, _ = CH.delete_cascade(t, "carts", spark.createDataFrame([(5,)], "cart_id bigint"))
    assert changed["cart_items"].count() == 0


def test_restrictions_block_products_and_sellers(spark):
    t = _shop(spark)
    blocked = CH.blocked_deletes(t, "products", spark.createDataFrame([(10,)], "product_id bigint"))
    assert [r.product_id for r in blocked.collect()] == [10]
    changed, blocked = CH.delete_cascade(t, "users", spark.createDataFrame([(1,), (3,)], "user_id bigint"))
    assert [r.user_id for r in blocked.collect()] == [1]
    assert sorted(r.order_id for r in changed["order_headers"].collect()) == [100]
    assert sorted(r.order_item_id for r in changed["order_items"].collect()) == [1000]
