"""Payments, product images and addresses: a dataset may lack them, and has them checked and cascaded if not."""

import tempfile

from souk.operators import changes as CH
from souk.operators import loading as L
from souk.operators import quality as Q
from souk.sources.schemas import CASCADE_EDGES, FOREIGN_KEYS, LOAD_ORDER, OPTIONAL_TABLES
from souk.sources.sinks import write_and_read
from souk.sources.tables import Tables, table_path
from tests.oracle import table_frame
from tests.test_row_changes import D, _shop

# Made-up rows for the test.
PAYMENTS = [
    dict(payment_id=1, order_id=100, amount=D("2.00"), payment_status="success"),
    dict(payment_id=2, order_id=101, amount=D("2.00"), payment_status="Pending "),
    dict(payment_id=3, order_id=999, amount=D("1.00"), payment_status="refunded"),
    dict(payment_id=4, order_id=100, amount=None, payment_status="lost"),
]
IMAGES = [dict(image_id=1, product_id=10, url="u"), dict(image_id=2, product_id=77, url="u" * 501)]
ADDRESSES = [dict(address_id=1, user_id=2), dict(address_id=2, user_id=3), dict(address_id=2, user_id=9)]


def _full_shop(spark):
    return _shop(spark).replace(
        coupons=table_frame(spark, "coupons", []),
        checkout_requests=table_frame(spark, "checkout_requests", []),
        order_changes=table_frame(spark, "order_changes", []),
        payments=table_frame(spark, "payments", PAYMENTS),
        product_images=table_frame(spark, "product_images", IMAGES),
        addresses=table_frame(spark, "addresses", ADDRESSES),
    )


def test_every_relationship_is_declared():
    assert len(FOREIGN_KEYS) == 16 and len(CASCADE_EDGES) == 10


def test_checks_cover_optional_tables(spark):
    t = _full_shop(spark)
    found = {tuple(r) for r in Q.all_violations(t).filter(Q.F.col("table_name").isin(*OPTIONAL_TABLES)).collect()}
    assert found == {
        ("payments", 3, "order_id", "foreign_key"), ("payments", 4, "amount", "not_null"),
        ("payments", 4, "payment_status", "enum"), ("product_images", 2, "product_id", "foreign_key"),
        ("product_images", 2, "url", "length"), ("addresses", 2, "address_id", "duplicate_key"),
        ("addresses", 2, "user_id", "foreign_key"),
    }


def test_deleting_a_customer_takes_payments_and_addresses(spark):
    t = _full_shop(spark)
    changed, blocked = CH.delete_cascade(t, "users", spark.createDataFrame([(1,), (2,)], "user_id bigint"))
    assert [r.user_id for r in blocked.collect()] == [1]
    assert sorted(r.payment_id for r in changed["payments"].collect()) == [2, 3]
    assert sorted(r.user_id for r in changed["addresses"].collect()) == [3, 9]
    assert changed["product_images"].count() == 2


def test_rebuild_judges_optional_tables(spark, scratch):
    got = L.load(_full_shop(spark), lambda df, name: write_and_read(df, f"{scratch}/{name}"))
    rows = {r.table_name: (r.rows_read, r.rows_rejected, r.rows_kept) for r in got.summary.collect()}
    assert set(rows) == {*LOAD_ORDER, *OPTIONAL_TABLES}
    assert rows["payments"] == (4, 2, 2) and rows["product_images"] == (2, 1, 1) and rows["addresses"] == (3, 2, 1)
    rules = {r.payment_id: r.rules for r in got.quarantine["payments"].collect()}
    assert rules == {3: ["foreign_key"], 4: ["enum:payment_status", "not_null:amount"]}


def test_a_stored_dataset_may_lack_them(spark):
    root = tempfile.mkdtemp(prefix="souk-optional-")
    table_frame(spark, "payments", PAYMENTS).write.parquet(table_path(root, "payments"))
    t = Tables(spark, root)
    assert "payments" in t and "addresses" not in t and "users" in t
    assert set(t) == {*LOAD_ORDER, "payments"}
