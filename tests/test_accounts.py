"""Duplicate accounts: groups against a brute-force search, and references after the merge."""

import random

from souk.operators.accounts import merged_accounts
from souk.plans import accounts
from souk.sources.sinks import read_output
from tests.oracle import table_frame


def _same(text):
    return text.rstrip(" ").lower().replace("é", "e") if text else None


def _brute_force(users):
    kept = {u["user_id"]: u["user_id"] for u in users}
    changed = True
    while changed:
        changed = False
        for a in users:
            for b in users:
                alike = any(_same(a[c]) and _same(a[c]) == _same(b[c]) for c in ("username", "email"))
                if alike and kept[b["user_id"]] > kept[a["user_id"]]:
                    kept[b["user_id"]], changed = kept[a["user_id"]], True
    size = {}
    for k in kept.values():
        size[k] = size.get(k, 0) + 1
    return {u: (k, size[k]) for u, k in kept.items()}


def _people(seed, n):
    """Made-up accounts with few names, so that chains form."""
    rnd = random.Random(seed)

    def text(prefix, kinds):
        value = rnd.choice([None, "", "  ", *[f"{prefix}é{i}" for i in range(kinds)]])
        return value and rnd.choice([value, value.upper(), value.replace("é", "e"), value + "  ", " " + value])

    return [dict(user_id=i * 3, username=text("n", 60), email=text("m", 60)) for i in rnd.sample(range(1000), n)]


def test_groups_equal_brute_force(spark):
    users = _people(1, 70)
    # A hundred accounts share one name, and a chain of ten is joined by names and addresses in turn.
    users += [dict(user_id=5000 + i, username="Same", email=None) for i in range(100)]
    users += [dict(user_id=9000 - i, username=f"x{i // 2}", email=f"y{(i + 1) // 2}") for i in range(10)]
    merged = merged_accounts(table_frame(spark, "users", users), lambda df, name: df.checkpoint())
    got = {r.user_id: (r.kept_user_id, r.group_size) for r in merged.collect()}
    assert got == _brute_force(users)
    assert got[9000] == (8991, 10) and got[5099] == (5000, 100)


def test_no_duplicates(spark):
    users = [dict(user_id=i, username=f"u{i}") for i in range(3)]
    merged = merged_accounts(table_frame(spark, "users", users), lambda df, name: df.checkpoint())
    assert sorted(map(tuple, merged.collect())) == [(0, 0, 1), (1, 1, 1), (2, 2, 1)]


def test_references_point_to_kept_accounts(spark, scratch):
    tables = {
        "users": [dict(user_id=1, username="ann", email="a@x"), dict(user_id=2, username="ben", email="A@X "), dict(user_id=3, username="cid")],
        "products": [dict(product_id=1, seller_id=2), dict(product_id=2, seller_id=3)],
        "order_headers": [dict(order_id=1, customer_id=2), dict(order_id=2, customer_id=77)],
        "order_items": [dict(order_item_id=1, seller_id=2), dict(order_item_id=2, seller_id=1)],
        "reviews": [dict(review_id=1, customer_id=2)],
        "carts": [dict(cart_id=1, customer_id=1), dict(cart_id=2, customer_id=2)],
        "checkout_requests": [dict(request_id=1, customer_id=2)],
        "addresses": [dict(address_id=1, user_id=2)],
    }
    for name, rows in tables.items():
        table_frame(spark, name, rows).write.parquet(f"{scratch}/{name}.parquet")
    out = accounts.run_merge_duplicate_users(spark, scratch)

    def column(table, name):
        rows = read_output(spark, f"{out}/{table}")
        return [r[name] for r in rows.orderBy(rows.columns[0]).collect()]

    assert column("users", "user_id") == [1, 3]
    assert column("products", "seller_id") == [1, 3]
    assert column("order_headers", "customer_id") == [1, 77]
    assert column("order_items", "seller_id") == [1, 1]
    for table in ("reviews", "checkout_requests"):
        assert column(table, "customer_id") == [1]
    assert column("carts", "customer_id") == [1, 1]
    assert column("addresses", "user_id") == [1]
