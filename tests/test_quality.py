import pytest

from souk.plans import quality as P
from souk.operators import quality as Q
from souk.sources.tables import Tables
from tests.oracle import assert_same_rows, table_frame

CASES = [
    ("check_not_null", P.CHECK_NOT_NULL_SQL),
    ("check_primary_keys", P.CHECK_PRIMARY_KEYS_SQL),
    ("check_unique", P.CHECK_UNIQUE_SQL),
    ("check_enums", P.CHECK_ENUMS_SQL),
    ("check_ranges", P.CHECK_RANGES_SQL),
    ("check_types", P.CHECK_TYPES_SQL),
    ("check_foreign_keys", P.CHECK_FOREIGN_KEYS_SQL),
    ("validate_dataset", P.VALIDATE_DATASET_SQL),
    ("load_dataset", P.LOAD_DATASET_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_check_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    df = getattr(P, name)(spark, root)
    assert_same_rows(df, root, sql)


def test_checks_find_planted_faults(spark):
    # Small made-up rows, each breaking one declaration.
    users = [
        dict(user_id=1, user_type="seller", username="Ann", email="a@x", password_hash="h"),
        dict(user_id=2, user_type="Customer ", username="ann ", email="b@x", password_hash="h"),
        dict(user_id=3, user_type="wizard", username="bob", email="c@x"),
        dict(user_id=4, username="c" * 51, email="d@x", password_hash="h"),
        dict(user_id=5, user_type="admin", username=" ann", email="e@x", password_hash="h"),
    ]
    reviews = [dict(review_id=i, product_id=1, customer_id=1, rating=r) for i, r in [(1, 0), (2, 6), (3, 5), (4, None)]]
    t = Tables(spark, None, {"users": table_frame(spark, "users", users),
                             "reviews": table_frame(spark, "reviews", reviews)})
    uniq = {tuple(r) for r in Q.check_unique(t, ("users",)).collect()}
    assert uniq == {("users", 2, "username", "unique")}
    enums = {tuple(r) for r in Q.check_enums(t, ("users",)).collect()}
    assert enums == {("users", 3, "user_type", "enum")}
    ranges = {r.row_key for r in Q.check_ranges(t).collect()}
    assert ranges == {1, 2}
    nulls = {(r.row_key, r.column_name) for r in Q.check_not_null(t, ("users",)).collect()}
    assert nulls == {(3, "password_hash"), (4, "user_type")}
    lengths = {(r.row_key, r.column_name) for r in Q.check_types(t, ("users",)).collect()}
    assert lengths == {(4, "username")}


def test_load_dataset_balances_and_cleans(spark, odd_root):
    summary = {r.table_name: r for r in P.load_dataset(spark, odd_root).collect()}
    assert set(summary) == set(P.LOAD_ORDER)
    raw = Tables(spark, odd_root)
    for n, r in summary.items():
        assert r.rows_read == raw[n].count()
        assert r.rows_read == r.copies_dropped + r.rows_rejected + r.rows_kept
        assert r.copies_dropped == r.rows_read - raw[n].distinct().count()
    out = P.run_load_dataset(spark, odd_root)
    from souk.sources.sinks import read_output
    clean = Tables(spark, None, {n: read_output(spark, f"{out}/clean/{n}") for n in P.LOAD_ORDER})
    assert Q.all_violations(clean).count() == 0
    for n in P.LOAD_ORDER:
        assert read_output(spark, f"{out}/quarantine/{n}").count() == summary[n].rows_rejected


def test_rebuild_reads_each_raw_table_once(spark, scratch):
    # Made-up users: copies, a missing key, a repeated key, missing and empty texts; all other tables are empty.
    users = [dict(user_id=k, user_type="seller", username=n, email=e, password_hash="h")
             for k, n, e in [(1, "ann", "a@x"), (1, "ann", "a@x"), (None, "bob", "b@x"), (2, "cid", "c@x"), (2, "dee", "d@x"),
                             (3, None, "e@x"), (4, "", "f@x"), (5, "ANN ", "g@x")]]
    carts = [dict(cart_id=1, customer_id=1), dict(cart_id=2, customer_id=2), dict(cart_id=3)]
    for n in P.LOAD_ORDER:
        rows = {"users": users, "carts": carts}.get(n, [])
        table_frame(spark, n, rows).write.parquet(P.table_path(f"{scratch}/raw", n))
    plans = []

    def kept(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return P.write_and_read(df, f"{scratch}/{name}")

    got = P.L.load(Tables(spark, f"{scratch}/raw", optional=False), kept)
    plans.append(got.summary._jdf.queryExecution().executedPlan().toString())
    assert sum(p.count("/raw/users.parquet") for p in plans) == 1
    rows = {r.table_name: tuple(r)[1:] for r in got.summary.collect()}
    assert rows.pop("users") == (8, 1, 5, 2) and rows.pop("carts") == (3, 0, 2, 1)
    assert len(rows) == len(P.LOAD_ORDER) - 2 and set(rows.values()) == {(0, 0, 0, 0)}
    assert sorted((r.user_id or 0, *r.rules) for r in got.quarantine["users"].collect()) == [
        (0, "null_key"), (2, "duplicate_key"), (2, "duplicate_key"), (3, "not_null:username"), (5, "unique:username")]


def test_broken_rows_hold_all_that_row_checks_report(spark, odd_root):
    t = Tables(spark, odd_root, optional=False)
    broken = Tables(spark, None, {n: Q.broken_rows(t[n], n) for n in P.LOAD_ORDER if any(Q.row_flags(n).values())})
    for check in (Q.check_not_null, Q.check_enums, Q.check_ranges, Q.check_types):
        found = sorted(map(str, check(broken).collect()))
        assert found and found == sorted(map(str, check(t).collect()))
