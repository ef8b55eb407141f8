import os
from decimal import Decimal

import pandas as pd
import pytest

from souk.operators import incremental as N
from souk.plans import analytics as P
from souk.plans import reports as R
from tests.oracle import assert_same_rows


def _walk(cats):
    parent = dict(zip(cats.category_id, cats.parent_id))
    out = {}
    for c in parent:
        seen, cur, steps = {c}, c, 0
        while True:
            p = parent[cur]
            if pd.isna(p):
                out[c] = (cur, steps, False, False)
                break
            p = int(p)
            if p not in parent:
                out[c] = (cur, steps, True, False)
                break
            if p in seen:
                out[c] = (None, None, None, True)
                break
            seen.add(p)
            cur, steps = p, steps + 1
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_category_paths_match_a_plain_walk(spark, request, which):
    root = request.getfixturevalue(which)
    cats = pd.read_parquet(os.path.join(root, "categories.parquet"))
    want = _walk(cats)
    got = {r.category_id: (r.root_id, r.depth, r.broken, r.in_cycle) for r in P.category_paths(spark, root).collect()}
    assert got == want
    assert any(v[3] for v in want.values()) and any(v[2] for v in want.values())


@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_category_rollup_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    cats = pd.read_parquet(os.path.join(root, "categories.parquet"))
    prods = pd.read_parquet(os.path.join(root, "products.parquet"))
    lines = pd.read_parquet(os.path.join(root, "order_items.parquet")).drop_duplicates()
    parent = dict(zip(cats.category_id, cats.parent_id))
    ancestors = {}
    for c in parent:
        seen, cur = {c}, c
        while True:
            p = parent[cur]
            if pd.isna(p) or int(p) not in parent or int(p) in seen:
                break
            cur = int(p)
            seen.add(cur)
        ancestors[c] = seen
    lines = lines.merge(prods[["product_id", "category_id"]], on="product_id")
    units = {c: 0 for c in parent}
    revenue = {c: 0 for c in parent}
    for cat, q, it in zip(lines.category_id, lines.quantity, lines.item_total):
        if pd.isna(cat) or int(cat) not in parent:
            continue
        for a in ancestors[int(cat)]:
            units[a] += int(q)
            revenue[a] += it
    got = {r.category_id: (r.total_sold, r.revenue) for r in P.category_sales_rollup(spark, root).collect()}
    assert got == {c: (units[c], revenue[c]) for c in parent}


def test_approx_seller_counts_within_five_percent(spark, sf001):
    exact = {r.seller_id: r for r in R.seller_sales(spark, sf001).collect()}
    approx = {r.seller_id: r for r in P.approx_seller_order_counts(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        a = approx[k]
        assert (a.total_items_sold, a.total_revenue) == (e.total_items_sold, e.total_revenue)
        if e.num_orders == 0:
            assert a.approx_num_orders == 0
        else:
            assert abs(a.approx_num_orders - e.num_orders) <= 0.05 * e.num_orders


@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_heavy_products_meet_their_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    lines = pd.read_parquet(os.path.join(root, "order_items.parquet")).drop_duplicates()
    pos = lines[lines.quantity > 0]
    u = int(pos.quantity.sum())
    exact = pos.groupby("product_id").quantity.sum().to_dict()
    got = {r.product_id: r.est_units for r in P.approx_heavy_products(spark, root).collect()}
    for p, units in exact.items():
        if units >= P.HEAVY_PHI * u:
            assert p in got
    for p, est in got.items():
        assert exact[p] >= (P.HEAVY_PHI - P.HEAVY_EPSILON) * u
        assert abs(est - exact[p]) <= P.HEAVY_EPSILON * u


def test_heavy_products_with_small_counters(spark):
    from souk.operators.sketches import heavy_products
    # Many light products and two heavy ones, spread over several partitions.
    rows = [(i, i % 500 + 1000, 1) for i in range(6000)]
    rows += [(10000 + i, 7, 3) for i in range(800)] + [(20000 + i, 8, 2) for i in range(700)]
    df = spark.createDataFrame(rows, "order_item_id bigint, product_id bigint, quantity int").repartition(6)
    got = {r.product_id: r.est_units for r in heavy_products(df, phi=0.1, epsilon=0.02).collect()}
    u = 6000 + 2400 + 1400
    assert set(got) == {7, 8}
    assert abs(got[7] - 2400) <= 0.02 * u and abs(got[8] - 1400) <= 0.02 * u


@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_write_clustered_keeps_every_header(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(P.write_clustered(spark, root), root, "SELECT DISTINCT * FROM order_headers")


@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_incremental_sales_equal_product_sales(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(P.incremental_product_sales(spark, root), root, R.PRODUCT_SALES_SQL)
    # A second run finds every batch applied and changes nothing.
    assert_same_rows(P.incremental_product_sales(spark, root), root, R.PRODUCT_SALES_SQL)


def test_a_batch_merged_again_replaces_its_totals(spark, scratch):
    def lines(*rows):
        return spark.createDataFrame(rows, "product_id bigint, quantity int, item_total decimal(12,2), batch string")

    def totals():
        return {r.product_id: (r.total_sold, float(r.revenue)) for r in N.merged_totals(spark, scratch).collect()}

    january = [(1, 2, Decimal(20), "2024-01"), (1, 1, Decimal(10), "2024-01"), (2, 5, Decimal(5), "2024-01")]
    N.merge_batches(lines(*january), scratch)
    assert totals() == {1: (3, 30.0), 2: (5, 5.0)}
    february = (1, 4, Decimal(40), "2024-02")
    N.merge_batches(lines(*january, february), scratch)  # January is there already
    assert totals() == {1: (7, 70.0), 2: (5, 5.0)}
    N.merge_batches(lines(january[0], february), scratch, ["2024-01"])
    assert totals() == {1: (6, 60.0)}
    N.merge_batches(lines(january[0]), scratch, ["2024-02"])
    assert totals() == {1: (2, 20.0)}


@pytest.mark.parametrize("name,sql", [("category_paths", P.CATEGORY_PATHS_SQL),
                                      ("category_sales_rollup", P.CATEGORY_SALES_ROLLUP_SQL)])
@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_category_queries_match_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(P, name)(spark, root), root, sql)
