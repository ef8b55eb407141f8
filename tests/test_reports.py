import pytest

from souk.plans import reports as P
from tests.oracle import assert_same_rows

CASES = [
    ("product_sales", P.PRODUCT_SALES_SQL, True),
    ("top_products", P.TOP_PRODUCTS_SQL, True),
    ("seller_sales", P.SELLER_SALES_SQL, False),
    ("sellers_by_revenue", P.SELLERS_BY_REVENUE_SQL, True),
    ("low_stock_products", P.LOW_STOCK_PRODUCTS_SQL, False),
    ("monthly_revenue", P.MONTHLY_REVENUE_SQL, True),
    ("users_by_role", P.USERS_BY_ROLE_SQL, False),
    ("seller_report_gaps", P.SELLER_REPORT_GAPS_SQL, False),
    ("order_total_mismatches", P.ORDER_TOTAL_MISMATCHES_SQL, False),
    ("order_product_quantities", P.ORDER_PRODUCT_QUANTITIES_SQL, False),
    ("dedupe_order_items", P.DEDUPE_ORDER_ITEMS_SQL, False),
    ("seller_monthly_sales", P.SELLER_MONTHLY_SALES_SQL, False),
    ("product_ratings", P.PRODUCT_RATINGS_SQL, False),
    ("customer_retention", P.CUSTOMER_RETENTION_SQL, False),
    ("bought_together", P.BOUGHT_TOGETHER_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_report_matches_sql(spark, request, which, name, sql, ordered):
    root = request.getfixturevalue(which)
    df = getattr(P, name)(spark, root)
    assert_same_rows(df, root, sql, ordered=ordered)


def test_views_are_published(spark, sf001):
    P.product_sales(spark, sf001)
    P.seller_sales(spark, sf001)
    assert spark.table("product_sales").count() > 0
    assert spark.table("seller_sales").count() > 0


def test_top_products_ties_go_to_lower_id(spark):
    from decimal import Decimal

    from souk.operators.reports import top_products

    products = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, None), (4, "d")], "product_id bigint, name string")
    lines = spark.createDataFrame(
        [(10, 1, 1, 1, Decimal("1.00"), 2, Decimal("2.00")),
         (10, 1, 1, 1, Decimal("1.00"), 2, Decimal("2.00")),   # identical copy counts once
         (11, 1, 3, 1, Decimal("1.00"), 2, Decimal("2.00")),
         (12, 1, 2, 1, Decimal("1.00"), 2, Decimal("2.00")),
         (13, 1, 9, 1, Decimal("1.00"), 50, Decimal("50.00")),  # unknown product
         (14, 1, 4, 1, Decimal("1.00"), -1, Decimal("-1.00"))],
        "order_item_id bigint, order_id bigint, product_id bigint, seller_id bigint, "
        "unit_price decimal(10,2), quantity int, item_total decimal(12,2)")
    rows = [tuple(r) for r in top_products(products, lines, 3).collect()]
    assert rows == [(1, "a", 2, Decimal("2.00")), (2, "b", 2, Decimal("2.00")), (3, None, 2, Decimal("2.00"))]


def test_seller_months_add_up_to_seller_sales(spark, sf001):
    from pyspark.sql import functions as F

    months = P.seller_monthly_sales(spark, sf001).groupBy("seller_id").agg(
        F.sum("num_orders").alias("o"), F.sum("total_items_sold").alias("u"), F.sum("total_revenue").alias("r"))
    got = {r.seller_id: (r.o, r.u, r.r) for r in months.collect()}
    want = {r.seller_id: (r.num_orders, r.total_items_sold, r.total_revenue)
            for r in P.seller_sales(spark, sf001).collect() if r.total_items_sold is not None}
    assert got == want
