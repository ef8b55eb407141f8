"""Runnable sales and stock reports: each takes a session and the folder of tables.

The SQL constants state, over the same tables as plain SQL views, what each
report returns; the tests compare the DataFrame jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import recommendations
from ..operators import reports as R
from ..sources.tables import load_tables

LOW_STOCK_THRESHOLD = 10
TOP_K = 5


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per sold product, published as the view ``product_sales``."""
    t = load_tables(spark, root)
    df = R.product_sales(t["products"], t["order_items"])
    df.createOrReplaceTempView("product_sales")
    return df


def register_views(spark: SparkSession, root: str) -> None:
    """Publish ``product_sales`` and ``seller_sales`` as views for further SQL, replacing earlier ones."""
    product_sales(spark, root)
    seller_sales(spark, root)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.top_products(t["products"], t["order_items"], TOP_K)


def seller_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per seller account, published as the view ``seller_sales``."""
    t = load_tables(spark, root)
    df = R.seller_sales(t["users"], t["order_items"], t["order_headers"])
    df.createOrReplaceTempView("seller_sales")
    return df


def sellers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.sellers_by_revenue(t["users"], t["order_items"], t["order_headers"])


def low_stock_products(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.low_stock_products(t["products"], LOW_STOCK_THRESHOLD)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.monthly_revenue(t["order_headers"])


def users_by_role(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.users_by_role(t["users"], "seller")


def seller_report_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.seller_report_gaps(t["users"], t["order_items"])


def order_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.order_total_mismatches(t["order_headers"], t["order_items"])


def order_product_quantities(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.order_product_quantities(t["order_items"])


def dedupe_order_items(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.dedupe_order_items(t["order_items"])


def seller_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.seller_monthly_sales(t["users"], t["order_items"], t["order_headers"])


def product_ratings(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.product_ratings(t["products"], t["reviews"])


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return R.customer_retention(load_tables(spark, root)["order_headers"])


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """The five products most often bought in the same order as each product."""
    t = load_tables(spark, root)
    return recommendations.bought_together(t["order_items"], t["products"], TOP_K)


# Blind comparison in plain SQL: case, accents and trailing spaces ignored.
_SELLERS = "SELECT user_id, username FROM users WHERE lower(strip_accents(rtrim(user_type))) = 'seller'"

PRODUCT_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT p.product_id, p.name, CAST(SUM(l.quantity) AS BIGINT) AS total_sold,
       CAST(SUM(l.item_total) AS DECIMAL(22,2)) AS revenue
FROM l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.name
ORDER BY total_sold DESC, product_id
"""

TOP_PRODUCTS_SQL = PRODUCT_SALES_SQL + " LIMIT 5"

SELLER_SALES_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM order_items),
     s AS ({_SELLERS})
SELECT s.user_id AS seller_id, s.username AS seller_name,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS num_orders,
       CAST(SUM(l.quantity) AS BIGINT) AS total_items_sold,
       CAST(SUM(l.item_total) AS DECIMAL(22,2)) AS total_revenue
FROM s
LEFT JOIN l ON l.seller_id = s.user_id
LEFT JOIN (SELECT DISTINCT order_id FROM order_headers) o ON o.order_id = l.order_id
GROUP BY s.user_id, s.username
"""

SELLERS_BY_REVENUE_SQL = SELLER_SALES_SQL + " ORDER BY total_revenue DESC NULLS LAST, seller_id"

LOW_STOCK_PRODUCTS_SQL = "SELECT product_id, name, stock_qty FROM products WHERE stock_qty <= 10"

MONTHLY_REVENUE_SQL = """
SELECT strftime(timezone('UTC', placed_at), '%Y-%m') AS month,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_headers)
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

USERS_BY_ROLE_SQL = "SELECT user_id AS seller_id, username AS seller_name FROM (" + _SELLERS + ")"

SELLER_REPORT_GAPS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT l.seller_id,
       l.seller_id IN (SELECT user_id FROM users) AS user_exists,
       CAST(COUNT(*) AS BIGINT) AS num_lines,
       CAST(SUM(quantity) AS BIGINT) AS total_items_sold,
       CAST(SUM(item_total) AS DECIMAL(22,2)) AS total_revenue
FROM l
WHERE l.seller_id NOT IN (SELECT user_id FROM ({_SELLERS}))
GROUP BY l.seller_id
"""

_LINES_TOTAL = """
WITH h AS (SELECT DISTINCT * FROM order_headers),
     t AS (SELECT order_id, SUM(item_total) AS s FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
"""

ORDER_TOTAL_MISMATCHES_SQL = _LINES_TOTAL + """
SELECT h.order_id, h.total_amount AS stored_total,
       CAST(COALESCE(t.s, 0) AS DECIMAL(22,2)) AS lines_total,
       CAST(h.total_amount - COALESCE(t.s, 0) AS DECIMAL(23,2)) AS difference
FROM h LEFT JOIN t ON t.order_id = h.order_id
WHERE h.total_amount <> COALESCE(t.s, 0)
"""

ORDER_PRODUCT_QUANTITIES_SQL = """
SELECT order_id, product_id, CAST(SUM(quantity) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id, product_id
"""

DEDUPE_ORDER_ITEMS_SQL = "SELECT DISTINCT * FROM order_items"

SELLER_MONTHLY_SALES_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM order_items),
     h AS (SELECT DISTINCT order_id, strftime(timezone('UTC', placed_at), '%Y-%m') AS month FROM order_headers),
     s AS ({_SELLERS})
SELECT l.seller_id, h.month, CAST(COUNT(DISTINCT h.order_id) AS BIGINT) AS num_orders,
       CAST(SUM(l.quantity) AS BIGINT) AS total_items_sold, CAST(SUM(l.item_total) AS DECIMAL(22,2)) AS total_revenue
FROM l LEFT JOIN h ON h.order_id = l.order_id
WHERE l.seller_id IN (SELECT user_id FROM s)
GROUP BY l.seller_id, h.month
"""

PRODUCT_RATINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews WHERE rating BETWEEN 1 AND 5)
SELECT p.product_id, p.name, COUNT(*) AS reviews, COUNT(DISTINCT r.customer_id) AS reviewers,
       CAST(CAST(SUM(r.rating) AS DECIMAL(20,0)) / COUNT(*) AS DECIMAL(5,3)) AS avg_rating,
       COUNT(*) FILTER (WHERE r.rating = 1), COUNT(*) FILTER (WHERE r.rating = 2), COUNT(*) FILTER (WHERE r.rating = 3),
       COUNT(*) FILTER (WHERE r.rating = 4), COUNT(*) FILTER (WHERE r.rating = 5)
FROM r JOIN products p ON p.product_id = r.product_id
GROUP BY p.product_id, p.name
"""

CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, total_amount, date_trunc('month', timezone('UTC', placed_at)) AS m
           FROM order_headers WHERE placed_at IS NOT NULL),
c AS (SELECT customer_id, MIN(m) AS cohort FROM o GROUP BY customer_id),
s AS (SELECT cohort, COUNT(*) AS n FROM c GROUP BY cohort)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', c.cohort, o.m) AS INTEGER) AS months_later,
       s.n AS cohort_size, COUNT(DISTINCT o.customer_id) AS customers, CAST(SUM(o.total_amount) AS DECIMAL(22,2)) AS revenue
FROM o JOIN c ON c.customer_id = o.customer_id JOIN s ON s.cohort = c.cohort
GROUP BY c.cohort, o.m, s.n
"""

BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IN (SELECT product_id FROM products)),
p AS (SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS n
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY n DESC, companion_id) AS position FROM p)
SELECT product_id, companion_id, CAST(position AS INTEGER) AS position, n AS orders_together FROM r WHERE position <= 5
"""
