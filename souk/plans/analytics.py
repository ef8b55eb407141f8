"""Runnable analytics: the category tree, sketches, clustered layouts and incremental sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import categories as G
from ..operators import incremental as N
from ..operators import layout as Y
from ..operators import sketches as S
from ..session import work_dir
from ..sources.sinks import committed_attempt, input_fingerprint, write_once
from ..sources.tables import load_tables, table_path
from ..streaming.sources import committed_batches

HEAVY_PHI = 0.01
HEAVY_EPSILON = 0.001


def _folder(spark: SparkSession, job: str, root: str, inputs: tuple[str, ...]) -> str:
    digest = input_fingerprint(spark, [table_path(root, n) for n in inputs])
    return f"{work_dir(spark)}/{job}/run={digest}"


def category_paths(spark: SparkSession, root: str) -> DataFrame:
    return G.category_paths(load_tables(spark, root)["categories"])


def category_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return G.category_sales_rollup(t["categories"], t["products"], t["order_items"])


def approx_seller_order_counts(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return S.approx_seller_sales(t["users"], t["order_items"], t["order_headers"])


def approx_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    return S.heavy_products(load_tables(spark, root)["order_items"], HEAVY_PHI, HEAVY_EPSILON)


def write_clustered(spark: SparkSession, root: str) -> DataFrame:
    """Write the read-optimised layouts and return the order headers read back from theirs.

    Layouts: order headers in one folder per status and clustered by customer;
    products clustered by seller and by category; order lines clustered by product.
    """
    out = _folder(spark, "write_clustered", root, ("order_headers", "products", "order_items"))
    t = load_tables(spark, root)
    write_once(Y.by_status(t["order_headers"]), f"{out}/order_headers_by_status", partition_by=[Y.STATUS_FOLDER])
    write_once(Y.clustered(t["order_headers"], "customer_id", "order_id"), f"{out}/order_headers_by_customer")
    write_once(Y.clustered(t["products"], "seller_id", "product_id"), f"{out}/products_by_seller")
    write_once(Y.clustered(t["products"], "category_id", "product_id"), f"{out}/products_by_category")
    write_once(Y.clustered(t["order_items"], "product_id", "order_item_id"), f"{out}/order_items_by_product")
    schema = T.StructType(list(t["order_headers"].schema.fields) + [T.StructField(Y.STATUS_FOLDER, T.StringType())])
    headers = spark.read.schema(schema).parquet(committed_attempt(spark, f"{out}/order_headers_by_status"))
    return headers.drop(Y.STATUS_FOLDER).distinct()


def incremental_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Merge all monthly batches of lines into a stored aggregate and read product sales from it.

    A rerun finds the batches merged and only reads.
    """
    out = _folder(spark, "incremental_product_sales", root, ("products", "order_items", "order_headers"))
    t = load_tables(spark, root)
    folder = f"{out}/monthly_totals"
    if not committed_batches(spark, folder):
        N.merge_batches(N.batched_lines(t["order_items"], t["order_headers"], t["products"]), folder)
    return N.merged_totals(spark, folder).join(t["products"].select("product_id", "name"), "product_id").select(
        "product_id", "name", "total_sold", "revenue")


# Plain-SQL statements of what the exact queries here return.
WRITE_CLUSTERED_SQL = "SELECT DISTINCT * FROM order_headers"

INCREMENTAL_PRODUCT_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT p.product_id, p.name, CAST(SUM(l.quantity) AS BIGINT) AS total_sold,
       CAST(SUM(l.item_total) AS DECIMAL(22,2)) AS revenue
FROM l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.name
"""

# The walk up the category tree, stopping before it would revisit a category.
CATEGORY_PATHS_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT category_id, parent_id FROM categories),
walk(start, node, steps, path) AS (
  SELECT category_id, category_id, 0, [category_id] FROM c
  UNION ALL
  SELECT w.start, p.category_id, w.steps + 1, list_append(w.path, p.category_id)
  FROM walk w JOIN c cur ON cur.category_id = w.node JOIN c p ON p.category_id = cur.parent_id
  WHERE NOT list_contains(w.path, p.category_id)
),
last AS (SELECT start, arg_max(node, steps) AS node, max(steps) AS steps FROM walk GROUP BY start),
ends AS (
  SELECT l.start, l.node, l.steps, e.parent_id,
         (e.parent_id IS NOT NULL AND e.parent_id IN (SELECT category_id FROM c)) AS cyc
  FROM last l JOIN c e ON e.category_id = l.node)
SELECT start AS category_id,
       CASE WHEN cyc THEN NULL ELSE node END AS root_id,
       CASE WHEN cyc THEN NULL ELSE CAST(steps AS INTEGER) END AS depth,
       CASE WHEN cyc THEN NULL ELSE parent_id IS NOT NULL END AS broken,
       cyc AS in_cycle
FROM ends
"""

CATEGORY_SALES_ROLLUP_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT category_id, parent_id FROM categories),
anc(category_id, ancestor_id) AS (
  SELECT category_id, category_id FROM c
  UNION
  SELECT a.category_id, p.category_id
  FROM anc a JOIN c cur ON cur.category_id = a.ancestor_id JOIN c p ON p.category_id = cur.parent_id
),
l AS (SELECT DISTINCT * FROM order_items),
pc AS (SELECT p.category_id, SUM(l.quantity) AS u, SUM(l.item_total) AS r
       FROM l JOIN products p ON p.product_id = l.product_id
       WHERE p.category_id IS NOT NULL GROUP BY p.category_id),
roll AS (SELECT a.ancestor_id AS category_id, SUM(pc.u) AS u, SUM(pc.r) AS r
         FROM anc a JOIN pc ON pc.category_id = a.category_id GROUP BY 1)
SELECT c.category_id, CAST(COALESCE(roll.u, 0) AS BIGINT) AS total_sold,
       CAST(COALESCE(roll.r, 0) AS DECIMAL(22,2)) AS revenue
FROM c LEFT JOIN roll ON roll.category_id = c.category_id
"""
