"""Publishing the shop's product catalogue."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..operators.shop import shop_catalogue
from ..session import work_dir
from ..sources.sinks import replace_table
from ..sources.tables import load_tables


def catalogue_folder(spark: SparkSession, root: str) -> str:
    """Where the catalogue of the marketplace at ``root`` is published; read it with ``current_table``."""
    return f"{work_dir(spark)}/catalogue/{hashlib.sha256(root.encode()).hexdigest()[:16]}"


def publish_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Build the catalogue of all active products; it replaces the published one as a whole."""
    return replace_table(shop_catalogue(load_tables(spark, root)), catalogue_folder(spark, root))


# The result in plain SQL.
PUBLISH_CATALOG_SQL = """
WITH RECURSIVE up(category_id, node, names, seen, parent_id) AS (
  SELECT category_id, category_id, [name], [category_id], parent_id FROM categories
  UNION ALL
  SELECT u.category_id, c.category_id, list_prepend(c.name, u.names), list_append(u.seen, c.category_id), c.parent_id
  FROM up u JOIN categories c ON c.category_id = u.parent_id WHERE NOT list_contains(u.seen, u.parent_id)),
path AS (SELECT category_id, names FROM up WHERE parent_id IS NULL OR parent_id NOT IN (SELECT category_id FROM categories)),
i AS (SELECT product_id, list(url ORDER BY COALESCE(is_primary, false) DESC, image_id) AS urls FROM product_images GROUP BY product_id),
r AS (SELECT product_id, COUNT(*) AS n, AVG(rating) AS mean
      FROM (SELECT DISTINCT review_id, product_id, rating FROM reviews) WHERE rating BETWEEN 1 AND 5 GROUP BY product_id)
SELECT p.product_id, p.name, u.username AS seller_name, path.names AS category_names,
       TRY_CAST(ROUND(CAST(p.price AS DECIMAL(20,2)) * (100 - CAST(p.discount_percent AS INTEGER)) * 0.01, 2) AS DECIMAL(10,2)) AS net_price,
       COALESCE(i.urls, []) AS image_urls, COALESCE(r.n, 0) AS num_reviews, r.mean AS mean_rating
FROM products p LEFT JOIN users u ON u.user_id = p.seller_id LEFT JOIN path ON path.category_id = p.category_id
LEFT JOIN i ON i.product_id = p.product_id LEFT JOIN r ON r.product_id = p.product_id
WHERE p.is_active"""
