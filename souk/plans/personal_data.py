"""Collecting what the marketplace holds about its users, to answer requests for personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.personal_data import OWNED_BY_USER, OWNED_THROUGH, records_of_users
from ..sources.sinks import write_and_read
from ..sources.tables import load_tables
from .inventory import job_folder


def export_records(spark: SparkSession, root: str) -> DataFrame:
    """Write every record of every user in full, sorted by user, and read the export back.

    A filter on ``user_id`` then reads only the files that hold that user.
    """
    out = job_folder(spark, "export_user_data", root, (*OWNED_BY_USER, *OWNED_THROUGH))
    return write_and_read(records_of_users(load_tables(spark, root)), f"{out}/records")


def export_user_data(spark: SparkSession, root: str) -> DataFrame:
    """Which records belong to which user; ``export_records`` has them in full."""
    return export_records(spark, root).select("user_id", "table_name", "row_key")


# The result in plain SQL.
EXPORT_USER_DATA_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id FROM order_headers), c AS (SELECT cart_id, customer_id FROM carts),
p AS (SELECT product_id, seller_id FROM products),
r AS (
  SELECT user_id, 'users' AS table_name, user_id AS row_key FROM users
  UNION SELECT user_id, 'addresses', address_id FROM addresses
  UNION SELECT customer_id, 'order_headers', order_id FROM o
  UNION SELECT customer_id, 'reviews', review_id FROM reviews
  UNION SELECT customer_id, 'carts', cart_id FROM c
  UNION SELECT customer_id, 'checkout_requests', request_id FROM checkout_requests
  UNION SELECT seller_id, 'products', product_id FROM p
  UNION SELECT customer_id, 'order_items', order_item_id FROM order_items JOIN o USING (order_id)
  UNION SELECT customer_id, 'payments', payment_id FROM payments JOIN o USING (order_id)
  UNION SELECT customer_id, 'order_changes', seq FROM order_changes JOIN o USING (order_id)
  UNION SELECT customer_id, 'cart_items', cart_item_id FROM cart_items JOIN c USING (cart_id)
  UNION SELECT seller_id, 'product_images', image_id FROM product_images JOIN p USING (product_id))
SELECT user_id, table_name, row_key FROM r WHERE user_id IN (SELECT user_id FROM users)"""
