"""Every record that belongs to a user."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import TABLES

# The column by which a table's records belong to a user.
OWNED_BY_USER = {
    "users": "user_id", "addresses": "user_id", "order_headers": "customer_id", "reviews": "customer_id",
    "carts": "customer_id", "checkout_requests": "customer_id", "products": "seller_id",
}
# Tables whose records belong to the owner of an order, cart or product: the column that names it, and its table.
OWNED_THROUGH = {
    "order_items": ("order_id", "order_headers"), "payments": ("order_id", "order_headers"),
    "order_changes": ("order_id", "order_headers"), "cart_items": ("cart_id", "carts"),
    "product_images": ("product_id", "products"),
}
SECRET_COLUMNS = ("password_hash",)


def records_of_users(t: Mapping[str, DataFrame]) -> DataFrame:
    """One row per record that belongs to a known user, sorted by user: ``user_id``, ``table_name``, ``row_key`` and ``record``.

    ``record`` is the whole row as JSON, NULLs included and password hashes left
    out. What a seller's products were ordered or reviewed as belongs to the
    customer. Repeated rows count once. Tables that the dataset lacks are skipped.
    """
    users = t["users"].select(F.col("user_id").alias("_user")).distinct()

    def of_user(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn("_user", F.col(OWNED_BY_USER[name])).join(users, "_user", "left_semi")

    def owned(name: str) -> DataFrame:
        if name in OWNED_BY_USER:
            return of_user(t[name], name)
        column, parent = OWNED_THROUGH[name]
        key = TABLES[parent].key
        owners = t[parent].select(key, OWNED_BY_USER[parent]).dropDuplicates([key])
        return t[name].join(of_user(owners, parent).select("_user", F.col(key).alias(column)), column)

    def records(name: str) -> DataFrame:
        told = F.struct(*[c for c in TABLES[name].column_names if c not in SECRET_COLUMNS])
        return owned(name).select(F.col("_user").alias("user_id"), F.lit(name).alias("table_name"),
                                  F.col(TABLES[name].key).alias("row_key"), told.alias(name))

    names = [n for n in (*OWNED_BY_USER, *OWNED_THROUGH) if n in t]
    together = kept_together(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [records(n) for n in names]))
    # Texts are made last: they are several times as large as the values that have to be exchanged and sorted.
    form = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return together.select("user_id", "table_name", "row_key", F.coalesce(*[F.to_json(n, form) for n in names]).alias("record"))


def kept_together(records: DataFrame) -> DataFrame:
    """The records sorted by user, each once. A user with very many of them spreads over neighbouring files.

    Sorting brings copies together, so whole records are not exchanged a second time to find them.
    """
    order = ("user_id", "table_name", "row_key")
    return records.repartitionByRange(*order).dropDuplicates([*order]).sortWithinPartitions(*order)
