"""Adding listings to the catalog: declared defaults and seller batches.

A batch may name only some columns.  Omitted columns take their declared
default (a constant or the load time); a column the batch gives stays as given,
so an explicit NULL stays NULL.  A seller's batch of listings becomes products
with new keys, each with an opening ledger movement even for zero stock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ids import assign_ids
from ..functions.ledger import OPENING_STOCK
from ..functions.text import blind
from ..sources.schemas import TABLES


def apply_defaults(batch: DataFrame, table: str, now: Column) -> DataFrame:
    """All columns of ``table``: given ones unchanged, omitted ones at their default."""
    spec = TABLES[table]
    given = set(batch.columns)
    cols = []
    for name, dtype in spec.columns:
        if name in given:
            cols.append(F.col(name).cast(dtype).alias(name))
        elif name in spec.defaults:
            cols.append(F.lit(spec.defaults[name]).cast(dtype).alias(name))
        elif name in spec.time_defaults:
            cols.append(now.cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return batch.select(*cols)


def judge_listings(listings: DataFrame, products: DataFrame, users: DataFrame, categories: DataFrame) -> DataFrame:
    """Each listing with ``reason`` (NULL when accepted), first failing rule wins.

    Rules in order: ``missing_value`` (NULL name, price or initial stock),
    ``unknown_seller``, ``unknown_category`` (given but absent) and
    ``duplicate_sku`` (equal under the blind comparison to an existing product's
    SKU or to an earlier accepted listing's).
    """
    sellers = users.select(F.col("user_id").alias("seller_id")).distinct().withColumn("_seller", F.lit(True))
    cats = categories.select("category_id").distinct().withColumn("_cat", F.lit(True))
    skus = products.filter(F.col("sku").isNotNull()).select(blind("sku").alias("_sku")).distinct().withColumn(
        "_taken", F.lit(True))
    j = (
        listings.withColumn("_sku", blind("sku"))
        .join(sellers, "seller_id", "left")
        .join(cats, "category_id", "left")
        .join(skus, "_sku", "left")
    )
    first = (
        F.when(F.col("name").isNull() | F.col("price").isNull() | F.col("initial_stock").isNull(), "missing_value")
        .when(F.col("_seller").isNull(), "unknown_seller")
        .when(F.col("category_id").isNotNull() & F.col("_cat").isNull(), "unknown_category")
        .when(F.col("_taken").isNotNull(), "duplicate_sku")
    )
    j = j.withColumn("reason", first)
    # Among listings still in the running, the first of each SKU is accepted and
    # the later ones repeat its SKU.
    winners = (
        j.filter(F.col("reason").isNull() & F.col("_sku").isNotNull())
        .groupBy("_sku").agg(F.min("request_id").alias("_winner"))
    )
    j = j.join(winners, "_sku", "left").withColumn(
        "reason",
        F.when(F.col("reason").isNull() & F.col("_winner").isNotNull() & (F.col("request_id") != F.col("_winner")),
               F.lit("duplicate_sku")).otherwise(F.col("reason")),
    )
    return j.drop("_sku", "_seller", "_cat", "_taken", "_winner")


def add_products(listings: DataFrame, products: DataFrame, users: DataFrame, categories: DataFrame,
                 max_product_id: int, now: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Accept listings as products.  Returns (results, new products, opening movements).

    Results hold ``request_id, product_id, reason`` for every listing; accepted
    ones get ``max_product_id`` + their rank among accepted listings.
    """
    judged = judge_listings(listings, products, users, categories)
    accepted = assign_ids(judged.filter(F.col("reason").isNull()), ["request_id"], "product_id", max_product_id)
    results = judged.filter(F.col("reason").isNotNull()).select(
        "request_id", F.lit(None).cast("bigint").alias("product_id"), "reason"
    ).unionByName(accepted.select("request_id", "product_id", F.lit(None).cast("string").alias("reason")))
    new_products = apply_defaults(
        accepted.select("product_id", "seller_id", "category_id", "name", "description", "price", "discount_percent",
                        "sku", F.col("initial_stock").alias("stock_qty")),
        "products", now,
    ).withColumn("is_active", F.lit(True))
    movements = accepted.select(
        "product_id", F.col("initial_stock").cast("int").alias("change_qty"),
        F.lit(OPENING_STOCK).alias("reason"), now.alias("created_at"),
    )
    return results, new_products, movements
