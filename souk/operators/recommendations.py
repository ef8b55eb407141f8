"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Orders of more products than this are paired in pieces.
BLOCK_PRODUCTS = 64


def product_pairs(order_items: DataFrame, products: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """``product_id, companion_id, orders_together`` for any two known products that share an order, both ways round.

    Copies, repeated lines and quantities make no difference.  Each order is one
    basket of products.  A basket of more than ``block`` products is cut: each
    piece pairs ``block`` of them with all later ones, so a very large order
    spreads over many tasks.
    """
    baskets = order_items.filter("order_id is not null").select("order_id", "product_id").join(
        products.select("product_id"), "product_id", "left_semi").groupBy("order_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("_held"))
    size = F.size("_held")
    whole = baskets.filter(size.between(2, block)).select("_held", size.alias("_firsts"))
    start = F.explode(F.sequence(F.lit(1), size, F.lit(block))).alias("_start")
    # A few pieces make many pairs, so they are dealt out in full and not gathered in partitions of a usual size.
    tasks = int(order_items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = baskets.filter(size > block).select("_held", start).select(
        F.slice("_held", F.col("_start"), size).alias("_held"), F.lit(block).alias("_firsts")).repartition(tasks)
    # Each pair is counted once, by its lower product, and turned round after the counting.
    firsts = whole.unionByName(pieces).select(
        "_held", F.posexplode(F.slice("_held", F.lit(1), F.col("_firsts"))).alias("_at", "product_id"))
    pairs = firsts.select("product_id", F.explode(F.slice("_held", F.col("_at") + 2, size)).alias("companion_id")).groupBy(
        "product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together"))
    both = F.explode(F.array(
        F.struct("product_id", "companion_id"),
        F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"))))
    return pairs.select(both.alias("_pair"), "orders_together").select("_pair.*", "orders_together")


def bought_together(order_items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products most often in the same orders as each product, ties by lower id.

    The rank filter lets every task keep only its own first ``k`` companions of a
    product before the exchange, so a very popular product brings few rows.
    """
    w = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    ranked = product_pairs(order_items, products).withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
    return ranked.select("product_id", "companion_id", "position", "orders_together")
