"""Walking the category tree: paths to the root and sales rolled up to ancestors.

Categories form an adjacency list through ``parent_id``, which may point at a
missing category or form a cycle.  Walks are computed by pointer doubling: each
round joins the current "ancestor 2^k steps up" table with itself, so a tree of
depth D needs log2(D) joins rather than D, and no walk is followed row by row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import REPORT_SUM
from ..session import ensure_checkpoint_dir
from .reports import distinct_lines


def _steps(categories: DataFrame) -> DataFrame:
    """One step up per category: ``(category_id, up, steps, terminal, broken)``.

    A category whose parent is NULL or missing is terminal and steps to itself.
    """
    cats = categories.select("category_id", "parent_id").dropDuplicates(["category_id"])
    exists = cats.select(F.col("category_id").alias("parent_id"), F.lit(True).alias("_parent_exists"))
    j = cats.join(exists, "parent_id", "left")
    terminal = F.col("parent_id").isNull() | F.col("_parent_exists").isNull()
    return j.select(
        "category_id",
        F.when(terminal, F.col("category_id")).otherwise(F.col("parent_id")).alias("up"),
        F.when(terminal, F.lit(0)).otherwise(F.lit(1)).alias("steps"),
        terminal.alias("terminal"),
        (F.col("parent_id").isNotNull() & F.col("_parent_exists").isNull()).alias("broken"),
    )


def category_paths(categories: DataFrame) -> DataFrame:
    """Per category: its root, depth, whether the walk hit a missing parent, and cycles.

    After 2^k >= N doubling rounds every terminating walk sits on its terminal
    category; a walk that still sits on a non-terminal one is caught in a cycle.
    """
    spark = categories.sparkSession
    ensure_checkpoint_dir(spark)
    step = _steps(categories).checkpoint()
    n = step.count()
    rounds = max(1, math.ceil(math.log2(n + 1)))
    info = step.select(F.col("category_id").alias("up"), F.col("terminal").alias("_end"),
                       F.col("broken").alias("_broken"))
    walk = step.select("category_id", "up", "steps")
    for _ in range(rounds):
        nxt = walk.alias("a").join(walk.alias("b"), F.col("a.up") == F.col("b.category_id")).select(
            F.col("a.category_id"), F.col("b.up"),
            F.least(F.col("a.steps") + F.col("b.steps"), F.lit(n + 1)).alias("steps"),
        )
        walk = nxt.checkpoint()
    w = walk.join(info, "up")
    return w.select(
        "category_id",
        F.when(F.col("_end"), F.col("up")).alias("root_id"),
        F.when(F.col("_end"), F.col("steps")).cast("int").alias("depth"),
        F.when(F.col("_end"), F.col("_broken")).alias("broken"),
        (~F.col("_end")).alias("in_cycle"),
    )


def ancestor_pairs(categories: DataFrame) -> DataFrame:
    """``(category_id, ancestor_id)``: every category reachable upward, itself included.

    Built by squaring the relation until it stops growing; cycles simply make
    their members ancestors of each other.
    """
    spark = categories.sparkSession
    ensure_checkpoint_dir(spark)
    cats = categories.select("category_id", "parent_id").dropDuplicates(["category_id"])
    ids = cats.select("category_id")
    parent = cats.join(ids.select(F.col("category_id").alias("parent_id")), "parent_id").select(
        "category_id", F.col("parent_id").alias("ancestor_id"))
    pairs = ids.select("category_id", F.col("category_id").alias("ancestor_id")).unionByName(parent).distinct()
    pairs = pairs.checkpoint()
    size = pairs.count()
    while True:
        longer = pairs.alias("a").join(pairs.alias("b"), F.col("a.ancestor_id") == F.col("b.category_id")).select(
            F.col("a.category_id"), F.col("b.ancestor_id"))
        grown = pairs.unionByName(longer).distinct().checkpoint()
        new_size = grown.count()
        pairs = grown
        if new_size == size:
            return pairs
        size = new_size


def category_sales_rollup(categories: DataFrame, products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Units and revenue per category over its whole subtree, each category once.

    Lines are summed per product, then per category, before meeting the
    ancestor pairs, so the join is category-sized whatever the number of lines.
    """
    per_product = distinct_lines(order_items).groupBy("product_id").agg(
        F.sum("quantity").alias("_units"), F.sum("item_total").alias("_revenue"))
    per_category = (
        per_product.join(products.select("product_id", "category_id"), "product_id")
        .filter(F.col("category_id").isNotNull())
        .groupBy("category_id").agg(F.sum("_units").alias("_units"), F.sum("_revenue").alias("_revenue"))
    )
    rolled = (
        ancestor_pairs(categories).join(per_category, "category_id")
        .groupBy(F.col("ancestor_id").alias("category_id"))
        .agg(F.sum("_units").alias("_units"), F.sum("_revenue").alias("_revenue"))
    )
    return categories.select("category_id").distinct().join(rolled, "category_id", "left").select(
        "category_id",
        F.coalesce(F.col("_units"), F.lit(0)).cast("bigint").alias("total_sold"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast(REPORT_SUM).alias("revenue"),
    )
