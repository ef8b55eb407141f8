"""Sales and stock reports over order lines, order headers, products and users.

Every report sums first and joins after: order lines are deduplicated by their
key, partially aggregated on the map side, and only the per-product, per-seller
or per-order sums are shuffled and joined to the dimension tables.  A product or
seller that holds a large share of all lines therefore costs one row per map
task, not one hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import LINE_TOTAL, REPORT_SUM
from ..functions.text import blind_equals
from ..functions.times import utc_date, utc_month


def distinct_lines(order_items: DataFrame) -> DataFrame:
    """Order lines with identical repeated rows counted once.

    Copies share their ``order_item_id``, so deduplicating on the key alone is
    enough and hashes one column instead of the whole row.
    """
    return order_items.dropDuplicates(["order_item_id"])


def distinct_orders(order_headers: DataFrame) -> DataFrame:
    """Order headers with identical repeated rows counted once (copies share ``order_id``)."""
    return order_headers.dropDuplicates(["order_id"])


def dedupe_order_items(order_items: DataFrame) -> DataFrame:
    """One row per distinct order line; rows that differ in any column are all kept."""
    return order_items.distinct()


def users_by_role(users: DataFrame, role: str = "seller") -> DataFrame:
    """Ids and usernames of the users whose role equals ``role`` under the blind comparison."""
    return users.filter(blind_equals("user_type", role)).select(
        F.col("user_id").alias("seller_id"), F.col("username").alias("seller_name")
    )


def product_sales(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Units sold and line revenue per known product, most units first, ties by id.

    Every order status counts; lines of unknown products are dropped and unsold
    products are absent.
    """
    per_product = (
        distinct_lines(order_items)
        .select("product_id", "quantity", "item_total")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("total_sold"), F.sum("item_total").alias("revenue"))
    )
    return (
        per_product.join(products.select("product_id", "name"), "product_id")
        .select(
            "product_id", "name", F.col("total_sold").cast("bigint").alias("total_sold"),
            F.col("revenue").cast(REPORT_SUM).alias("revenue"),
        )
        .orderBy(F.desc("total_sold"), F.asc("product_id"))
    )


def top_products(products: DataFrame, order_items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by units; ties go to the lower id.

    Sorting next to the limit lets Spark keep only ``k`` rows per task
    (``TakeOrderedAndProject``) instead of sorting every product.
    """
    return product_sales(products, order_items).orderBy(F.desc("total_sold"), F.asc("product_id")).limit(k)


def _seller_line_totals(order_items: DataFrame, order_headers: DataFrame) -> DataFrame:
    lines = distinct_lines(order_items).select("seller_id", "order_id", "quantity", "item_total")
    # One row per seller and order; only orders that exist count as orders, but all lines count as sales.
    per_order = lines.groupBy("seller_id", "order_id").agg(
        F.sum("quantity").alias("_items"), F.sum("item_total").alias("_revenue")
    )
    known = order_headers.select("order_id").distinct().withColumn("_known", F.lit(1))
    return per_order.join(known, "order_id", "left").groupBy("seller_id").agg(
        F.count("_known").alias("num_orders"), F.sum("_items").alias("total_items_sold"),
        F.sum("_revenue").alias("total_revenue"),
    )


def seller_sales(users: DataFrame, order_items: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Orders, units and line revenue per seller account, idle sellers included.

    Lines belong to the seller named on the line.  An idle seller has 0 orders
    and NULL sums; lines whose seller is not a seller account are left out.
    """
    sellers = users_by_role(users, "seller")
    totals = _seller_line_totals(order_items, order_headers)
    return sellers.join(totals, "seller_id", "left").select(
        "seller_id", "seller_name",
        F.coalesce(F.col("num_orders"), F.lit(0)).cast("bigint").alias("num_orders"),
        F.col("total_items_sold").cast("bigint").alias("total_items_sold"),
        F.col("total_revenue").cast(REPORT_SUM).alias("total_revenue"),
    )


def sellers_by_revenue(users: DataFrame, order_items: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Seller sales ranked by revenue, idle sellers last, ties by seller id."""
    return seller_sales(users, order_items, order_headers).orderBy(
        F.desc_nulls_last("total_revenue"), F.asc("seller_id")
    )


def low_stock_products(products: DataFrame, threshold: int = 10) -> DataFrame:
    """Products with known stock at or below ``threshold``, inactive and negative included."""
    return products.filter(F.col("stock_qty") <= F.lit(threshold)).select("product_id", "name", "stock_qty")


def monthly_revenue(order_headers: DataFrame) -> DataFrame:
    """Header totals per UTC month of placement, oldest first, NULL month first.

    Shipping is not added and every status counts.
    """
    return (
        distinct_orders(order_headers)
        .groupBy(utc_month("placed_at").alias("month"))
        .agg(F.sum("total_amount").cast(REPORT_SUM).alias("revenue"))
        .orderBy(F.asc_nulls_first("month"))
    )


def seller_report_gaps(users: DataFrame, order_items: DataFrame) -> DataFrame:
    """Sales whose line seller is not a seller account, per seller id.

    These are the sales the seller report cannot show.  ``user_exists`` tells an
    account of another role from an id no user has.
    """
    sellers = users_by_role(users, "seller").select("seller_id")
    per_seller = (
        distinct_lines(order_items)
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("num_lines"),
            F.sum("quantity").cast("bigint").alias("total_items_sold"),
            F.sum("item_total").cast(REPORT_SUM).alias("total_revenue"),
        )
        .join(sellers, "seller_id", "left_anti")
    )
    ids = users.select(F.col("user_id").alias("seller_id")).distinct().withColumn("user_exists", F.lit(True))
    return per_seller.join(ids, "seller_id", "left").select(
        "seller_id", F.coalesce("user_exists", F.lit(False)).alias("user_exists"),
        "num_lines", "total_items_sold", "total_revenue",
    )


def order_line_totals(order_items: DataFrame) -> DataFrame:
    """Sum of line totals per order id."""
    return distinct_lines(order_items).groupBy("order_id").agg(F.sum("item_total").alias("lines_total"))


def recompute_order_totals(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each order's total replaced by the sum of its line totals (0.00 without lines).

    Returns every header column, so the result can be written as the new table.
    """
    totals = order_line_totals(order_items)
    headers = distinct_orders(order_headers)
    return headers.join(totals, "order_id", "left").withColumn(
        "total_amount", F.coalesce(F.col("lines_total"), F.lit(0)).try_cast(LINE_TOTAL)
    ).select(*headers.columns)


def order_total_mismatches(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines."""
    totals = order_line_totals(order_items)
    return (
        distinct_orders(order_headers)
        .select("order_id", F.col("total_amount").alias("stored_total"))
        .join(totals, "order_id", "left")
        .withColumn("lines_total", F.coalesce(F.col("lines_total"), F.lit(0)).cast(REPORT_SUM))
        .filter(F.col("stored_total") != F.col("lines_total"))
        .select(
            "order_id", "stored_total", "lines_total",
            (F.col("stored_total") - F.col("lines_total")).cast("decimal(23,2)").alias("difference"),
        )
    )


def order_product_quantities(order_items: DataFrame) -> DataFrame:
    """Units per (order, product), adding up distinct lines of the same product."""
    return (
        distinct_lines(order_items)
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )


def seller_monthly_sales(users: DataFrame, order_items: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Orders, units and line revenue per seller account and UTC month of placement.

    Lines belong to the seller on the line; a line whose order is unknown or
    undated falls in the NULL month, so the months of a seller add up to its
    seller sales.  Sellers without lines are absent.
    """
    months = distinct_orders(order_headers).select("order_id", utc_month("placed_at").alias("month"),
                                                   F.lit(True).alias("_known"))
    lines = distinct_lines(order_items).select("seller_id", "order_id", "quantity", "item_total").join(
        months, "order_id", "left")
    sellers = users_by_role(users, "seller").select("seller_id")
    per_month = lines.join(sellers, "seller_id", "left_semi").groupBy("seller_id", "month").agg(
        F.count_distinct(F.when(F.col("_known"), F.col("order_id"))).alias("num_orders"),
        F.sum("quantity").cast("bigint").alias("total_items_sold"),
        F.sum("item_total").cast(REPORT_SUM).alias("total_revenue"),
    )
    return per_month.select("seller_id", "month", "num_orders", "total_items_sold", "total_revenue")


def product_ratings(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per known product with reviews: how many valid ratings, their mean and spread by star.

    Identical repeated reviews count once (copies share ``review_id``); ratings
    outside 1 to 5 are left out, as the marketplace schema forbids them.
    """
    valid = reviews.dropDuplicates(["review_id"]).filter(F.col("rating").between(1, 5))
    per_product = valid.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("customer_id").alias("reviewers"),
        (F.sum(F.col("rating").cast("bigint")).cast("decimal(20,0)") / F.count(F.lit(1))).cast("decimal(5,3)")
        .alias("avg_rating"),
        *[F.count(F.when(F.col("rating") == k, 1)).alias(f"stars_{k}") for k in range(1, 6)],
    )
    return per_product.join(products.select("product_id", "name"), "product_id").select(
        "product_id", "name", "reviews", "reviewers", "avg_rating", *[f"stars_{k}" for k in range(1, 6)])


def customer_retention(order_headers: DataFrame) -> DataFrame:
    """Per month of first order and month of ordering: how many of those customers ordered, and their revenue.

    Orders without a time of placement are left out.  Orders are summed per
    customer and month first, so a customer with very many orders is a few rows.
    """
    month = F.trunc(utc_date("placed_at"), "month")
    monthly = distinct_orders(order_headers.filter(F.col("placed_at").isNotNull())).groupBy(
        "customer_id", month.alias("_month")).agg(F.sum("total_amount").alias("_revenue"))
    cohorts = monthly.withColumn("_cohort", F.min("_month").over(Window.partitionBy("customer_id")))
    later = F.months_between("_month", "_cohort").cast("int")
    active = cohorts.groupBy("_cohort", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_revenue").cast(REPORT_SUM).alias("revenue"))
    sizes = active.filter("months_later = 0").select("_cohort", F.col("customers").alias("cohort_size"))
    return active.join(sizes, "_cohort").select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort_month"), "months_later", "cohort_size", "customers", "revenue")
