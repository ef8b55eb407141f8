"""The product catalogue that the shop shows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import UNIT_PRICE, net_price, to_money
from .categories import ancestor_pairs, category_paths


def category_names(categories: DataFrame) -> DataFrame:
    """Per category: the names from the top of the tree down to it.

    A parent that does not exist ends the way up. Categories whose way up never
    ends are absent.
    """
    tree = category_paths(categories).filter("not in_cycle").select("category_id", "depth").join(
        categories.dropDuplicates(["category_id"]), "category_id")
    above = tree.select(F.col("category_id").alias("ancestor_id"), F.struct("depth", "name").alias("_step"))
    return ancestor_pairs(tree).join(above, "ancestor_id").groupBy("category_id").agg(
        F.array_sort(F.collect_list("_step"))["name"].alias("category_names"))


def image_urls(product_images: DataFrame) -> DataFrame:
    """Per product: the addresses of its pictures, primary ones first, each kind by ``image_id``."""
    later = ~F.coalesce("is_primary", F.lit(False))
    return product_images.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct(later.alias("later"), "image_id", "url")))["url"].alias("image_urls"))


def shop_catalogue(t: Mapping[str, DataFrame]) -> DataFrame:
    """One row per active product: seller, category path, current price, pictures and rating.

    The price is NULL without a discount percentage and when it is too large for
    its column. Repeated reviews count once and ratings outside 1 to 5 not at all.
    """
    listed = t["products"].filter("is_active")
    sellers = t["users"].select(F.col("user_id").alias("seller_id"), F.col("username").alias("seller_name"))
    ratings = t["reviews"].filter(F.col("rating").between(1, 5)).dropDuplicates(["review_id"]).groupBy("product_id").agg(
        F.count("rating").alias("num_reviews"), F.avg("rating").alias("mean_rating"))
    return (
        listed.select("product_id", "name", "seller_id", "category_id",
                      to_money(net_price("price", "discount_percent"), UNIT_PRICE).alias("net_price"))
        .join(sellers, "seller_id", "left")
        .join(category_names(t["categories"]), "category_id", "left")
        .join(image_urls(t["product_images"]), "product_id", "left")
        .join(ratings, "product_id", "left")
        .select("product_id", "name", "seller_name", "category_names", "net_price",
                F.coalesce("image_urls", F.array().cast("array<string>")).alias("image_urls"),
                F.coalesce("num_reviews", F.lit(0)).cast("bigint").alias("num_reviews"), "mean_rating")
    )
