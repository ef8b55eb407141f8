"""User accounts that belong to one person: which they are, and folding them into one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.components import connected_components
from ..functions.text import blind, is_blank
from ..sources.schemas import FOREIGN_KEYS

IDENTITY_COLUMNS = ("username", "email")


def account_links(users: DataFrame) -> DataFrame:
    """Pairs (a, b) that join every user with the lowest-numbered one of the same username or email.

    Text compares ignoring case, accents and trailing spaces; NULL and blank
    text matches nothing, and a username is never compared with an email.  Each
    value becomes one star around its lowest user, however many users share it.
    """
    links = None
    for column in IDENTITY_COLUMNS:
        rows = users.filter(~is_blank(column)).select(F.col("user_id").alias("a"), blind(column).alias("_value"))
        lowest = rows.groupBy("_value").agg(F.min("a").alias("b"), F.max("a").alias("_highest"))
        # Values of a single user link nothing, and most values are such.
        shared = lowest.filter("b < _highest").drop("_highest")
        found = rows.join(shared, "_value").filter("a != b").select("a", "b")
        links = found if links is None else links.union(found)
    return links


def merged_accounts(users: DataFrame, materialise: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``user_id, kept_user_id, group_size`` for every user.

    Links chain through usernames and emails alike; the lowest ``user_id`` of a
    chain is kept.  ``materialise(df, name)`` writes a frame and reads it back.
    """
    parts = materialise(connected_components(account_links(users), materialise), "groups")
    sizes = parts.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    grouped = parts.join(sizes, "component").withColumnRenamed("id", "user_id")
    return users.select("user_id").distinct().join(grouped, "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("kept_user_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
    )


# Every column that names a user, checkout requests included, which the schema declares no key for.
USER_REFERENCES = tuple((child, column) for child, column, parent in FOREIGN_KEYS if parent == "users") + (
    ("checkout_requests", "customer_id"),)


def point_to_kept(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``rows`` with references to merged accounts replaced by the account that is kept."""
    moved = merged.filter("user_id != kept_user_id").select(F.col("user_id").alias(column), "kept_user_id")
    return rows.join(moved, column, "left").withColumn(column, F.coalesce("kept_user_id", column)).select(*rows.columns)
