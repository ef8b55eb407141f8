"""Runnable table changes: deletes, new listings and clustered rewrites.

The jobs take the tables' folder and a DataFrame saying what to change (keys to
delete, listings to add).  Changed tables are written as new copies under a run
folder in the shared work folder; inputs are never modified.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import assign_ids, max_key
from ..operators import catalog as K
from ..operators import changes as C
from ..session import work_dir
from ..sources.sinks import read_output, write_and_read, write_once
from ..sources.tables import Tables, load_tables


def _run_folder(spark: SparkSession, job: str, run_id: str | None) -> str:
    return f"{work_dir(spark)}/{job}/run={run_id or uuid.uuid4().hex}"


def delete_users(spark: SparkSession, root: str, keys: DataFrame, run_id: str | None = None,
                 optional: bool = True) -> DataFrame:
    """Delete users (``keys.user_id``) with their cascades; blocked users stay.

    Writes each changed table to the run folder and returns, per table, the
    number of distinct surviving rows and the sum of their keys.  Without
    ``optional``, pictures, payments and addresses stay as they are.
    """
    out = _run_folder(spark, "delete_users", run_id)
    t = load_tables(spark, root, optional=optional)
    keys = write_and_read(keys.select("user_id").distinct(), f"{out}/_keys")
    written = {}
    for name, df in C.delete_users(t, keys, lambda df, n: write_and_read(df, f"{out}/{n}")).items():
        write_once(df, f"{out}/{name}")
        written[name] = read_output(spark, f"{out}/{name}")
    return C.table_fingerprints(written)


def erase_users(t: Tables, keys: DataFrame, out: str) -> DataFrame:
    """Delete users (``keys.user_id``) with all that belongs to them and count what went with each.

    Writes the tables without the erased rows and ``kept_users``, those that a
    sale, cart line or ledger row still refers to, under the folder ``out``.
    Returns one row per erased user with a count per table.
    """
    def write(df: DataFrame, name: str) -> DataFrame:
        return write_and_read(df, f"{out}/{name}")

    keys = write(keys.select("user_id").distinct(), "_keys")
    reached = C.doomed_rows(t, "users", keys, write)
    changed, blocked = C.delete_cascade(t, "users", keys, write, reached)
    for name, df in changed.items():
        write_once(df, f"{out}/{name}")
    write_once(blocked, f"{out}/kept_users")
    return write(C.removed_per_root(reached, blocked, "users"), "removed_per_user")


def delete_categories(spark: SparkSession, root: str, ids: DataFrame, run_id: str | None = None) -> DataFrame:
    """Delete categories (``ids.category_id``), detaching direct children and products.

    Returns the references after the delete: categories with their parent and
    products with their category.
    """
    out = _run_folder(spark, "delete_categories", run_id)
    t = load_tables(spark, root)
    cats, prods = C.delete_categories(t["categories"], t["products"], ids)
    write_once(cats, f"{out}/categories")
    write_once(prods, f"{out}/products")
    cats, prods = read_output(spark, f"{out}/categories"), read_output(spark, f"{out}/products")
    return cats.select(F.lit("categories").alias("table_name"), F.col("category_id").alias("row_key"),
                       F.col("parent_id").alias("ref_id")).unionByName(
        prods.select(F.lit("products").alias("table_name"), F.col("product_id").alias("row_key"),
                     F.col("category_id").alias("ref_id")))


def add_listings(spark: SparkSession, root: str, listings: DataFrame, now: Column,
                 run_id: str | None = None) -> DataFrame:
    """Add seller listings as products with opening ledger movements.

    Appends the accepted products and their movements as new tables in the run
    folder and returns ``request_id, product_id, reason`` for every listing.
    """
    out = _run_folder(spark, "add_products", run_id)
    t = load_tables(spark, root)
    listings = write_and_read(listings, f"{out}/_listings")
    results, new_products, moves = K.add_products(
        listings, t["products"], t["users"], t["categories"], max_key(t["products"], "product_id"), now)
    write_once(results, f"{out}/results")
    write_once(new_products, f"{out}/products")
    numbered = assign_ids(moves, ["product_id"], "inv_txn_id", max_key(t["inventory_transactions"], "inv_txn_id"))
    write_once(numbered.select("inv_txn_id", "product_id", "change_qty", "reason", "created_at"),
               f"{out}/inventory_transactions")
    return read_output(spark, f"{out}/results")
