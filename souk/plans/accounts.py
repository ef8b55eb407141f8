"""The job that folds duplicate user accounts into one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import accounts as A
from ..sources.sinks import committed_attempt, read_output, write_and_read, write_once
from ..sources.tables import load_tables
from .inventory import job_folder

REWRITTEN = tuple(dict.fromkeys(child for child, _ in A.USER_REFERENCES))


def run_merge_duplicate_users(spark: SparkSession, root: str) -> str:
    """Keep the lowest-numbered account of every group of duplicates and point all references to it.

    Writes ``merged`` (each user with the account kept for it), ``users`` with the
    kept accounts, and every table that names a user.
    """
    t = load_tables(spark, root)
    tables = [n for n in REWRITTEN if n in t]
    out = job_folder(spark, "merge_duplicate_users", root, ("users", *tables))
    if committed_attempt(spark, f"{out}/users") is not None:
        return out
    merged = write_and_read(A.merged_accounts(t["users"], lambda df, n: write_and_read(df, f"{out}/_{n}")), f"{out}/merged")
    for name in tables:
        rows = t[name]
        for child, column in A.USER_REFERENCES:
            if child == name:
                rows = A.point_to_kept(rows, column, merged)
        write_once(rows, f"{out}/{name}")
    write_once(t["users"].join(merged.filter("user_id = kept_user_id").select("user_id"), "user_id", "left_semi"), f"{out}/users")
    return out


def merge_duplicate_users(spark: SparkSession, root: str) -> DataFrame:
    return read_output(spark, f"{run_merge_duplicate_users(spark, root)}/merged")
