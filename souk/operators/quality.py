"""Integrity checks driven by the table specifications.

A Parquet table enforces none of the marketplace schema's declarations, so each
declaration becomes a check that returns one row per violation:
``(table_name, row_key, column_name, rule)``, where ``row_key`` is the row's
first column.  Each check is one pass over a table (flags per row, exploded);
only the uniqueness and key checks shuffle, and only the foreign-key check joins.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import blind, in_domain
from ..sources.schemas import FOREIGN_KEYS, OPTIONAL_TABLES, TABLES, TEXT_BYTES
from ..sources.tables import with_optional

VIOLATION_COLUMNS = ("table_name", "row_key", "column_name", "rule")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_flags(table: str) -> dict[str, dict[str, Column]]:
    """What a row can break by itself: per rule, the columns it covers and when they break it."""
    spec = TABLES[table]
    r = F.col("rating")
    return {
        "not_null": {c: F.col(c).isNull() for c in spec.required},
        "enum": {c: F.col(c).isNotNull() & ~in_domain(c, dom) for c, dom in spec.enums.items()},
        "range": {"rating": r.isNotNull() & ~r.between(1, 5)} if table == "reviews" else {},
        "length": {c: F.char_length(c) > F.lit(limit) for c, limit in spec.max_chars.items()}
        | {c: F.octet_length(c) > F.lit(TEXT_BYTES) for c in spec.max_bytes},
    }


def broken_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows that break any of the table's ``row_flags``, with the key and the columns these look at.

    The row-level checks find the same in them as in the whole table. Files whose
    statistics rule out a breach are not read.
    """
    flags = [f for f in row_flags(table).values() if f]
    breach = reduce(or_, [cond for f in flags for cond in f.values()])
    return df.filter(breach).select(*dict.fromkeys([TABLES[table].key, *(c for f in flags for c in f)]))


def _row_check(t, tables, rule: str) -> DataFrame:
    """Violations of one row-level rule in all ``tables``, identical ones once."""
    found = []
    for n in tables:
        if flags := row_flags(n)[rule]:
            names = F.array_compact(F.array(*[F.when(cond, F.lit(col)) for col, cond in flags.items()]))
            found.append(
                t[n].select(F.col(TABLES[n].key).cast("bigint").alias("row_key"), names.alias("_cols"))
                .filter(F.size("_cols") > 0)
                .select(F.lit(n).alias("table_name"), "row_key", F.explode("_cols").alias("column_name"),
                        F.lit(rule).alias("rule")))
    return _union(found).distinct()


def _empty(spark) -> DataFrame:
    return spark.createDataFrame([], "table_name string, row_key bigint, column_name string, rule string")


NOT_NULL_TABLES = ("users", "categories", "products", "order_headers", "order_items", "reviews", "carts",
                   "cart_items", "inventory_transactions", "coupons")


def check_not_null(t, tables=None) -> DataFrame:
    """NULLs in required columns; an explicit NULL counts even where a default exists."""
    return _row_check(t, tables or with_optional(t, NOT_NULL_TABLES), "not_null")


KEY_TABLES = ("users", "categories", "coupons", "products", "order_headers", "order_items", "reviews", "carts",
              "cart_items", "inventory_transactions", "checkout_requests", "order_changes")


def check_primary_keys(t, tables=None) -> DataFrame:
    """Key values on more than one row (copies included), and tables with NULL keys."""
    out = []
    for n in tables or with_optional(t, KEY_TABLES):
        key = TABLES[n].key
        counts = t[n].groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        dup = counts.filter(F.col(key).isNotNull() & (F.col("_n") > 1)).select(
            F.lit(n).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
            F.lit(key).alias("column_name"), F.lit("duplicate_key").alias("rule"),
        )
        null = counts.filter(F.col(key).isNull()).select(
            F.lit(n).alias("table_name"), F.lit(None).cast("bigint").alias("row_key"),
            F.lit(key).alias("column_name"), F.lit("null_key").alias("rule"),
        )
        out += [dup, null]
    return _union(out)


UNIQUE_TABLES = ("users", "products", "carts", "coupons")


def check_unique(t, tables=UNIQUE_TABLES) -> DataFrame:
    """Values repeated in unique columns; every row but the lowest-keyed one is reported.

    Text compares under the case-, accent- and trailing-space-blind collation;
    other types by plain equality.  NULLs never collide.  Each group is reduced to
    its lowest and highest key (partially aggregated, so a value held
    by very many rows is no hot partition) and joined back on the value.
    """
    out = []
    for n in tables:
        spec = TABLES[n]
        key = spec.key
        types = dict(spec.columns)
        for c in spec.unique:
            text = types[c].simpleString() == "string"
            value = blind(c) if text else F.col(c)
            rows = t[n].select(F.col(key).alias("_key"), value.alias("_v")).filter(F.col("_v").isNotNull())
            groups = rows.groupBy("_v").agg(F.min("_key").alias("_min"), F.max("_key").alias("_max"))
            groups = groups.filter(F.col("_min") < F.col("_max")).drop("_max")
            hits = rows.join(groups, "_v").filter(F.col("_key") > F.col("_min"))
            out.append(hits.select(
                F.lit(n).alias("table_name"), F.col("_key").cast("bigint").alias("row_key"),
                F.lit(c).alias("column_name"), F.lit("unique").alias("rule"),
            ).distinct())
    return _union(out)


ENUM_TABLES = ("users", "order_headers", "coupons")


def check_enums(t, tables=None) -> DataFrame:
    """Values outside their domain under the blind comparison; NULL is not reported here."""
    return _row_check(t, tables or with_optional(t, ENUM_TABLES), "enum")


def check_ranges(t) -> DataFrame:
    """Ratings outside 1 to 5 inclusive."""
    return _row_check(t, ("reviews",), "range")


LENGTH_TABLES = ("users", "categories", "products", "order_headers", "reviews", "coupons", "inventory_transactions")


def check_types(t, tables=None) -> DataFrame:
    """Strings longer than their column allows: code points for sized text, UTF-8 bytes for long text."""
    return _row_check(t, tables or with_optional(t, LENGTH_TABLES), "length")


def check_foreign_keys(t, edges=FOREIGN_KEYS) -> DataFrame:
    """Non-NULL references with no parent row, on every relationship."""
    out = []
    for child, col, parent in edges:
        if child in OPTIONAL_TABLES and child not in t:
            continue
        key = TABLES[child].key
        parents = t[parent].select(F.col(TABLES[parent].key).alias(col))
        orphans = t[child].filter(F.col(col).isNotNull()).join(parents, col, "left_anti")
        out.append(orphans.select(
            F.lit(child).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
            F.lit(col).alias("column_name"), F.lit("foreign_key").alias("rule"),
        ).distinct())
    return _union(out)


def all_violations(t) -> DataFrame:
    return _union([
        check_not_null(t), check_primary_keys(t), check_unique(t), check_enums(t), check_ranges(t),
        check_types(t), check_foreign_keys(t),
    ])


def summarise(violations: DataFrame) -> DataFrame:
    """One row per (table, column, rule) with its number of violations."""
    return violations.groupBy("table_name", "column_name", "rule").agg(
        F.count(F.lit(1)).alias("violations")
    )
