"""Deletes along the schema's relationships, re-expressed as DataFrame rewrites.

Parquet tables cannot delete rows, so a delete yields new tables.  The delete
rules of the marketplace schema decide what happens to children: cascade edges
remove them, restrict edges refuse the delete while a child refers to the
parent, and set-null edges clear the reference.  Blocked keys are found on the
state before any delete, and cascades move no stock.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import CASCADE_EDGES, LOAD_ORDER, RESTRICT_EDGES, TABLES
from ..sources.tables import with_optional


def update_where(df: DataFrame, cond, assignments: dict) -> DataFrame:
    """Set columns from expressions on the rows matching ``cond``; other rows are unchanged."""
    return df.withColumns({c: F.when(cond, e).otherwise(F.col(c)) for c, e in assignments.items()})


def delete_rows(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose ``on`` columns match no row of ``keys``."""
    cols = [on] if isinstance(on, str) else list(on)
    return df.join(keys.select(*cols).distinct(), cols, "left_anti")


def touch_updated_at(old: DataFrame, new: DataFrame, key: str, now) -> DataFrame:
    """``new`` with ``updated_at`` set to ``now`` on rows that are new or whose values changed.

    Values compare NULL-safely; ``updated_at`` itself is not compared.
    """
    compared = [c for c in new.columns if c not in (key, "updated_at")]
    o = old.select(key, *[F.col(c).alias(f"_old_{c}") for c in compared], F.lit(True).alias("_had"))
    j = new.join(o, key, "left")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    changed = F.col("_had").isNull() | ~same
    return j.select(*[F.when(changed, now).otherwise(F.col(c)).alias(c) if c == "updated_at" else F.col(c)
                      for c in new.columns])


def _as_is(df: DataFrame, name: str) -> DataFrame:
    return df


def doomed_rows(t, name: str, keys: DataFrame, materialise=_as_is) -> dict[str, DataFrame]:
    """Per table, ``(_key, _root)``: rows a delete of ``keys`` in ``name`` reaches along cascade edges.

    ``keys`` holds the key column of ``name``.  Every reached row carries the
    root key that reaches it, so a restriction met anywhere below blocks that
    root.  Tables are visited parents first, so a table reached along several
    edges (reviews, through users and products) gets all of them.
    ``materialise(df, name)`` may write a frame and return it read back, so that
    the tables below start from computed keys.
    """
    key = TABLES[name].key
    roots = keys.select(F.col(key).alias("_key"), F.col(key).alias("_root")).distinct()
    reached = {name: materialise(roots, f"_reached/{name}")}
    for child in with_optional(t, LOAD_ORDER):
        if child == name:
            continue
        hits = []
        for c, col, parent in CASCADE_EDGES:
            if c == child and parent in reached:
                rows = t[child].select(F.col(TABLES[child].key).alias("_key"), F.col(col).alias("_ref"))
                hits.append(rows.join(reached[parent].withColumnRenamed("_key", "_ref"), "_ref").select("_key", "_root"))
        if hits:
            reached[child] = materialise(reduce(DataFrame.unionByName, hits).distinct(), f"_reached/{child}")
    return reached


def _blocked_roots(t, reached: dict[str, DataFrame]) -> DataFrame:
    """``_root`` of every reached row that a restricting child refers to."""
    hits = [next(iter(reached.values())).select("_root").limit(0)]
    for child, col, parent in RESTRICT_EDGES:
        if parent in reached:
            # Distinct before the join: one parent may be named by a tenth of all child rows.
            refs = t[child].select(F.col(col).alias("_key")).filter(F.col("_key").isNotNull()).distinct()
            hits.append(reached[parent].join(refs, "_key", "left_semi").select("_root"))
    return reduce(DataFrame.unionByName, hits).distinct()


def blocked_deletes(t, name: str, keys: DataFrame) -> DataFrame:
    """Keys of ``name`` whose delete a restrict edge refuses, judged on the state before any delete.

    A key is blocked when a restricting child row refers to it or to any row
    its delete would cascade to.  Returns the key column of ``name``.
    """
    return _blocked_roots(t, doomed_rows(t, name, keys)).withColumnRenamed("_root", TABLES[name].key)


def delete_cascade(t, name: str, keys: DataFrame, materialise=_as_is, reached: dict[str, DataFrame] | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete ``keys`` from ``name`` with everything cascading from them, except blocked keys.

    Returns the changed tables and the blocked keys.  Cascades restore no stock.
    With ``materialise`` (see ``doomed_rows``) reached and blocked keys are computed once;
    ``reached`` may pass what ``doomed_rows`` returned.
    """
    reached = reached or doomed_rows(t, name, keys, materialise)
    blocked = materialise(_blocked_roots(t, reached), "_blocked")
    changed = {}
    for n, rows in reached.items():
        gone = rows.join(blocked, "_root", "left_anti").select(F.col("_key").alias(TABLES[n].key))
        changed[n] = t[n].join(gone, TABLES[n].key, "left_anti").select(*t[n].columns)
    return changed, blocked.withColumnRenamed("_root", TABLES[name].key)


def blocked_user_deletes(t, keys: DataFrame) -> DataFrame:
    """Users in ``keys`` (column ``user_id``) whose delete a restrict edge refuses."""
    return blocked_deletes(t, "users", keys)


def delete_users(t, keys: DataFrame, materialise=_as_is) -> dict[str, DataFrame]:
    """Delete users and what cascades from them, skipping blocked keys; the changed tables."""
    return delete_cascade(t, "users", keys, materialise)[0]


def table_fingerprints(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: distinct rows and the sum of their first column."""
    rows = []
    for n, df in tables.items():
        key = TABLES[n].key
        rows.append(df.distinct().agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(F.col(key).cast("decimal(38,0)")), F.lit(Decimal(0))).cast("decimal(38,0)").alias("key_sum"),
        ).select(F.lit(n).alias("table_name"), "rows", "key_sum"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def delete_categories(categories: DataFrame, products: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove categories; their direct children and products lose the reference.

    ``ids`` holds ``category_id``.  Grandchildren keep their parent.
    """
    gone = ids.select("category_id").distinct().withColumn("_gone", F.lit(True))
    kept = categories.join(gone, "category_id", "left_anti")
    parent_gone = gone.select(F.col("category_id").alias("parent_id"), F.col("_gone").alias("_pgone"))
    kept = kept.join(parent_gone, "parent_id", "left").withColumn(
        "parent_id", F.when(F.col("_pgone"), F.lit(None).cast("bigint")).otherwise(F.col("parent_id"))
    ).select(*categories.columns)
    prods = products.join(gone, "category_id", "left").withColumn(
        "category_id", F.when(F.col("_gone"), F.lit(None).cast("bigint")).otherwise(F.col("category_id"))
    ).select(*products.columns)
    return kept, prods


def removed_per_root(reached: dict[str, DataFrame], blocked: DataFrame, name: str) -> DataFrame:
    """How many rows of each table the delete of every unblocked key removes; one column per table, 0 where none.

    ``reached`` comes from ``doomed_rows``, ``blocked`` from ``delete_cascade``.  A
    row that several keys reach counts for each of them, copies of it once.
    """
    key = TABLES[name].key
    counts = [rows.groupBy("_root").agg(F.count(F.lit(1)).alias("_n")).withColumn("_table", F.lit(n)) for n, rows in reached.items()]
    wide = reduce(DataFrame.unionByName, counts).groupBy("_root").pivot("_table", list(reached)).agg(F.sum("_n"))
    return wide.withColumnRenamed("_root", key).join(blocked, key, "left_anti").select(
        key, *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in reached if n != name])
