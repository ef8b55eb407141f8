"""Quarantining bad order lines as they stream in.

Two streaming queries read the same line files.  The first keeps each
``order_item_id``'s first arrival (streaming de-duplication, a keyed lookup in
the JVM state store) and checks it: required columns, and foreign keys to the
stored order headers, products and users through stream-static joins on their
distinct keys.  Lines without failures go to the clean sink, once per key;
failing ones to the quarantine with their rules.  The second query counts
arrivals per ``order_item_id`` (partially aggregated on the map side, so a
line redelivered many times is no hot task) and quarantines every key that
arrived more than once as ``duplicate_key``.  Copies of a line are identical,
so the quarantined image is the line itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import TABLES
from ..sources.tables import load_tables
from .sources import batch_sink, maybe_compact, read_batches, read_updates, run_until_caught_up, stored_side, stream_folder, table_stream

REQUIRED = ("order_id", "product_id", "seller_id", "unit_price", "quantity", "item_total")
PARENTS = (("order_id", "order_headers"), ("product_id", "products"), ("seller_id", "users"))
LINE_COLUMNS = [c for c, _ in TABLES["order_items"].columns]
_LINE_SCHEMA = ", ".join(f"{c} {d.simpleString()}" for c, d in TABLES["order_items"].columns)


def line_failures(lines: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Lines with the array of ``column:rule`` failures they carry (required columns, references).

    ``parents`` holds the distinct keys of each referenced table.
    """
    df = lines
    flags = [F.when(F.col(c).isNull(), F.lit(f"{c}:not_null")) for c in REQUIRED]
    for col, parent in PARENTS:
        has = f"_has_{col}"
        keys = parents[parent].select(F.col(TABLES[parent].key).alias(col), F.lit(True).alias(has))
        df = df.join(keys, col, "left")
        flags.append(F.when(F.col(col).isNotNull() & F.col(has).isNull(), F.lit(f"{col}:foreign_key")))
    return df.select(*LINE_COLUMNS, F.array_compact(F.array(*flags)).alias("failures"))


def arrivals(lines: DataFrame) -> DataFrame:
    """Running arrival count per key, with the line's image."""
    return lines.groupBy("order_item_id").agg(
        F.count(F.lit(1)).alias("arrivals"), *[F.first(c).alias(c) for c in LINE_COLUMNS if c != "order_item_id"])


def run_validation_stream(spark: SparkSession, root: str, source: str | None = None, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> str:
    out = out or stream_folder(spark, "stream_validate_order_items", root)
    t = load_tables(spark, root)
    parents = {p: stored_side(t[p].select(TABLES[p].key).distinct(), out, root, p) for _, p in PARENTS}
    lines = table_stream(spark, source or root, "order_items", max_files_per_trigger)

    def first_arrivals(df: DataFrame, batch_id: int) -> None:
        checked = line_failures(df, parents).persist()
        batch_sink(f"{out}/clean", lambda d, _: d.filter(F.size("failures") == 0).drop("failures"))(checked, batch_id)
        batch_sink(f"{out}/quarantine", lambda d, _: d.filter(F.size("failures") > 0))(checked, batch_id)
        checked.unpersist()

    run_until_caught_up(lines.dropDuplicates(["order_item_id"]).writeStream.foreachBatch(first_arrivals),
                        f"{out}/_checkpoint_first")
    repeats = batch_sink(f"{out}/repeats", lambda d, _: d.filter(F.col("arrivals") > 1).select(
        *LINE_COLUMNS, "arrivals"))
    run_until_caught_up(arrivals(lines).writeStream.outputMode("update").foreachBatch(repeats),
                        f"{out}/_checkpoint_repeats")
    maybe_compact(spark, f"{out}/repeats", _LINE_SCHEMA + ", arrivals bigint", ["order_item_id"])
    return out



def failures(spark: SparkSession, out: str) -> DataFrame:
    """``(order_item_id, column_name, rule)`` found so far by the validation stream under ``out``."""
    q = read_batches(spark, f"{out}/quarantine", _LINE_SCHEMA + ", failures array<string>")
    found = q.select("order_item_id", F.explode("failures").alias("_f")).select(
        "order_item_id", F.split("_f", ":").getItem(0).alias("column_name"),
        F.split("_f", ":").getItem(1).alias("rule"))
    repeats = read_updates(spark, f"{out}/repeats", _LINE_SCHEMA + ", arrivals bigint", ["order_item_id"]).select(
        "order_item_id", F.lit("order_item_id").alias("column_name"), F.lit("duplicate_key").alias("rule"))
    return found.unionByName(repeats).distinct()


def stream_validate_order_items(spark: SparkSession, root: str) -> DataFrame:
    return failures(spark, run_validation_stream(spark, root))


STREAM_VALIDATE_ORDER_ITEMS_SQL = "\nUNION\n".join(
    [f"SELECT order_item_id, '{c}' AS column_name, 'not_null' AS rule FROM order_items WHERE {c} IS NULL"
     for c in REQUIRED]
    + [f"SELECT order_item_id, '{c}', 'foreign_key' FROM order_items WHERE {c} IS NOT NULL AND {c} NOT IN "
       f"(SELECT {TABLES[p].key} FROM {p})" for c, p in PARENTS]
    + ["SELECT order_item_id, 'order_item_id', 'duplicate_key' FROM order_items GROUP BY order_item_id "
       "HAVING COUNT(*) > 1"]
)
