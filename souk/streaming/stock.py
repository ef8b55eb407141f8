"""Stock levels kept current from streams of sold and deleted order lines.

Sales arrive as new ``order_items`` rows (minus their quantity) and deletions as
``delete_line`` rows of ``order_changes`` (plus the quantity of their before
image).  Each line counts once per kind, however often it is redelivered, and
a deleted line counts at its first arrival; deletions that name no line are told
apart by their seq.  Movements of known products are
summed per product in update mode and upserted merge-on-read; the stock of a
product is its stored stock plus its streamed net movement (NULL stays NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.inventory import DELETE_LINE_OP, unnamed_line
from ..sources.tables import load_tables
from .sources import batch_sink, maybe_compact, read_updates, run_until_caught_up, stream_folder, table_stream

STOCK_DELTAS = "product_id bigint, delta bigint"

LOW_STOCK_THRESHOLD = 10


def stock_movements(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """One stream of signed movements from sold lines and deleted lines."""
    sold = lines.select(F.lit("sale").alias("kind"), "order_item_id", F.lit(None).cast("long").alias("unnamed_line"), "product_id",
                        (-F.col("quantity")).cast("long").alias("change_qty"))
    deleted = changes.filter(F.col("op") == DELETE_LINE_OP).select(
        F.lit("delete").alias("kind"), "order_item_id", unnamed_line(), "product_id", F.col("quantity").cast("long").alias("change_qty"))
    return sold.unionByName(deleted).dropDuplicates(["kind", "order_item_id", "unnamed_line"])


def stock_deltas(movements: DataFrame, products: DataFrame) -> DataFrame:
    return (
        movements.join(products.select("product_id"), "product_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("change_qty").alias("delta"))
    )


def run_stock_stream(spark: SparkSession, root: str, source: str | None = None, out: str | None = None,
                     max_files_per_trigger: int | None = None) -> str:
    out = out or stream_folder(spark, "stream_stock_levels", root)
    t = load_tables(spark, root)
    lines = table_stream(spark, source or root, "order_items", max_files_per_trigger)
    changes = table_stream(spark, source or root, "order_changes", max_files_per_trigger)
    deltas = stock_deltas(stock_movements(lines, changes), t["products"])
    run_until_caught_up(deltas.writeStream.outputMode("update").foreachBatch(batch_sink(f"{out}/deltas")),
                        f"{out}/_checkpoint")
    maybe_compact(spark, f"{out}/deltas", STOCK_DELTAS, ["product_id"])
    return out


def current_stock(spark: SparkSession, out: str, products: DataFrame) -> DataFrame:
    newest = read_updates(spark, f"{out}/deltas", STOCK_DELTAS, ["product_id"])
    return products.select("product_id", "stock_qty").join(newest, "product_id", "left").select(
        "product_id", (F.col("stock_qty") + F.coalesce(F.col("delta"), F.lit(0))).cast("int").alias("stock_qty"))


def stream_stock_levels(spark: SparkSession, root: str) -> DataFrame:
    out = run_stock_stream(spark, root)
    return current_stock(spark, out, load_tables(spark, root)["products"])


def stream_low_stock(spark: SparkSession, root: str) -> DataFrame:
    """Products at or below the low-stock threshold after the streamed sales and deletions."""
    return stream_stock_levels(spark, root).filter(F.col("stock_qty") <= F.lit(LOW_STOCK_THRESHOLD))


STREAM_STOCK_LEVELS_SQL = """
WITH s AS (SELECT product_id, SUM(quantity) AS q FROM (SELECT DISTINCT * FROM order_items) GROUP BY product_id),
d AS (SELECT order_item_id, arg_min(product_id, seq) AS product_id, arg_min(quantity, seq) AS quantity
      FROM order_changes WHERE op = 'delete_line'
      GROUP BY order_item_id, CASE WHEN order_item_id IS NULL THEN seq END),
r AS (SELECT product_id, SUM(quantity) AS q FROM d GROUP BY product_id)
SELECT p.product_id, CAST(p.stock_qty - COALESCE(s.q, 0) + COALESCE(r.q, 0) AS INTEGER) AS stock_qty
FROM products p LEFT JOIN s ON s.product_id = p.product_id LEFT JOIN r ON r.product_id = p.product_id
"""

STREAM_LOW_STOCK_SQL = "SELECT * FROM (" + STREAM_STOCK_LEVELS_SQL + ") WHERE stock_qty <= 10"
