"""Maintaining product sales by merging monthly batches into a stored aggregate.

Lines are grouped into batches by the UTC month their order was placed (lines
of unknown orders or undated orders form one last batch).  The stored aggregate
holds each batch's totals per product.  Merging batches writes their totals as
one new version and leaves the others alone; readers take a batch from its
newest version only, so a batch applied again replaces its earlier totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import REPORT_SUM
from ..functions.times import utc_month
from ..streaming.sources import batch_sink, committed_batches, read_batches
from .reports import distinct_lines, distinct_orders

LAST_BATCH = "undated"
_VALUES = {"product_id": "bigint", "total_sold": "bigint", "revenue": "decimal(22,2)"}
TOTALS = "batch string, " + ", ".join(f"{c} {kind}" for c, kind in _VALUES.items())


def batched_lines(order_items: DataFrame, order_headers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines of known products with their batch label."""
    months = distinct_orders(order_headers).select("order_id", utc_month("placed_at").alias("_month"))
    lines = distinct_lines(order_items).join(products.select("product_id"), "product_id", "left_semi")
    return lines.join(months, "order_id", "left").select(
        "product_id", "quantity", "item_total", F.coalesce("_month", F.lit(LAST_BATCH)).alias("batch"))


def batch_totals(lines: DataFrame) -> DataFrame:
    """Totals per batch and product."""
    return lines.groupBy("batch", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_sold"),
        F.sum("item_total").cast(REPORT_SUM).alias("revenue"),
    )


def merge_batches(lines: DataFrame, folder: str, batches: list[str] | None = None) -> None:
    """Merge batches of ``lines`` into the aggregate at ``folder``: those named, or those it lacks.

    A named batch without lines is emptied. A merge that was stopped has changed
    nothing and is run again.
    """
    spark = lines.sparkSession
    if batches is None:
        held = read_batches(spark, folder, TOTALS).select("batch").distinct()
        totals = batch_totals(lines.join(held, "batch", "left_anti"))
    else:
        marks = spark.createDataFrame([(b,) for b in batches], "batch string")
        empty = marks.select("batch", *[F.lit(None).cast(kind).alias(c) for c, kind in _VALUES.items()])
        totals = batch_totals(lines.filter(F.col("batch").isin(batches))).unionByName(empty)
    batch_sink(folder)(totals, len(committed_batches(spark, folder)))


def merged_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per product over the newest version of every batch."""
    held = read_batches(spark, folder, TOTALS)
    newest = held.groupBy("batch").agg(F.max("batch_id").alias("batch_id"))
    return held.join(newest, ["batch", "batch_id"], "left_semi").filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("total_sold").cast("bigint").alias("total_sold"), F.sum("revenue").cast(REPORT_SUM).alias("revenue"))
