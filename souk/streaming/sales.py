"""Running product sales and monthly revenue over streams of lines and headers.

Repeated copies are dropped by a streaming de-duplication on the row key (the
copies of a line or header share it), so a copy arriving in a later
micro-batch is still counted once.  Totals are a streaming aggregation in
update mode; each micro-batch's changed totals are upserted merge-on-read into
the stored aggregate.  Late headers are never dropped: revenue counts in the
month of ``placed_at`` however late the row arrives, so there is no watermark
and the month state is kept (one row per month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import REPORT_SUM
from ..functions.times import utc_month
from ..sources.tables import load_tables
from .sources import batch_sink, maybe_compact, read_updates, run_until_caught_up, stream_folder, table_stream

PRODUCT_TOTALS = "product_id bigint, name string, total_sold bigint, revenue decimal(22,2)"
MONTH_TOTALS = "month string, revenue decimal(22,2)"


def product_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Running units and revenue per known product over a stream of order lines."""
    known = products.select("product_id", "name")
    return (
        lines.dropDuplicates(["order_item_id"])
        .join(known, "product_id")
        .groupBy("product_id", "name")
        .agg(F.sum("quantity").cast("bigint").alias("total_sold"),
             F.sum("item_total").cast(REPORT_SUM).alias("revenue"))
    )


def month_totals(headers: DataFrame) -> DataFrame:
    """Running revenue per UTC month of placement over a stream of order headers."""
    return (
        headers.dropDuplicates(["order_id"])
        .groupBy(utc_month("placed_at").alias("month"))
        .agg(F.sum("total_amount").cast(REPORT_SUM).alias("revenue"))
    )


def run_product_sales_stream(spark: SparkSession, root: str, source: str | None = None, out: str | None = None,
                             max_files_per_trigger: int | None = None) -> str:
    out = out or stream_folder(spark, "stream_product_sales", root)
    t = load_tables(spark, root)
    totals = product_totals(table_stream(spark, source or root, "order_items", max_files_per_trigger), t["products"])
    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(batch_sink(f"{out}/totals")),
                        f"{out}/_checkpoint")
    maybe_compact(spark, f"{out}/totals", PRODUCT_TOTALS, ["product_id"])
    return out


def stream_product_sales(spark: SparkSession, root: str) -> DataFrame:
    out = run_product_sales_stream(spark, root)
    return read_updates(spark, f"{out}/totals", PRODUCT_TOTALS, ["product_id"]).select(
        "product_id", "name", "total_sold", "revenue")


def run_monthly_revenue_stream(spark: SparkSession, root: str, source: str | None = None, out: str | None = None,
                               max_files_per_trigger: int | None = None) -> str:
    out = out or stream_folder(spark, "stream_monthly_revenue", root)
    totals = month_totals(table_stream(spark, source or root, "order_headers", max_files_per_trigger))
    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(batch_sink(f"{out}/totals")),
                        f"{out}/_checkpoint")
    maybe_compact(spark, f"{out}/totals", MONTH_TOTALS, ["month"])
    return out


def stream_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    out = run_monthly_revenue_stream(spark, root)
    return read_updates(spark, f"{out}/totals", MONTH_TOTALS, ["month"]).select("month", "revenue")
