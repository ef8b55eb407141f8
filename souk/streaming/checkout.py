"""Checkout run continuously over a stream of requests, one micro-batch at a time.

Each micro-batch of requests is decided by the batch checkout against the
stored carts, products and coupons, with the cart lines of carts emptied by
earlier micro-batches removed and new ids continuing after those already
issued.  Every micro-batch writes its outputs (orders, lines, ledger rows,
accepted carts, receipts, rejects) once under ``batch=<id>``, so a batch
replayed after a restart creates no order twice.  Stock and cart lines are
merge-on-read: the current stock is the stored stock less all streamed lines,
and the current cart lines are the stored ones less the emptied carts.

Requests must arrive in ``request_id`` order across micro-batches (a file per
slice of ids); within a micro-batch any order is fine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import max_keys
from ..plans.checkout import checkout_into
from ..sources.sinks import committed_attempt, path_exists, write_once
from ..sources.tables import load_tables
from .sources import run_until_caught_up, stream_folder, table_stream

INPUTS = ("checkout_requests", "carts", "cart_items", "products", "coupons", "order_headers", "order_items",
          "inventory_transactions")


def _batches(spark: SparkSession, out: str) -> list[str]:
    if not path_exists(spark, out):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("batch=") and committed_attempt(spark, f"{st.getPath().toString()}/marks"):
            done.append(st.getPath().toString())
    return sorted(done)


def _read_all(spark: SparkSession, folders: list[str], name: str, schema: str) -> DataFrame:
    paths = [committed_attempt(spark, f"{f}/{name}") for f in folders]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


MARKS = "order_id bigint, order_item_id bigint, inv_txn_id bigint"
# Fold the emptied carts of earlier micro-batches into one snapshot this often.
SNAPSHOT_EVERY = 50


def _batch_number(folder: str) -> int:
    return int(folder.rstrip("/").rsplit("batch=", 1)[1])


def _high_water(spark: SparkSession, earlier: list[str], base: tuple[int, int, int]) -> tuple[int, int, int]:
    """Largest order, line and ledger ids issued so far: the newest earlier batch's marks, or the base."""
    if not earlier:
        return base
    row = spark.read.schema(MARKS).parquet(committed_attempt(spark, f"{earlier[-1]}/marks")).first()
    return row["order_id"], row["order_item_id"], row["inv_txn_id"]


def _emptied(spark: SparkSession, out: str, earlier: list[str]) -> DataFrame:
    """Carts emptied by earlier micro-batches: the newest snapshot plus the batches after it."""
    snaps = sorted((int(p.rsplit("=", 1)[1]), p) for p in _snapshot_folders(spark, out))
    since = snaps[-1][0] if snaps else -1
    parts = [committed_attempt(spark, f"{f}/accepted") for f in earlier if _batch_number(f) > since]
    if snaps:
        parts.append(committed_attempt(spark, snaps[-1][1]))
    if not parts:
        return spark.createDataFrame([], "cart_id bigint")
    return spark.read.schema("cart_id bigint").parquet(*parts).select("cart_id")


def _snapshot_folders(spark: SparkSession, out: str) -> list[str]:
    folder = f"{out}/_emptied"
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().toString() for st in fs.listStatus(root)
            if st.getPath().getName().startswith("snapshot=")
            and committed_attempt(spark, st.getPath().toString()) is not None]


def run_checkout_stream(spark: SparkSession, root: str, source: str | None = None, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> str:
    out = out or stream_folder(spark, "stream_checkout", root)
    t = load_tables(spark, root)
    base = tuple(max_keys((t["order_headers"], "order_id"), (t["order_items"], "order_item_id"),
                          (t["inventory_transactions"], "inv_txn_id")))

    def per_batch(requests: DataFrame, batch_id: int) -> None:
        target = f"{out}/batch={batch_id:012d}"
        if committed_attempt(spark, f"{target}/marks") is not None:
            return
        earlier = [f for f in _batches(spark, out) if _batch_number(f) < batch_id]
        max_order, max_line, max_txn = _high_water(spark, earlier, base)
        lines = checkout_into(t, requests, max_order, max_line, max_txn, target, _emptied(spark, out, earlier))
        # The batch's stock change per product; current stock is the stored stock less all of them.
        write_once(lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("sold")),
                   f"{target}/stock_sold")
        orders = spark.read.parquet(committed_attempt(spark, f"{target}/accepted")).agg(
            F.max("created_order_id")).first()[0]
        top_line = spark.read.parquet(committed_attempt(spark, f"{target}/order_items")).agg(
            F.max("order_item_id")).first()[0]
        # Ledger ids of a batch's lines are ``max_txn + (order_item_id - max_line)``.
        txn = max_txn + ((top_line - max_line) if top_line is not None else 0)
        marks = [(max(max_order, orders or 0), max(max_line, top_line or 0), txn)]
        write_once(spark.createDataFrame(marks, MARKS), f"{target}/marks")
        if len(earlier) + 1 >= SNAPSHOT_EVERY and (batch_id + 1) % SNAPSHOT_EVERY == 0:
            write_once(_emptied(spark, out, earlier + [target]).distinct(), f"{out}/_emptied/snapshot={batch_id:012d}")

    requests = table_stream(spark, source or root, "checkout_requests", max_files_per_trigger)
    run_until_caught_up(requests.writeStream.foreachBatch(per_batch), f"{out}/_checkpoint")
    return out


def _outputs(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    out = run_checkout_stream(spark, root)
    return _read_all(spark, _batches(spark, out), name, schema)


def stream_checkout(spark: SparkSession, root: str) -> DataFrame:
    return _outputs(spark, root, "receipts", "request_id bigint, created_order_id bigint, subtotal decimal(12,2), "
                    "discounted_total decimal(12,2), total_amount decimal(12,2)")


def stock_after(spark: SparkSession, out: str, products: DataFrame) -> DataFrame:
    """Stored stock less every line the streamed checkout under ``out`` created."""
    sold = _read_all(spark, _batches(spark, out), "stock_sold", "product_id bigint, sold bigint").groupBy(
        "product_id").agg(F.sum("sold").alias("_sold"))
    return products.select("product_id", "stock_qty").join(sold, "product_id", "left").select(
        "product_id", (F.col("stock_qty") - F.coalesce("_sold", F.lit(0))).cast("int").alias("stock_qty"))
