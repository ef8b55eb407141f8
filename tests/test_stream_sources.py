"""Streams read tables stored as folders, leave other tables alone, and resume after a badly timed stop."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from souk.plans import reports
from souk.streaming import sales
from souk.streaming.sources import read_updates
from tests.oracle import normalise, spark_rows


def _same(a, b):
    assert normalise(spark_rows(a)) == normalise(spark_rows(b))


def _totals(spark, out):
    return read_updates(spark, f"{out}/totals", sales.PRODUCT_TOTALS, ["product_id"]).select("product_id", "name", "total_sold", "revenue")


def test_a_table_stored_as_a_folder_is_streamed_whole(spark, sf0001):
    root, out = tempfile.mkdtemp(prefix="souk-root-"), tempfile.mkdtemp(prefix="souk-out-")
    for name in ("products", "order_items"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    sales.run_product_sales_stream(spark, root, out=out)
    assert _totals(spark, out).count() > 0
    _same(_totals(spark, out), reports.product_sales(spark, sf0001))


def test_a_replayed_batch_brings_the_state_up_to_date(spark, sf0001):
    src, out = tempfile.mkdtemp(prefix="souk-src-"), tempfile.mkdtemp(prefix="souk-out-")
    lines = pq.read_table(f"{sf0001}/order_items.parquet")
    half = lines.num_rows // 2
    pq.write_table(lines.slice(0, half), f"{src}/order_items-000.parquet")
    pq.write_table(lines.slice(0, half), f"{src}/order_items_old.parquet")  # another table's file
    sales.run_product_sales_stream(spark, sf0001, src, out)
    # As after a stop between the sink's commit and the checkpoint's.
    commits = f"{out}/_checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for f in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{f}"):
            os.remove(f"{commits}/{f}")
    shutil.copy(f"{sf0001}/products.parquet", f"{src}/products.parquet")
    pq.write_table(lines.slice(half), f"{src}/order_items-001.parquet")
    sales.run_product_sales_stream(spark, sf0001, src, out)
    _same(_totals(spark, out), reports.product_sales(spark, sf0001))
