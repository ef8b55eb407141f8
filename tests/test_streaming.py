"""Streaming jobs equal their batch forms, whatever the micro-batch boundaries and restarts."""

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from souk.plans import checkout as CP
from souk.plans import inventory as IP
from souk.plans import reports as RP
from souk.streaming import checkout as SC
from souk.streaming import orders as SO
from souk.streaming import sales as SS
from souk.streaming import stock as ST
from souk.streaming import validate as SV
from souk.streaming.sources import newest_per_key, read_batches
from tests.oracle import normalise, spark_rows, sql_rows, table_frame


def _split(root, name, order, parts, folder):
    """Write table ``name`` as ``parts`` files in arrival order into ``folder``."""
    t = pq.read_table(os.path.join(root, f"{name}.parquet"))
    if order:
        t = t.sort_by([(order, "ascending")])
    step = -(-t.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        _arrived(path, i)


def _arrived(path, i):
    """Give files strictly increasing modification times: a file stream takes them in that order."""
    stamp = 1_700_000_000 + 10 * i
    os.utime(path, (stamp, stamp))


def _same(a, b):
    assert normalise(spark_rows(a)) == normalise(spark_rows(b))


@pytest.fixture()
def folders():
    return tempfile.mkdtemp(prefix="souk-src-"), tempfile.mkdtemp(prefix="souk-out-")


@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_restocks_and_statuses_over_many_batches(spark, request, folders, which):
    root = request.getfixturevalue(which)
    src, out = folders
    _split(root, "order_changes", "seq", 5, src)
    SO.run_restock_stream(spark, root, src, out + "/r", max_files_per_trigger=2)
    got = read_batches(spark, out + "/r/movements",
                       "seq bigint, order_id bigint, product_id bigint, change_qty bigint, reason string")
    _same(got.drop("batch_id"), IP.restock_orders(spark, root))
    dropped = read_batches(spark, out + "/r/dropped", "order_id bigint, dropped bigint")
    assert dropped.count() > 0
    SO.run_status_stream(spark, root, src, out + "/s", max_files_per_trigger=1)
    from souk.sources.tables import load_tables
    cur = SO.current_headers(spark, out + "/s", load_tables(spark, root)["order_headers"])
    _same(cur.select("order_id", "order_status", "updated_at"), IP.apply_status_updates(spark, root))


def test_changes_of_a_micro_batch_are_applied_together(spark):
    """States come from joins and sums, without a Python call per order; late rows and copies are dropped."""
    day = datetime.datetime(2024, 5, 1)
    rows = [dict(seq=s, order_id=o, op=op, order_item_id=i, new_status=n, changed_at=day + datetime.timedelta(days=s)) for s, o, op, i, n in [
        (3, 1, "status", None, "shipped"), (6, 1, "status", None, "Returned "), (6, 1, "status", None, "Returned "),
        (7, 1, "status", None, "returned"), (8, 1, "status", None, "lost"), (9, 2, "delete_line", 5, None), (10, 99, "status", None, "shipped")]]
    starting = spark.createDataFrame([(1, "placed"), (2, "placed")], "order_id bigint, stored_status string")
    state = spark.createDataFrame([(1, 4, "shipped", day)], SO.STATUS_LOG)
    arrived = SO.arrived_changes(table_frame(spark, "order_changes", rows), starting, state)
    assert {(r.order_id, r.seq): r.dropped for r in arrived.collect()} == {(1, 3): 1, (1, 6): 1, (1, 7): 0, (1, 8): 0, (2, 9): 0}
    states = SO.new_states(arrived, SO.status_changes(arrived))
    assert sorted(map(tuple, states.collect())) == [(1, 7, "returned", day + datetime.timedelta(days=6)), (2, 9, None, None)]
    plan = arrived._jdf.queryExecution().toString() + states._jdf.queryExecution().toString()
    assert "Pandas" not in plan and "Python" not in plan


def test_starting_statuses_are_grouped_without_sorting(spark):
    """Spellings count as their domain value; other texts are no status that a change could repeat."""
    headers = spark.createDataFrame([(1, "placed"), (1, "placed"), (2, "Returned "), (3, "on_hold"), (4, None)],
                                    "order_id bigint, order_status string").repartition(2)
    starting = SO.starting_statuses(headers)
    assert sorted(map(tuple, starting.collect())) == [(1, "placed"), (2, "returned"), (3, None), (4, None)]
    assert "SortAggregate" not in starting._jdf.queryExecution().executedPlan().toString()


def test_a_stopped_micro_batch_repeats_no_movement(spark, sf0001, folders, monkeypatch):
    src, out = folders
    _split(sf0001, "order_changes", "seq", 3, src)
    real = SO.new_states

    def stopped(arrived, statuses):
        monkeypatch.setattr(SO, "new_states", real)
        raise RuntimeError("stopped")

    monkeypatch.setattr(SO, "new_states", stopped)
    with pytest.raises(Exception, match="stopped"):
        SO.run_restock_stream(spark, sf0001, src, out, max_files_per_trigger=1)
    SO.run_restock_stream(spark, sf0001, src, out, max_files_per_trigger=1)
    got = read_batches(spark, out + "/movements", "seq bigint, order_id bigint, product_id bigint, change_qty bigint, reason string")
    _same(got.drop("batch_id"), IP.restock_orders(spark, sf0001))


def test_product_sales_resume_after_stop(spark, sf001, folders):
    src, out = folders
    full = tempfile.mkdtemp(prefix="souk-full-")
    _split(sf001, "order_items", None, 6, full)
    files = sorted(os.listdir(full))
    for f in files[:2]:
        os.link(os.path.join(full, f), os.path.join(src, f))
    SS.run_product_sales_stream(spark, sf001, src, out, max_files_per_trigger=1)
    from souk.streaming.sources import compact_updates, read_updates
    assert compact_updates(spark, out + "/totals", SS.PRODUCT_TOTALS, ["product_id"]) == 1
    for f in files[2:]:
        os.link(os.path.join(full, f), os.path.join(src, f))
    SS.run_product_sales_stream(spark, sf001, src, out, max_files_per_trigger=2)
    _same(read_updates(spark, out + "/totals", SS.PRODUCT_TOTALS, ["product_id"]).drop("batch_id"),
          RP.product_sales(spark, sf001))


def test_copies_across_batches_count_once(spark, sf001, folders):
    src, out = folders
    t = pq.read_table(os.path.join(sf001, "order_headers.parquet"))
    pq.write_table(t, os.path.join(src, "order_headers-000.parquet"))
    pq.write_table(t.slice(0, 500), os.path.join(src, "order_headers-001.parquet"))  # redelivered copies
    _arrived(os.path.join(src, "order_headers-000.parquet"), 0)
    _arrived(os.path.join(src, "order_headers-001.parquet"), 1)
    SS.run_monthly_revenue_stream(spark, sf001, src, out, max_files_per_trigger=1)
    log = read_batches(spark, out + "/totals", "month string, revenue decimal(22,2)")
    _same(newest_per_key(log, ["month"], "batch_id"), RP.monthly_revenue(spark, sf001))


@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_stock_levels_over_many_batches(spark, request, folders, which):
    root = request.getfixturevalue(which)
    src, out = folders
    _split(root, "order_items", None, 3, src)
    _split(root, "order_changes", "seq", 3, src)
    ST.run_stock_stream(spark, root, src, out, max_files_per_trigger=1)
    from souk.sources.tables import load_tables
    got = ST.current_stock(spark, out, load_tables(spark, root)["products"])
    assert normalise(spark_rows(got)) == normalise(sql_rows(root, ST.STREAM_STOCK_LEVELS_SQL))


def test_validation_over_many_batches(spark, odd_root, folders):
    src, out = folders
    _split(odd_root, "order_items", None, 4, src)
    t = pq.read_table(os.path.join(odd_root, "order_items.parquet"))
    pq.write_table(t.slice(0, 50), os.path.join(src, "order_items-900.parquet"))  # copies arriving later
    _arrived(os.path.join(src, "order_items-900.parquet"), 900)
    SV.run_validation_stream(spark, odd_root, src, out, max_files_per_trigger=1)
    found = SV.failures(spark, out)
    sql = SV.STREAM_VALIDATE_ORDER_ITEMS_SQL.replace(
        "GROUP BY order_item_id HAVING COUNT(*) > 1",
        "GROUP BY order_item_id HAVING COUNT(*) > 1 UNION SELECT order_item_id, 'order_item_id', 'duplicate_key' "
        "FROM (SELECT * FROM order_items LIMIT 50)")
    assert normalise(spark_rows(found)) == normalise(sql_rows(odd_root, sql))
    clean = read_batches(spark, out + "/clean", "order_item_id bigint")
    assert clean.count() == clean.select("order_item_id").distinct().count()


@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_checkout_over_many_batches(spark, request, folders, which, monkeypatch):
    root = request.getfixturevalue(which)
    src, out = folders
    monkeypatch.setattr(SC, "SNAPSHOT_EVERY", 2)  # fold emptied carts into snapshots along the way
    _split(root, "checkout_requests", "request_id", 4, src)
    SC.run_checkout_stream(spark, root, src, out, max_files_per_trigger=1)
    batches = SC._batches(spark, out)
    assert len(batches) == 4
    assert len(SC._snapshot_folders(spark, out)) == 2
    receipts = SC._read_all(spark, batches, "receipts", "request_id bigint, created_order_id bigint, "
                            "subtotal decimal(12,2), discounted_total decimal(12,2), total_amount decimal(12,2)")
    _same(receipts, CP.checkout_receipts(spark, root))
    rejects = SC._read_all(spark, batches, "rejects", "request_id bigint, reason string")
    _same(rejects, CP.checkout_rejects(spark, root))
    from souk.sources.tables import load_tables
    _same(SC.stock_after(spark, out, load_tables(spark, root)["products"]), CP.checkout_stock_levels(spark, root))
