"""The order change stream: restocks and current statuses, kept with per-order state.

The state of an order is its last applied ``seq``, its current status and when
that last changed.  It is a merge-on-read table: each micro-batch joins its
changes with the newest state of their orders and appends the states that it
changed, so all work is joins and aggregations over the whole micro-batch and an
order costs rows, not a call.  Old state is folded into snapshots along the way.
A change whose ``seq`` is not above the last applied one is dropped and counted,
so redelivered copies count once.

Restock movements join the changes that enter cancelled or returned from another
status with the order's stored lines, less those deleted before.  The state of a
micro-batch is written last: once it is there the micro-batch is done, and one
that was stopped earlier finds the same state as before and finishes its outputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ledger import RESTOCK_PREFIX, reason
from ..functions.sequence import previous_in_key
from ..functions.text import canonical
from ..operators.inventory import DELETE_LINE_OP, STATUS_OP
from ..operators.reports import distinct_lines, distinct_orders
from ..sources.schemas import ORDER_STATES, RESTOCK_STATES
from ..sources.sinks import committed_attempt
from ..sources.tables import load_tables
from .sources import batch_folder, batch_sink, maybe_compact, read_batches, read_updates, run_until_caught_up, stored_side, stream_folder, table_stream

# The state: ``status`` and ``status_at`` are NULL for orders that only had lines deleted.
STATUS_LOG = "order_id bigint, last_seq bigint, status string, status_at timestamp"
DELETED_LOG = "order_id bigint, order_item_id bigint, seq bigint"


def starting_statuses(order_headers: DataFrame) -> DataFrame:
    """Each order once, with the status that the change stream starts from.

    It is NULL for texts outside the domain, which no change can repeat.  It is aggregated
    as its place in the domain: rows with numbers are grouped without sorting them.
    """
    domain = F.lit(list(ORDER_STATES))
    place = F.array_position(domain, canonical("order_status", ORDER_STATES)).cast("int")
    return order_headers.groupBy("order_id").agg(F.first(place).alias("_place")).select(
        "order_id", F.get(domain, F.col("_place") - 1).alias("stored_status"))


def arrived_changes(changes: DataFrame, starting: DataFrame, state: DataFrame) -> DataFrame:
    """The changes of a micro-batch, each ``seq`` of an order once, with the state that the order had before.

    ``change`` is NULL for those that do not apply: late ones, and statuses
    that are not in the domain.  ``dropped`` counts late rows and further copies.
    Changes of unknown orders are skipped.
    """
    change = F.struct("op", "order_item_id", "changed_at", canonical("new_status", ORDER_STATES).alias("new_status"))
    applies = (F.col("op") == DELETE_LINE_OP) | (F.col("op") == STATUS_OP) & F.col("change.new_status").isNotNull()
    once = changes.withColumn("change", change).groupBy("order_id", "seq").agg(
        F.max(F.when(applies, F.col("change"))).alias("change"), F.count(F.lit(1)).alias("_rows"))
    late = F.coalesce(F.col("seq") <= F.col("last_seq"), F.lit(False))
    before = state.select("order_id", "last_seq", F.col("status").alias("last_status"), F.col("status_at").alias("last_status_at"))
    return once.join(starting, "order_id").join(before, "order_id", "left").select(
        "order_id", "seq", F.when(~late, F.col("change")).alias("change"), "stored_status", "last_status", "last_status_at",
        F.when(late, F.col("_rows")).when(F.col("change").isNotNull(), F.col("_rows") - 1).otherwise(0).alias("dropped"))


def status_changes(arrived: DataFrame) -> DataFrame:
    """The applied status changes of a micro-batch; ``altered`` tells whether the order had another status before."""
    said = arrived.filter(F.col("change.op") == STATUS_OP).select(
        "order_id", "seq", "change.new_status", "change.changed_at", "last_status_at",
        F.coalesce("last_status", "stored_status").alias("_before"), "last_status")
    return previous_in_key(said, "order_id", "seq", "new_status", "_previous").withColumn(
        "altered", ~F.col("new_status").eqNullSafe(F.coalesce("_previous", "_before"))).drop("_previous", "_before")


def new_states(arrived: DataFrame, statuses: DataFrame) -> DataFrame:
    """The state after a micro-batch of every order that a change was applied to."""
    deletions = arrived.filter(F.col("change.op") == DELETE_LINE_OP).select("order_id", "seq", "last_status", "last_status_at")
    stamp = F.max(F.when(F.col("altered"), F.struct("seq", "changed_at")))
    return statuses.unionByName(deletions, allowMissingColumns=True).groupBy("order_id").agg(
        F.max("seq").alias("last_seq"),
        F.coalesce(F.max(F.when(F.col("new_status").isNotNull(), F.struct("seq", "new_status")))["new_status"],
                   F.max("last_status")).alias("status"),
        F.when(stamp.isNotNull(), stamp["changed_at"]).otherwise(F.max("last_status_at")).alias("status_at"))


def deletions_of(arrived: DataFrame) -> DataFrame:
    """The order lines that a micro-batch deletes, each at its lowest ``seq``."""
    return arrived.filter((F.col("change.op") == DELETE_LINE_OP) & F.col("change.order_item_id").isNotNull()).groupBy(
        "order_id", F.col("change.order_item_id").alias("order_item_id")).agg(F.min("seq").alias("seq"))


def restock_rows(statuses: DataFrame, deleted: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Movements of one micro-batch: per restock, the order's remaining lines summed per product."""
    restocks = statuses.filter(F.col("altered") & F.col("new_status").isin(*RESTOCK_STATES)).select(
        "seq", "order_id", F.col("changed_at").alias("created_at"))
    wanted = restocks.select("order_id").distinct()
    lines = distinct_lines(order_items.join(wanted, "order_id", "left_semi")).join(
        products.select("product_id"), "product_id", "left_semi").select("order_item_id", "order_id", "product_id", "quantity")
    gone = deleted.groupBy("order_id", "order_item_id").agg(F.min("seq").alias("_deleted"))
    return (
        restocks.join(lines.join(gone, ["order_id", "order_item_id"], "left"), "order_id")
        .filter(F.col("_deleted").isNull() | (F.col("_deleted") > F.col("seq")))
        .groupBy("seq", "order_id", "product_id", "created_at")
        .agg(F.sum("quantity").cast("bigint").alias("change_qty"))
        .withColumn("reason", reason(RESTOCK_PREFIX, "order_id"))
        .select("seq", "order_id", "product_id", "change_qty", "reason", "created_at")
    )


def run_change_stream(changes: DataFrame, starting: DataFrame, out: str,
                      outputs: Callable[[DataFrame, DataFrame, int], None] | None = None) -> None:
    """Apply a stream of order changes to the state in ``status/`` under ``out``.

    ``outputs(arrived, statuses, batch_id)`` writes what else follows from a
    micro-batch, before its state is written.
    """

    def per_batch(df: DataFrame, batch_id: int) -> None:
        spark, log = df.sparkSession, f"{out}/status"
        if committed_attempt(spark, batch_folder(log, batch_id)) is not None:
            return
        arrived = arrived_changes(df, starting, read_updates(spark, log, STATUS_LOG, ["order_id"])).persist()
        statuses = status_changes(arrived)
        if outputs:
            outputs(arrived, statuses, batch_id)
        batch_sink(log)(new_states(arrived, statuses), batch_id)
        arrived.unpersist()
        maybe_compact(spark, log, STATUS_LOG, ["order_id"])

    run_until_caught_up(changes.writeStream.foreachBatch(per_batch), f"{out}/_checkpoint")


def run_restock_stream(spark: SparkSession, root: str, source: str | None = None, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> str:
    """Stream ``order_changes`` files from ``source`` (default: the tables' folder) into restock movements.

    Writes ``movements/``, ``dropped/`` and ``deleted/`` per micro-batch under ``out``.
    """
    out = out or stream_folder(spark, "order_restocks", root)
    t = load_tables(spark, root)
    changes = table_stream(spark, source or root, "order_changes", max_files_per_trigger)

    def outputs(arrived: DataFrame, statuses: DataFrame, batch_id: int) -> None:
        new, log = deletions_of(arrived), f"{out}/deleted"
        # Every earlier deletion comes before every change applied now.
        deleted = read_updates(arrived.sparkSession, log, DELETED_LOG, ["order_id", "order_item_id"]).drop("batch_id").unionByName(new)
        batch_sink(f"{out}/movements")(restock_rows(statuses, deleted, t["order_items"], t["products"]), batch_id)
        batch_sink(f"{out}/dropped")(
            arrived.filter("dropped > 0").groupBy("order_id").agg(F.sum("dropped").alias("dropped")), batch_id)
        batch_sink(log)(new, batch_id)

    run_change_stream(changes, stored_side(starting_statuses(t["order_headers"]), out, root, "order_headers"), out, outputs)
    maybe_compact(spark, f"{out}/deleted", DELETED_LOG, ["order_id", "order_item_id"])
    return out


def stream_restocks(spark: SparkSession, root: str) -> DataFrame:
    out = run_restock_stream(spark, root)
    return read_batches(spark, f"{out}/movements",
                        "seq bigint, order_id bigint, product_id bigint, change_qty bigint, reason string").select(
        "seq", "order_id", "product_id", "change_qty", "reason")


def run_status_stream(spark: SparkSession, root: str, source: str | None = None, out: str | None = None,
                      max_files_per_trigger: int | None = None) -> str:
    """Stream order changes into a merge-on-read log of current order statuses."""
    out = out or stream_folder(spark, "order_statuses", root)
    t = load_tables(spark, root)
    changes = table_stream(spark, source or root, "order_changes", max_files_per_trigger)
    run_change_stream(changes, stored_side(starting_statuses(t["order_headers"]), out, root, "order_headers"), out)
    return out


def current_headers(spark: SparkSession, out: str, order_headers: DataFrame) -> DataFrame:
    """Stored headers with the newest streamed status and stamp of each order."""
    newest = read_updates(spark, f"{out}/status", STATUS_LOG, ["order_id"])
    headers = distinct_orders(order_headers)
    return headers.join(newest, "order_id", "left").select(
        *[
            F.coalesce(F.col("status"), F.col("order_status")).alias("order_status") if c == "order_status"
            else F.coalesce(F.col("status_at"), F.col("updated_at")).alias("updated_at") if c == "updated_at"
            else F.col(c)
            for c in headers.columns
        ]
    )


def stream_status_upsert(spark: SparkSession, root: str) -> DataFrame:
    out = run_status_stream(spark, root)
    t = load_tables(spark, root)
    return current_headers(spark, out, t["order_headers"]).select("order_id", "order_status", "updated_at")
