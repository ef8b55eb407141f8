"""Stock levels and the movement ledger, kept current from batches of changes.

The marketplace database changes stock from row triggers: a new order line
lowers it, a deleted line gives it back, and an order entering ``cancelled`` or
``returned`` from another status returns the stock of all its lines.  Each
trigger also logs a signed movement.  Here each trigger is a job over a whole
batch of changes: movements are built per line or per product, summed per
product before they meet the products table, and applied with one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ledger import LINE_DELETE_PREFIX, RESTOCK_PREFIX, SALE_PREFIX, reason
from ..functions.sequence import place_in_order, previous_in_key, running_total
from ..functions.text import canonical, canonical_or_stored
from ..sources.schemas import ORDER_STATES, RESTOCK_STATES
from .reports import distinct_lines, distinct_orders

STATUS_OP = "status"
DELETE_LINE_OP = "delete_line"


def adjust_stock(products: DataFrame, movements: DataFrame, now: Column | None = None,
                 touched_col: str | None = None) -> DataFrame:
    """Add each product's net movement to its stock; NULL stock stays NULL.

    A product with at least one movement is stamped with ``now`` even when its
    movements net to zero.  Movements are summed per product first, so a product
    holding a large share of all movements is a single row in the join.
    """
    deltas = movements.groupBy("product_id").agg(F.sum("change_qty").alias("_delta"))
    stamp = now if now is not None else F.current_timestamp()
    touched = F.col("_delta").isNotNull()
    cols = [
        (F.col("stock_qty") + F.coalesce(F.col("_delta"), F.lit(0))).cast("int").alias("stock_qty")
        if c == "stock_qty"
        else F.when(touched, stamp).otherwise(F.col("updated_at")).alias("updated_at")
        if c == "updated_at"
        else F.col(c)
        for c in products.columns
    ]
    if touched_col:
        cols.append(touched.alias(touched_col))
    return products.join(deltas, "product_id", "left").select(*cols)


def known_products(df: DataFrame, products: DataFrame) -> DataFrame:
    return df.join(products.select("product_id"), "product_id", "left_semi")


def sale_movements(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """One movement per new order line of a known product: minus its quantity."""
    lines = known_products(distinct_lines(order_items), products)
    return lines.select(
        "order_item_id", "product_id", (-F.col("quantity")).alias("change_qty"),
        reason(SALE_PREFIX, "order_id").alias("reason"),
    )


def unnamed_line() -> Column:
    """What tells deletions apart that name no order line; NULL for those that do."""
    return F.when(F.col("order_item_id").isNull(), F.col("seq")).alias("unnamed_line")


def deleted_lines(order_changes: DataFrame) -> DataFrame:
    """Deleted lines with their before image, each ``order_item_id`` at its lowest seq.

    A deletion without an ``order_item_id`` is a line of its own, told apart by its seq.
    """
    deletes = order_changes.filter(F.col("op") == DELETE_LINE_OP)
    first = deletes.groupBy("order_item_id", unnamed_line()).agg(
        F.min_by(F.struct("seq", "changed_at", "order_id", "product_id", "quantity"), "seq").alias("d")
    )
    return first.select("order_item_id", "d.*")


def line_delete_movements(order_changes: DataFrame, products: DataFrame) -> DataFrame:
    """One movement per deleted line of a known product: plus its quantity. Without a quantity nothing moves."""
    moved = deleted_lines(order_changes).filter(F.col("quantity").isNotNull())
    return known_products(moved, products).select(
        "seq", "order_item_id", "order_id", "product_id", F.col("quantity").alias("change_qty"),
        reason(LINE_DELETE_PREFIX, "order_id").alias("reason"), "changed_at",
    )


def applied_status_changes(order_headers: DataFrame, order_changes: DataFrame) -> DataFrame:
    """Status changes that apply, each with the status before and after it.

    Copies count once; a change naming no known status or an unknown order is
    skipped.  Per order, changes apply in ``seq`` order; the status before the
    first is the stored one (normalised when it matches the domain).
    """
    headers = distinct_orders(order_headers).select(
        "order_id", canonical_or_stored("order_status", ORDER_STATES).alias("stored_status"),
        F.col("updated_at").alias("stored_updated_at"),
    )
    changes = (
        order_changes.filter(F.col("op") == STATUS_OP)
        .dropDuplicates(["seq"])
        .select("seq", "order_id", "changed_at", canonical("new_status", ORDER_STATES).alias("new_status"))
        .filter(F.col("new_status").isNotNull())
        .join(headers, "order_id")
    )
    # The previous applied change of the same order, found without moving a
    # whole order into one task.
    return previous_in_key(changes, "order_id", "seq", "new_status", "_previous").withColumn(
        "old_status", F.coalesce(F.col("_previous"), F.col("stored_status"))
    ).drop("_previous")


def restock_transitions(order_headers: DataFrame, order_changes: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Applied changes entering cancelled or returned from a different status.

    ``applied`` may pass precomputed ``applied_status_changes`` to share them.
    """
    t = applied if applied is not None else applied_status_changes(order_headers, order_changes)
    return t.filter(F.col("new_status").isin(*RESTOCK_STATES) & (F.col("new_status") != F.col("old_status"))).select(
        "seq", "order_id", "old_status", "new_status"
    )


def restock_movements(order_headers: DataFrame, order_items: DataFrame, order_changes: DataFrame,
                      products: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Per qualifying change, one movement per product among the order's remaining lines.

    A line deleted by a ``delete_line`` change of lower seq no longer counts;
    lines of unknown products are left out.  Cancelled then returned restocks twice.
    """
    q = restock_transitions(order_headers, order_changes, applied).select("seq", "order_id")
    restocked = distinct_lines(order_items.join(q.select("order_id").distinct(), "order_id", "left_semi"))
    lines = known_products(restocked, products).select(
        "order_item_id", "order_id", "product_id", "quantity"
    )
    deleted = deleted_lines(order_changes).filter(F.col("order_item_id").isNotNull()).select(
        "order_item_id", F.col("seq").alias("_del_seq"))
    lines = lines.join(deleted, "order_item_id", "left")
    return (
        q.join(lines, "order_id")
        .filter(F.col("_del_seq").isNull() | (F.col("_del_seq") > F.col("seq")))
        .groupBy("seq", "order_id", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("change_qty"))
        .withColumn("reason", reason(RESTOCK_PREFIX, "order_id"))
    )


def double_restocks(order_headers: DataFrame, order_changes: DataFrame) -> DataFrame:
    return (
        restock_transitions(order_headers, order_changes)
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("restocks"))
        .filter(F.col("restocks") >= 2)
    )


def apply_status_updates(order_headers: DataFrame, order_changes: DataFrame,
                         applied: DataFrame | None = None) -> DataFrame:
    """Order headers with the feed's final status; stamped by the last change that altered it.

    Returns every header column (one row per distinct order), ready to be written.
    """
    t = applied if applied is not None else applied_status_changes(order_headers, order_changes)
    altered = F.col("new_status") != F.col("old_status")
    final = t.groupBy("order_id").agg(
        F.max_by("new_status", "seq").alias("_status"),
        F.max_by(F.col("changed_at"), F.when(altered, F.col("seq"))).alias("_stamp"),
    )
    headers = distinct_orders(order_headers)
    return headers.join(final, "order_id", "left").select(
        *[
            F.coalesce(F.col("_status"), F.col("order_status")).alias("order_status")
            if c == "order_status"
            else F.coalesce(F.col("_stamp"), F.col("updated_at")).alias("updated_at")
            if c == "updated_at"
            else F.col(c)
            for c in headers.columns
        ]
    )


def distinct_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger rows with identical copies once (copies share ``inv_txn_id``)."""
    return ledger.dropDuplicates(["inv_txn_id"])


def logged_order() -> Column:
    """The order whose sale or deleted line a ledger row's reason names exactly; NULL for other reasons."""
    text = rf"\A(?:{LINE_DELETE_PREFIX}|{SALE_PREFIX})(0|[1-9][0-9]*)\z"
    return F.regexp_extract("reason", text, 1).try_cast("bigint")


def ledger_corrections(products: DataFrame, order_items: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per order and known product whose lines and ledger disagree: units sold, units logged and the movement to add.

    Sales that were logged without any line are corrected too. With the
    movements added (``correcting_movements``) nothing is left to correct.
    """
    sold = distinct_lines(order_items).select("order_id", "product_id", F.col("quantity").alias("_sold"), F.lit(0).alias("_logged"))
    logged = distinct_ledger(ledger).select(
        logged_order().alias("order_id"), "product_id", F.lit(0).alias("_sold"), (-F.col("change_qty").cast("bigint")).alias("_logged"))
    # Both sides are summed in one exchange, so neither has to be joined to the other.
    sums = sold.unionByName(logged).filter("order_id is not null").groupBy("order_id", "product_id").agg(
        F.coalesce(F.sum("_sold"), F.lit(0)).cast("bigint").alias("sold_qty"),
        F.coalesce(F.sum("_logged"), F.lit(0)).cast("bigint").alias("logged_qty"))
    return known_products(sums.filter("sold_qty != logged_qty"), products).select(
        "order_id", "product_id", "sold_qty", "logged_qty", (F.col("logged_qty") - F.col("sold_qty")).alias("change_qty"))


def correcting_movements(corrections: DataFrame) -> DataFrame:
    """The ledger movement of each correction, logged as a sale of its order."""
    return corrections.select("order_id", "product_id", "change_qty", reason(SALE_PREFIX, "order_id").alias("reason"))


def reconcile_stock(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per product: stored stock, ledger balance (0 without rows) and their difference."""
    bal = distinct_ledger(ledger).groupBy("product_id").agg(F.sum("change_qty").alias("_bal"))
    return products.select("product_id", "stock_qty").join(bal, "product_id", "left").select(
        "product_id", "stock_qty",
        F.coalesce(F.col("_bal"), F.lit(0)).cast("bigint").alias("ledger_balance"),
        (F.col("stock_qty") - F.coalesce(F.col("_bal"), F.lit(0))).cast("bigint").alias("difference"),
    )


def apply_stock_deltas(products: DataFrame, ledger: DataFrame, since: Column, now: Column | None = None) -> DataFrame:
    """Products with their net ledger movement since ``since`` added; adds ``touched``."""
    moves = distinct_ledger(ledger.filter(F.col("created_at") >= since))
    return adjust_stock(products, moves, now, touched_col="touched")


def stock_as_of(ledger: DataFrame, as_of: Column) -> DataFrame:
    """Ledger balance per product from rows created at or before ``as_of``."""
    return (
        distinct_ledger(ledger.filter(F.col("created_at") <= as_of))
        .groupBy("product_id")
        .agg(F.sum("change_qty").cast("bigint").alias("balance"))
    )


def stockout_periods(ledger: DataFrame) -> DataFrame:
    """When each product's ledger balance was zero or less, and the lowest it reached.

    Rows of one time take effect together; rows without a time or product are
    left out.  ``ended_at`` is when the balance rose above zero again, NULL if it
    never did.  A product with very many movements spreads over several tasks.
    """
    moves = distinct_ledger(ledger.filter("created_at is not null and product_id is not null")).groupBy(
        "product_id", "created_at").agg(F.coalesce(F.sum("change_qty"), F.lit(0)).alias("_change"))
    balances = running_total(place_in_order(moves, "product_id", "created_at"), "product_id", "_change", "_balance")
    in_stock = F.col("_balance") > 0
    # The times in stock are numbered. Times out of stock between two of them form one period, which the later one ends.
    numbered = running_total(balances.withColumn("_in", in_stock.cast("int")), "product_id", "_in", "_seen")
    periods = numbered.groupBy("product_id", (F.col("_seen") - F.col("_in")).alias("_period")).agg(
        F.min(F.when(~in_stock, F.col("created_at"))).alias("started_at"),
        F.min(F.when(in_stock, F.col("created_at"))).alias("ended_at"),
        F.min(F.when(~in_stock, F.col("_balance"))).alias("lowest_balance"),
    )
    return periods.filter("started_at is not null").select("product_id", "started_at", "ended_at", "lowest_balance")
