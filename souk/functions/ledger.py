"""Stock movements as the marketplace ledger records them.

A movement is ``(product_id, change_qty, reason, created_at)``.  The reason texts
are output data that other systems read, so they are fixed strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ledger reason texts: a sale, a deleted order line, a restock after a
# cancellation or return, and a new listing's opening stock.
SALE_PREFIX = "order #"
LINE_DELETE_PREFIX = "order_item delete order #"
RESTOCK_PREFIX = "restock for order "
OPENING_STOCK = "initial stock via proc"


def reason(prefix: str, order_id) -> Column:
    oid = F.col(order_id) if isinstance(order_id, str) else order_id
    return F.concat(F.lit(prefix), oid.cast("string"))
