"""File layouts for fast reads by status, customer, seller, category and product.

Parquet keeps min/max statistics per row group, so data sorted on a column lets
readers skip every file and row group outside a filter, and folder partitions
let Spark prune whole folders.  Order headers are split into one folder per
status; the status text is not policed, so folders use the matching status
value (or ``other``) while the stored column keeps its text unchanged.
Clustered copies are range-partitioned on the column plus the table key, so one
customer, seller or product holding many rows spreads over several files
instead of one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import canonical
from ..sources.schemas import ORDER_STATES

STATUS_FOLDER = "status_folder"


def by_status(order_headers: DataFrame) -> DataFrame:
    """Order headers with the folder column used to split them by status."""
    return order_headers.withColumn(
        STATUS_FOLDER, F.coalesce(canonical("order_status", ORDER_STATES), F.lit("other")))


def clustered(df: DataFrame, column: str, key: str, partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``(column, key)``.

    Without an explicit count, adaptive execution sizes the files.
    """
    ranged = df.repartitionByRange(partitions, column, key) if partitions else df.repartitionByRange(column, key)
    return ranged.sortWithinPartitions(column, key)
