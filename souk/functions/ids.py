"""Repeatable, gap-free keys for new rows without funnelling rows through one task.

``row_number`` over an unpartitioned window moves every row into one task, and
``monotonically_increasing_id`` alone depends on the partitioning.  Instead the
rows are range-partitioned and sorted on the ordering key, each row records its
partition and position, and the result is checkpointed so those positions are
fixed.  A per-partition count (one row per partition, a proven small size) gives
each partition its offset, and ``start + offset + position`` is the row's rank
in the global order: the same for every run and every partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir


def max_key(df: DataFrame, column: str) -> int:
    """The largest value of a key column, or 0 for an empty table."""
    v = df.agg(F.max(column)).first()[0]
    return int(v) if v is not None else 0


def max_keys(*pairs: tuple[DataFrame, str]) -> list[int]:
    """The largest value of several key columns (0 for an empty table), in one Spark job."""
    parts = [df.agg(F.max(F.col(col).cast("bigint")).alias("_m")).select(F.lit(i).alias("_i"), "_m")
             for i, (df, col) in enumerate(pairs)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    found = {r["_i"]: r["_m"] for r in out.collect()}
    return [int(found[i]) if found.get(i) is not None else 0 for i in range(len(pairs))]


def assign_ids(df: DataFrame, order_by: list[str], id_col: str, start: int = 0,
               partitions: int | None = None, materialise=None) -> DataFrame:
    """Add ``id_col`` = ``start`` + rank of the row by ``order_by`` (1 for the first row).

    ``order_by`` must identify a row uniquely, so the rank does not depend on ties.
    ``materialise(df)`` stores the placed rows and returns them read back (a
    job that writes its rows anyway passes its own writer); by default they
    are checkpointed.  The result is a cheap broadcast join over those rows.
    """
    spark = df.sparkSession
    # Without an explicit count, adaptive execution may merge adjacent ranges
    # into right-sized partitions; merged ranges keep the global order.
    ranged = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    placed = (
        ranged
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    if materialise is None:
        ensure_checkpoint_dir(spark)
        placed = placed.checkpoint(eager=True)
    else:
        placed = materialise(placed)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    rows = sorted(counts.collect(), key=lambda r: r["_part"])
    offsets, running = [], 0
    for r in rows:
        offsets.append((r["_part"], running, r["_first"]))
        running += r["_n"]
    schema = T.StructType([
        T.StructField("_part", T.IntegerType()),
        T.StructField("_offset", T.LongType()),
        T.StructField("_first", T.LongType()),
    ])
    table = spark.createDataFrame(offsets, schema)
    return (
        placed.join(F.broadcast(table), "_part")
        .withColumn(id_col, F.lit(start).cast("bigint") + F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1)
        .drop("_part", "_pos", "_offset", "_first")
    )
