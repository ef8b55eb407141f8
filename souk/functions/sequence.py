"""The previous value within a key, without putting a whole key into one task.

``lag`` over a window partitioned by the key moves every row of a key into one
task, so a key holding a third of all rows becomes one third of the work in a
single task.  Here rows are range-partitioned on ``(key, order)`` - a hot key
spreads over several partitions - and checkpointed so each row keeps its
partition and position.  The previous value is taken inside each
``(partition, key)`` slice, and the first row of a slice takes the last row of
the nearest non-empty partition before it when that row has the same key.
Those boundary rows are one per partition: a small, proven-size broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir


def previous_in_key(df: DataFrame, key: str, order: str, value: str, out: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the previous row by ``order`` within ``key`` (NULL for the first).

    ``(key, order)`` must be unique and ``key`` not NULL.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(partitions, key, order) if partitions else df.repartitionByRange(key, order)
    placed = (
        ranged
        .sortWithinPartitions(key, order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    w = Window.partitionBy("_part", key).orderBy("_pos")
    local = placed.withColumn(out, F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    ends = placed.groupBy("_part").agg(F.max_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")), "_pos")
                                       .alias("_last"))
    rows = sorted(((r["_part"], r["_last"]["k"], r["_last"]["v"]) for r in ends.collect()), key=lambda r: r[0])
    carry, before = [], None
    for part, k, v in rows:
        if before is not None:
            carry.append((part, before[0], before[1]))
        before = (k, v)
    vtype = placed.schema[value].dataType
    ktype = placed.schema[key].dataType
    schema = T.StructType([T.StructField("_part", T.IntegerType()), T.StructField("_carry_key", ktype),
                           T.StructField("_carry_value", vtype)])
    carried = spark.createDataFrame(carry, schema)
    fixed = local.join(F.broadcast(carried), "_part", "left").withColumn(
        out,
        F.when(F.col("_first") & (F.col("_carry_key") == F.col(key)), F.col("_carry_value")).otherwise(F.col(out)),
    )
    return fixed.drop("_part", "_pos", "_first", "_carry_key", "_carry_value")


def place_in_order(df: DataFrame, key: str, *order: str, partitions: int | None = None) -> DataFrame:
    """The rows range-partitioned and sorted by ``key`` and ``order``, checkpointed with their partition and position.

    A hot key spreads over several partitions.  ``key`` must not be NULL.  The
    result is what ``running_total`` takes.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, key, *order) if partitions else df.repartitionByRange(key, *order)
    return (
        ranged
        .sortWithinPartitions(key, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def running_total(placed: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of the integer column ``value`` over the rows of ``key`` up to and including this one.

    Each partition sums its own rows; the total that earlier partitions hold of
    its first key comes from a table with one row per partition.
    """
    w = Window.partitionBy("_part", key).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    sums = placed.groupBy("_part", key).agg(F.sum(value).cast("bigint").alias("_sum"), F.min("_pos").alias("_at"))
    held = F.struct(F.col(key).alias("key"), F.col("_sum").alias("sum"))
    ends = sums.groupBy("_part").agg(F.min_by(held, "_at").alias("first"), F.max_by(held, "_at").alias("last"))
    carry, last, total = [], None, 0
    for part, first, end in sorted(ends.collect(), key=lambda r: r["_part"]):
        before = total if first["key"] == last else 0
        if before:
            carry.append((part, last, before))
        last, total = end["key"], end["sum"] + (before if end["key"] == first["key"] else 0)
    schema = T.StructType([T.StructField("_part", T.IntegerType()), T.StructField("_carry_key", placed.schema[key].dataType),
                           T.StructField("_carry", T.LongType())])
    carried = placed.sparkSession.createDataFrame(carry, schema)
    joined = placed.withColumn(out, F.sum(value).over(w)).join(F.broadcast(carried), "_part", "left")
    brought = F.when(F.col("_carry_key") == F.col(key), F.col("_carry")).otherwise(0)
    return joined.withColumn(out, (F.col(out) + brought).cast("bigint")).drop("_carry_key", "_carry")
