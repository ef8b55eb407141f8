"""Sharding by histogram sort: splitters are found by counting, and rows are exchanged once.

Rows are ordered by a hash of their text and then by doc_id, so equal texts lie
next to each other. Candidate boundaries are probed by counting the bytes below
each; the interval around every wanted splitter shrinks until the count is near
enough. A splitter that would part equal texts moves to the edge of their group;
only a group that fills a notable part of a shard is cut between doc_ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from .frames import partitions, read_table, stored, widened

SHARDS = 16
PROBES = 64
# How far a splitter may be off, as a share of a partition's bytes.
TOLERANCE = 0.001
# Groups of equal texts of up to this share of a shard are not cut.
WHOLE_GROUP = 0.1
KEY = "S16"
SIGN = np.uint64(1 << 63)


def sort_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pairs of signed 64-bit numbers as 16 bytes that sort in the same order."""
    pair = np.stack([high.astype(np.int64).view(np.uint64) ^ SIGN, low.astype(np.int64).view(np.uint64) ^ SIGN], axis=1)
    return np.ascontiguousarray(pair.astype(">u8")).view(KEY).ravel()


def _as_bytes(keys: list[int]) -> np.ndarray:
    return np.array([k.to_bytes(16, "big") for k in keys], KEY)


def _histogram(probes: list[int]):
    def run(batches):
        bounds = _as_bytes(probes)
        for batch in batches:
            keys = sort_keys(*(batch.column(c).to_numpy() for c in ("high", "low")))
            order = np.argsort(keys)
            keys, sizes = keys[order], batch.column("size").to_numpy()[order]
            bins, first, rows = np.unique(np.searchsorted(bounds, keys, "right"), return_index=True, return_counts=True)
            if len(bins):
                least, most = ([k.ljust(16, b"\0") for k in keys[at].tolist()] for at in (first, first + rows - 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bins), pa.array(np.add.reduceat(sizes, first)), pa.array(rows), pa.array(least, pa.binary()), pa.array(most, pa.binary())],
                    ["bin", "bytes", "rows", "least", "most"],
                )

    return run


def find_splitters(rows: DataFrame, parts: int, tolerance: float = TOLERANCE) -> tuple[list[int], list[int]]:
    """(splitters, rows below each) that cut the rows (high, low, size) into ``parts`` of nearly equal bytes."""
    settled: dict[int, tuple[int, int]] = {}
    open_ = {i: (0, 1 << 128) for i in range(1, parts)}
    total = None
    while open_:
        probes = sorted({a + (b - a) * k // PROBES for a, b in open_.values() for k in range(PROBES)} - {0})
        counted = rows.mapInArrow(_histogram(probes), "bin long, bytes long, rows long, least binary, most binary")
        found = {r[0]: r[1:] for r in counted.groupBy("bin").agg(F.sum("bytes"), F.sum("rows"), F.min("least"), F.max("most")).collect()}
        if not found:
            return [1 << 128] * (parts - 1), [0] * (parts - 1)
        bins = sorted(found)
        below = np.cumsum([0, *(found[b][0] for b in bins)])
        ranks = np.cumsum([0, *(found[b][1] for b in bins)])
        total = int(below[-1])
        for i in list(open_):
            target = total * i // parts
            k = min(int(np.searchsorted(below, target, "right")) - 1, len(bins) - 1)
            least, most = (int.from_bytes(x, "big") for x in found[bins[k]][2:])
            near = k if target - below[k] <= below[k + 1] - target else k + 1
            if abs(int(below[near]) - target) <= tolerance * total / parts or least == most:
                after = int.from_bytes(found[bins[near]][2], "big") if near < len(bins) else 1 << 128
                settled[i] = after, int(ranks[near])
                del open_[i]
            else:
                open_[i] = least, most + 1
    order = sorted(settled.values())
    return [k for k, _ in order], [n for _, n in order]


def spare_groups(rows: DataFrame, splitters: list[int], below: list[int], per_shard: int) -> tuple[list[int], list[int]]:
    """Splitters and rows below them, with those between shards moved to the nearer edge of their group (equal ``high``)."""
    chosen = [i for i in range(per_shard - 1, len(splitters), per_shard) if splitters[i] < 1 << 128]
    edges = {i: (splitters[i] >> 64 << 64, (splitters[i] >> 64) + 1 << 64) for i in chosen}
    probes = sorted(({e for pair in edges.values() for e in pair} | {splitters[i] for i in chosen}) - {0, 1 << 128})
    counted = rows.mapInArrow(_histogram(probes), "bin long, bytes long, rows long, least binary, most binary")
    found = {r[0]: r[1:] for r in counted.groupBy("bin").agg(F.sum("bytes"), F.sum("rows")).collect()}
    held = [found.get(i, (0, 0)) for i in range(len(probes) + 1)]
    sums = dict(zip([0, *probes, 1 << 128], np.cumsum([(0, 0), *held], axis=0).tolist(), strict=True))
    shard = sums[1 << 128][0] * per_shard / (len(splitters) + 1)
    for i, (first, last) in edges.items():
        here = sums[splitters[i]][0]
        if sums[last][0] - sums[first][0] <= WHOLE_GROUP * shard:
            edge = first if here - sums[first][0] <= sums[last][0] - here else last
            # Splitters inside the group go with it, so that all stay in order.
            at = edge, sums[edge][1]
            for j in range(len(splitters)):
                splitters[j], below[j] = at if j == i else (min if j < i else max)((splitters[j], below[j]), at)
    return splitters, below


def _place(splitters: list[int]):
    def run(batches):
        bounds = _as_bytes([min(s, (1 << 128) - 1) for s in splitters])
        for batch in batches:
            part = np.searchsorted(bounds, sort_keys(*(batch.column(c).to_numpy() for c in ("high", "low"))), "right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part.astype(np.int32))], [*batch.schema.names, "part"])

    return run


def _number(first: list[int]):
    """Each row's rank, from its place in its partition and the rows before that."""

    def run(batches):
        seen = 0
        for batch in batches:
            part = batch.column("part").to_numpy()
            if len(part):
                rank = first[int(part[0])] + seen + np.arange(len(part))
                seen += len(part)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rank)], [*batch.schema.names, "rank"])

    return run


def shard_rows(rows: DataFrame, shards: int) -> DataFrame:
    """Rows (high, low, size, and any others) ordered by (high, low), with their ``shard`` and ``slot``."""
    spark = rows.sparkSession
    per_shard = -(-partitions(spark) // shards)
    keys = stored(rows.select("high", "low", "size"), "keys")
    splitters, below = spare_groups(keys, *find_splitters(keys, shards * per_shard), per_shard)
    first = [0, *below]
    placed = rows.mapInArrow(_place(splitters), widened(rows, part=IntegerType()))
    exchanged = placed.repartitionById(shards * per_shard, F.col("part")).sortWithinPartitions("high", "low")
    ranked = exchanged.mapInArrow(_number(first), widened(exchanged, rank=LongType()))
    starts = F.array(*[F.lit(first[i * per_shard]).cast("bigint") for i in range(shards)])
    ranked = ranked.withColumn("shard", F.floor(F.col("part") / per_shard).cast("int"))
    return ranked.withColumn("slot", F.col("rank") - F.get(starts, F.col("shard"))).drop("part", "rank")


def _sort_columns() -> list:
    return [
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("high"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("low"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1).cast("bigint")).alias("size"),
    ]


def sharded(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """All columns of the documents with ``size``, ``shard`` and ``slot``.

    A row's size is the UTF-8 bytes of its text and one more; null text has
    none. Equal texts share a shard, unless they would fill a tenth of it; but for
    that, shards differ in bytes by little more than the largest row. Slots count
    from 0 in every shard. Input columns named like a result are replaced; rows
    that agree in text and doc_id stay together.
    """
    kept = [c for c in documents.columns if c not in ("size", "shard", "slot")]
    placed = shard_rows(documents.select(F.struct(*kept).alias("document"), *_sort_columns()), shards)
    return placed.select("document.*", "size", "shard", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document when all are split into sixteen shards of equal bytes."""
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    placed = shard_rows(read_table(spark, root, "documents").select("doc_id", crc, *_sort_columns()), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
