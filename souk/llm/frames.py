"""Small helpers the text operators share: stored intermediate tables, bounded text slices and packed exchanges."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_dir

# Bytes of text that one numpy step works on; its temporaries take some forty times as much.
SLICE_BYTES = 1 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def widened(df: DataFrame, **columns: T.DataType) -> T.StructType:
    """The schema of a table with more columns."""
    return T.StructType([*df.schema.fields, *(T.StructField(name, kind) for name, kind in columns.items())])


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    It cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = f"{work_dir(df.sparkSession)}/llm/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def encoded(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring texts that hold about ``limit`` bytes, or one longer text."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if i > first and held + len(text) > limit:
            yield first, i
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield first, len(texts)


def compressed(values: np.ndarray) -> bytes:
    """Zstandard bytes of an array. Bytes of equal weight lie together in numbers, whose upper ones vary little."""
    held = values.tobytes() if values.dtype.kind == "V" else values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return zstandard.compress(held, 1)


def expanded(held: bytes, kind: type | str) -> np.ndarray:
    """The array that ``compressed`` was given."""
    kind, data = np.dtype(kind), np.frombuffer(zstandard.decompress(held), np.uint8)
    return (data if kind.kind == "V" else data.reshape(kind.itemsize, -1).T.ravel()).view(kind)


def packed_rows(bucket: np.ndarray, *columns: np.ndarray | None, pack: Callable = np.ndarray.tobytes) -> pa.RecordBatch:
    """One row per bucket that occurs, with the bucket's part of each column as bytes; None leaves a column empty.

    There are as many buckets as shuffle partitions, so a task makes few rows.
    """
    order = np.argsort(bucket, kind="stable")
    keys, first = np.unique(bucket[order], return_index=True)
    cuts = [*first.tolist(), len(order)]
    columns = [order[:0] if c is None else c[order] for c in columns]
    parts = [[pack(c[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)] for c in columns]
    names = ["bucket", *(f"c{i}" for i in range(len(columns)))]
    return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), *(pa.array(p, pa.binary()) for p in parts)], names)


def packed_schema(columns: int) -> str:
    return ", ".join(["bucket int", *(f"c{i} binary" for i in range(columns))])


def exchanged(packed: DataFrame, reduce: Callable, schema: str) -> DataFrame:
    """Bring each bucket's packed rows together and apply ``reduce`` to the arrow batches of a partition."""
    n = partitions(packed.sparkSession)
    return packed.repartitionById(n, F.col("bucket")).mapInArrow(reduce, schema)


def unpacked(batches: Iterator[pa.RecordBatch], *types: type) -> list[np.ndarray]:
    """The concatenated columns of packed rows."""
    parts: list[list[bytes]] = [[] for _ in types]
    for batch in batches:
        for i, held in enumerate(parts):
            held += batch.column(i + 1).to_pylist()
    return [np.frombuffer(b"".join(p), t) for p, t in zip(parts, types, strict=True)]


def squeezed(values: np.ndarray) -> bytes:
    """``compressed``, but nothing at all of an empty array: what ``packed_rows`` may pack with."""
    return compressed(np.ascontiguousarray(values)) if len(values) else b""


def opened(batches, *kinds: type) -> list[np.ndarray]:
    """The concatenated columns of rows packed with ``squeezed``."""
    parts: list[list[np.ndarray]] = [[np.zeros(0, k)] for k in kinds]
    for batch in batches:
        for i, kind in enumerate(kinds):
            parts[i] += [expanded(held, kind) for held in batch.column(i + 1).to_pylist() if held]
    return [np.concatenate(p) for p in parts]
