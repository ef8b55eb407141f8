"""Packing documents into training sequences along a space-filling curve.

Every document becomes a vector of hashed token counts, projected to a few
dimensions. The Hilbert curve through those dimensions puts similar documents
close to each other, and sequences are cut from the documents laid end to end
along the curve: neighbours share sequences, and none is padded.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import cached_property
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import partitions, read_table, stored
from .tokens import mix

SEQUENCE = 2048
END = 1
DIMENSIONS, BITS = 4, 8
HASHED = 1024
TOKENIZER = "byte_bpe_50k.json"
# Words with their leading space, numbers, other signs and white space; a run of white space leaves its last character to what follows.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def byte_tokens(path: str) -> dict[bytes, int]:
    """Bytes and id of each token in a byte-level tokenizer file, which writes bytes as printable characters."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items()}


def special_tokens(path: str) -> dict[str, int]:
    """Text and id of the special tokens in a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class Encoder:
    """Token ids of whole texts, by a byte-level tokenizer file whose merges are in the order of their ids.

    With ``special``, special tokens written in a text are those tokens, as the
    tokenizer file has it; else they are text like any other.
    """

    def __init__(self, path: str, special: bool = False):
        self.path, self.special = path, special
        held = special_tokens(path) if special else {}
        self.fast = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=byte_tokens(path), special_tokens=held)

    @cached_property
    def patient(self):
        """Takes several times as long, but texts of any form."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = not self.special
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:  # a run of white space too long for the pattern
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, np.uint32)


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point (one row of unsigned coordinates) on the Hilbert curve through the grid."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        q, p = 1 << level, (1 << level) - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> level & 1)
    return key


def _projection() -> np.ndarray:
    """A fixed normally distributed direction for each hashed count."""
    uniform = (mix(np.arange(1, HASHED * DIMENSIONS + 1, dtype=np.uint64)) >> np.uint64(11)).astype(float) / 2**53
    normal = NormalDist()
    return np.array([normal.inv_cdf(min(max(u, 1e-9), 1 - 1e-9)) for u in uniform]).reshape(HASHED, DIMENSIONS)


def curve_keys(ids: list[np.ndarray]) -> np.ndarray:
    """Each document's place on the curve."""
    counts = np.stack([np.bincount(i % HASHED, minlength=HASHED) for i in ids]).astype(float)
    points = counts @ _projection() / np.linalg.norm(counts, axis=1, keepdims=True)
    spread = 1 / (1 + np.exp(-1.702 * points))  # close to the normal distribution's own function
    return hilbert_key(np.minimum(spread * (1 << BITS), (1 << BITS) - 1).astype(np.int64), BITS)


def _tokenize(path: str, end: int):
    def run(batches):
        encoder = Encoder(path, special=True)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                arrays = [np.append(encoder.encode(t or ""), np.uint32(end)) for t in part.column("text").to_pylist()]
                small = [a.astype("<u2" if a.max() < 1 << 16 else "<u4").tobytes() for a in arrays]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.arange(row, row + len(part))), pa.array(curve_keys(arrays)), pa.array([len(a) for a in arrays], pa.int64()), pa.array(small, pa.binary())],
                    ["doc_id", "row", "place", "n", "ids"],
                )
                row += len(part)

    return run


def _running(batches):
    """Tokens that lie before each document within its partition."""
    before, task = 0, TaskContext.get().partitionId()
    for batch in batches:
        n = batch.column("n").to_numpy()
        ends = before + np.cumsum(n)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(ends - n), batch.column("n"), pa.array(np.full(len(n), task, np.int32))], ["row", "before", "n", "part"]
        )
        before = int(ends[-1]) if len(n) else before


def sequence_bounds(first: int, last: int, total: int, size: int) -> list[tuple[int, int, int]]:
    """(sequence, its start, its end) for the sequences that tokens ``first`` to before ``last`` of ``total`` fall into.

    What is left after the full sequences is cut into powers of two, which need no padding.
    """
    full = total // size * size
    out = [(s, s * size, (s + 1) * size) for s in range(first // size, -(-min(last, full) // size))]
    sequence, at = full // size, full
    while at < total:
        length = 1 << ((total - at).bit_length() - 1)
        if at < last and at + length > first:
            out.append((sequence, at, at + length))
        sequence, at = sequence + 1, at + length
    return out


def _cut(total: int, size: int):
    def run(batches):
        for batch in batches:
            rows = []
            for doc, start, n, held in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "n", "ids")), strict=True):
                ids = np.frombuffer(held, "<u2" if len(held) == 2 * n else "<u4").astype("<u4")
                for sequence, a, b in sequence_bounds(start, start + n, total, size):
                    lo, hi = max(a, start), min(b, start + n)
                    piece = ids[lo - start : hi - start].tobytes()
                    rows.append((doc, lo - start, hi - lo, zlib.crc32(piece), n, sequence, lo - a, piece))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.int64()) for i in range(7)] + [pa.array([r[7] for r in rows], pa.binary())],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return run


def packed_pieces(documents: DataFrame, tokenizer: str, size: int = SEQUENCE, end: int = END) -> DataFrame:
    """The pieces of every document, each with its token ids and its place in a sequence of at most ``size`` tokens.

    ``tokenizer`` is a tokenizer file that every executor can read; id ``end``
    closes each document. Null and empty texts are that id alone. ``ids`` holds
    little-endian unsigned 32-bit ids. Repeated rows are packed as often as they
    occur, ties on the curve are broken by row, and other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    tokens = stored(texts.mapInArrow(_tokenize(tokenizer, end), "doc_id long, row long, place long, n long, ids binary"), "tokens")
    order = tokens.select("row", "place", "n").repartitionByRange(partitions(spark), "place", "row").sortWithinPartitions("place", "row")
    placed = stored(order.mapInArrow(_running, "row long, before long, n long, part int"), "places")
    offsets, total = [], 0
    for part, n in sorted(placed.groupBy("part").agg(F.sum("n")).collect()):
        offsets.append((part, total))
        total += n
    offsets = spark.createDataFrame(offsets, "part int, offset long")  # one row per partition
    starts = placed.join(F.broadcast(offsets), "part").select("row", (F.col("before") + F.col("offset")).alias("start"))
    return tokens.join(starts, "row").select("doc_id", "start", "n", "ids").mapInArrow(
        _cut(total, size),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packed_pieces(read_table(spark, root, "documents"), path).drop("ids")
