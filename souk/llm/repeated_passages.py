"""Substring deduplication: passages that an earlier document holds are removed byte by byte.

Every string of WIDTH bytes contains an anchor, a shorter string that its
content alone selects. Strings can only be equal where anchors are, so the
corpus is cut into pieces around anchors that two documents share, and equal
anchors meet in one task. There the pieces' suffixes are sorted column by
column: each round puts one more byte in front of every piece and updates the
order of all, as in the construction of a Burrows-Wheeler transform for many
documents. Neighbours in that order with WIDTH bytes in common are repeats.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import compressed, encoded, exchanged, expanded, packed_rows, packed_schema, partitions, read_table, slices
from .tokens import BASE, INVERSE, mix

WIDTH, ANCHOR = 50, 24
# Strings of WIDTH bytes around one anchor start at this many places; a piece covers them all.
STARTS = WIDTH - ANCHOR + 1
PIECE = WIDTH + STARTS - 1
FLUSH = 1 << 19
# Stands for what lies outside a text; UTF-8 has no such byte.
NO_BYTE = b"\xff"
VALUES = mix(np.arange(1, 257, dtype=np.uint64))
# Anchors keep 48 bits of their hash: two that differ but look equal only cost a comparison.
CUT = np.uint64(16)

sent = partial(packed_rows, pack=compressed)


def received(batches, *types) -> list[np.ndarray]:
    """The concatenated columns of sent rows."""
    parts = [[np.zeros(0, t)] for t in types]
    for batch in batches:
        for i, (held, kind) in enumerate(zip(parts, types, strict=True)):
            held += [expanded(v, kind) for v in batch.column(i + 1).to_pylist()]
    return [np.concatenate(p) for p in parts]


def _slide(x: np.ndarray, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every STARTS neighbouring values."""
    span = 1
    while 2 * span <= STARTS:
        x = pick(x[:-span], x[span:])
        span *= 2
    return pick(x[: len(x) - (STARTS - span)], x[STARTS - span :])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(place, hash) of the anchors of a text: the smallest hashes among any STARTS neighbours."""
    if len(text) < WIDTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places, hashes = [], []
    for first in range(0, len(text) - WIDTH + 1, 1 << 20):  # overlapping parts of a very long text
        data = np.frombuffer(text, np.uint8)[first : first + (1 << 20) + PIECE]
        up, down = np.full(len(data), BASE, np.uint64), np.full(len(data), INVERSE, np.uint64)
        up[0] = down[0] = 1
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[data] * np.multiply.accumulate(up))])
        found = mix((total[ANCHOR:] - total[:-ANCHOR]) * np.multiply.accumulate(down)[: len(data) - ANCHOR + 1]) >> CUT
        least = _slide(found, np.minimum)
        edge = np.zeros(STARTS - 1, np.uint64)
        at = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), np.maximum) == found)
        places.append(at + first)
        hashes.append(found[at])
    place, own = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(hashes)[own]


def anchor_keys(pieces: np.ndarray) -> np.ndarray:
    """The hash of the anchor in the middle of each piece."""
    total, power = np.zeros(len(pieces), np.uint64), 1
    for column in range(STARTS - 1, STARTS - 1 + ANCHOR):
        total += VALUES[pieces[:, column]] * np.uint64(power)
        power = power * BASE % (1 << 64)
    return mix(total) >> CUT


def _documents(batches):
    """doc_id and bytes of each text, a few at a time."""
    for batch in batches:
        texts, ids = encoded(batch.column("text")), batch.column("doc_id").to_pylist()
        for a, b in slices(texts):
            yield list(zip(ids[a:b], texts[a:b], strict=True))


def _meet(keys: np.ndarray, docs: np.ndarray):
    """Each key with its first document, and all (key, document) of keys that several documents have."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    group = np.cumsum(new) - 1
    shared = np.maximum.reduceat(docs, np.flatnonzero(new))[group] != docs[new][group] if len(keys) else new
    return keys[new], docs[new], keys[shared], docs[shared]


def _spread_anchors(buckets: int):
    def flush(held):
        keys, docs, known, owners = _meet(*(np.concatenate(x) for x in zip(*held, strict=True)))
        yield sent((keys % np.uint64(buckets)).astype(np.int64), keys, docs, None, None)
        if len(known):
            yield sent((known % np.uint64(buckets)).astype(np.int64), None, None, known, owners)

    def run(batches):
        held, size = [], 0
        for rows in _documents(batches):
            for doc, text in rows:
                keys = np.unique(anchors(text)[1])
                held.append((keys, np.full(len(keys), doc, np.int64)))
                size += len(keys)
            if size > FLUSH:
                yield from flush(held)
                held, size = [], 0
        if size:
            yield from flush(held)

    return run


def _shared_anchors(buckets: int):
    """Anchors that several documents have, by the buckets of those documents."""

    def run(batches):
        keys, docs, known, owners = received(batches, np.uint64, np.int64, np.uint64, np.int64)
        _, _, more, others = _meet(keys, docs)
        owners = np.concatenate([owners, others])
        order = np.argsort(owners, kind="stable")
        owners, known = owners[order], np.concatenate([known, more])[order]
        if len(owners):
            yield sent(owners % buckets, owners, known, None)

    return run


def _compress_texts(batches):
    press = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        texts = pa.array([press.compress(t) for t in encoded(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], ["doc_id", "text"])


def beside_texts(texts: DataFrame, packed: DataFrame) -> DataFrame:
    """Compressed texts (doc_id, text) in one partition with the packed rows of their bucket, which come first."""
    n = partitions(texts.sparkSession)
    rows = texts.mapInArrow(_compress_texts, "doc_id long, text binary")
    rows = rows.select(F.pmod("doc_id", F.lit(n)).cast("int").alias("bucket"), "doc_id", "text", *[F.lit(None).cast("binary").alias(f"c{i}") for i in range(3)])
    facts = packed.select("bucket", F.lit(None).cast("bigint").alias("doc_id"), F.lit(None).cast("binary").alias("text"), "c0", "c1", "c2")
    return rows.union(facts).repartitionById(n, F.col("bucket")).sortWithinPartitions(F.col("c0").isNull())


def _with_facts(batches, *types):
    """(doc_id, text, the document's part of each packed column) for a few texts at a time."""
    held, facts = [[np.zeros(0, t)] for t in types], None
    expand = zstandard.ZstdDecompressor()
    for batch in batches:
        for at in range(0, len(batch), 64):
            part = batch.slice(at, 64)
            rows = []
            for doc, text, *packed in zip(*(part.column(i).to_pylist() for i in range(1, 3 + len(types))), strict=True):
                if packed[0] is not None:
                    for column, more, kind in zip(held, packed, types, strict=True):
                        column.append(expanded(more, kind))
                    continue
                if facts is None:
                    facts = [np.concatenate(c) for c in held]
                    order = np.argsort(facts[0], kind="stable")
                    facts, held = [f[order] for f in facts], []
                a, b = np.searchsorted(facts[0], doc), np.searchsorted(facts[0], doc, "right")
                rows.append((doc, expand.decompress(text), *(f[a:b] for f in facts[1:])))
            yield rows


def _cut_pieces(buckets: int):
    """Pieces around shared anchors by bucket; of equal pieces in one task only the first needs to meet others."""

    def flush(held):
        keys, docs, places, ends, pieces = (np.concatenate(x) for x in zip(*held, strict=True))
        row = np.ascontiguousarray(pieces).view(f"V{PIECE}").ravel()
        name = np.zeros(len(row), np.uint64)
        for column in range(PIECE):
            name = name * np.uint64(BASE) + VALUES[pieces[:, column]]
        order = np.lexsort((places, docs, name))
        new = np.concatenate([[True], row[order][1:] != row[order][:-1]])
        lead = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        later = docs[order] != docs[lead]
        first = np.sort(order[~later])
        yield sent((keys[first] % np.uint64(buckets)).astype(np.int64), docs[first], places[first], row[first], None, None, None)
        copy = order[later]
        start, end = np.maximum(places[copy] - STARTS + 1, 0), np.minimum(places[copy] + WIDTH, ends[copy])
        whole = end - start >= WIDTH
        if whole.any():
            docs = docs[copy][whole]
            yield sent(docs % buckets, None, None, None, docs, start[whole], end[whole])

    def run(batches):
        held, size = [], 0
        for rows in _with_facts(batches, np.int64, np.uint64):
            for doc, text, shared in rows:
                if not len(shared):
                    continue
                place, keys = anchors(text)
                near = np.isin(keys, shared)
                place, keys = place[near], keys[near]
                padded = np.frombuffer(NO_BYTE * (STARTS - 1) + text + NO_BYTE * WIDTH, np.uint8)
                held.append((keys, np.full(len(keys), doc, np.int64), place, np.full(len(keys), len(text)), padded[place[:, None] + np.arange(PIECE)]))
                size += len(keys)
                if size > FLUSH:
                    yield from flush(held)
                    held, size = [], 0
        if size:
            yield from flush(held)

    return run


def repeated_starts(docs: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """For each piece, at which of its STARTS first places a string begins that a piece of an earlier document has too."""
    out = np.zeros((len(pieces), STARTS), bool)
    order = np.argsort(docs, kind="stable")
    for column in range(PIECE - 1, -1, -1):
        order = order[np.argsort(pieces[order, column], kind="stable")]
        if column < STARTS:
            held = pieces[order, column : column + WIDTH]
            new = np.concatenate([[True], (held[1:] != held[:-1]).any(axis=1)])
            first = np.minimum.reduceat(docs[order], np.flatnonzero(new))[np.cumsum(new) - 1]
            whole = (held[:, 0] != NO_BYTE[0]) & (held[:, -1] != NO_BYTE[0])
            out[order, column] = (docs[order] > first) & whole
    return out


def _merged(docs: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places from ``first`` to before ``last``, with those of one document that touch joined."""
    order = np.lexsort((first, docs))
    docs, first, last = docs[order], first[order], last[order]
    rank = np.cumsum(np.concatenate([[0], docs[1:] != docs[:-1]])[: len(docs)])
    stride = int(last.max(initial=0)) + 1
    reach = np.maximum.accumulate(last + rank * stride) - rank * stride
    new = np.concatenate([[True], (rank[1:] != rank[:-1]) | (first[1:] > reach[:-1])])[: len(docs)]
    at = np.flatnonzero(new)
    return docs[at], first[at], reach[np.append(at[1:], len(docs)) - 1] if len(at) else last


def _find_repeats(buckets: int):
    def run(batches):
        docs, places, rows, *later = received(batches, np.int64, np.int64, f"V{PIECE}", np.int64, np.int64, np.int64)
        found = [later]
        pieces = rows.view(np.uint8).reshape(-1, PIECE)
        keys = anchor_keys(pieces)
        order = np.argsort(keys, kind="stable")
        keys, a = keys[order], 0
        while a < len(keys):
            b = int(np.searchsorted(keys, keys[min(a + FLUSH, len(keys) - 1)], "right"))
            own = order[a:b]
            piece, start = np.nonzero(repeated_starts(docs[own], pieces[own]))
            first = places[own][piece] + start - STARTS + 1
            found.append(_merged(docs[own][piece], first, first + WIDTH))
            a = b
        docs, first, last = _merged(*(np.concatenate(x) for x in zip(*found, strict=True)))
        if len(docs):
            yield sent(docs % buckets, docs, first, last)

    return run


def _remove(batches):
    for rows in _with_facts(batches, np.int64, np.int64, np.int64):
        out = []
        for doc, text, first, last in rows:
            _, first, last = _merged(np.zeros(len(first), np.int64), first, last)
            edges = [0, *np.stack([first, last], axis=1).ravel().tolist(), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append((doc, len(text), len(text) - len(kept), len(first), kept))
        if out:
            columns = list(zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """doc_id, the bytes ``kept`` of each text, and n_bytes, n_removed and n_spans (removed runs).

    A byte goes when it lies in a string of WIDTH bytes that also begins in a
    document with a smaller doc_id, as the texts were before any removal. Null and
    empty texts keep nothing. Rows with one doc_id count as one document; a null
    doc_id counts as the largest. Other columns are ignored.
    """
    n = partitions(documents.sparkSession)
    texts = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)).alias("doc_id"), "text")
    shared = exchanged(texts.mapInArrow(_spread_anchors(n), packed_schema(4)), _shared_anchors(n), packed_schema(3))
    pieces = beside_texts(texts, shared).mapInArrow(_cut_pieces(n), packed_schema(6))
    repeats = exchanged(pieces, _find_repeats(n), packed_schema(3))
    kept = beside_texts(texts, repeats).mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit((1 << 63) - 1)))


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document an earlier one holds already, and a checksum of what is left."""
    kept = without_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
