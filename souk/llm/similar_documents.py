"""Near-duplicate documents: an exact Jaccard join on word shingles through parity sketches.

A document is the set of its word shingles. Every shingle flips one bit of a
sketch, so two sketches differ in at most as many bits as the sets have
elements in one alone. Sets that are similar enough differ in at most D
elements, where D follows from their sizes; of more than D words of a sketch,
one is then equal in both. Documents that share such a word have their sketches
compared, and survivors are verified on the sets themselves. At lower
similarities, where a sketch word would hold hardly any shingle, the rarest
shingles take the place of sketch words. No linked pair is lost, and texts with
equal sets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.components import connected_components
from .frames import encoded, exchanged, packed_rows, packed_schema, partitions, read_table, slices, stored, unpacked
from .rare_shingles import rarest_shared
from .tokens import FOLDED_WORDS, mix, token_hashes

# Upper edges of the size bands grow by this factor.
BAND = 1.25
# Words of the sketch by which pairs are ruled out.
SKETCH = 32
# Members of a group that one task compares with as many others, and bytes of shingles they may hold.
BLOCK_ROWS, MOST_ROWS, BLOCK_BYTES, MOST_BLOCKS_BY_ROWS = 256, 4096, 1 << 24, 16
FLUSH_KEYS = 1 << 21
# Below this similarity, words of a sketch hold too few shingles to tell documents apart.
LEAST_SKETCHED = 90


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    for a, b in slices(texts):
        hashes, _, _, first, _ = token_hashes(texts[a:b], FOLDED_WORDS)
        n = len(hashes)
        joined = np.zeros(n, np.uint64)
        for i in range(words):
            joined[: n - i] += mix(hashes[i:] + np.uint64(i + 1))
        joined = mix(joined)
        cuts = first.tolist()
        for lo, hi in zip(cuts, cuts[1:], strict=False):
            if hi - lo >= words:
                yield np.unique(joined[lo : hi - words + 1])
            elif hi > lo:
                yield mix(mix(hashes[lo:hi] + np.arange(1, hi - lo + 1, dtype=np.uint64)).sum(keepdims=True))
            else:
                yield np.zeros(0, np.uint64)


def most_apart(size: int, percent: int) -> int:
    """How many elements two sets of at most ``size`` elements may not share at this similarity."""
    return 2 * size * (100 - percent) // (100 + percent)


def parity_words(shingles: np.ndarray, count: int) -> np.ndarray:
    """A sketch of ``count`` 64-bit words in which every shingle flips one bit."""
    out = np.zeros(count, np.uint64)
    np.bitwise_xor.at(out, _places(shingles, count), np.uint64(1) << (shingles & np.uint64(63)))
    return out


def _places(shingles: np.ndarray, count: int) -> np.ndarray:
    return ((shingles >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def _word_keys(shingles: np.ndarray, size: int, percent: int, band: int) -> np.ndarray:
    """Keys of which two similar sets of at most ``size`` elements share one.

    There are two sketch words more than elements may differ, so that two words
    at least are untouched. Words without shingles say nothing alone: they
    count in pairs.
    """
    count = most_apart(size, percent) + 2
    place = np.arange(count, dtype=np.uint64) + np.uint64(band << 40)
    keys = mix(parity_words(shingles, count) ^ mix(place + np.uint64(1)))
    filled = np.bincount(_places(shingles, count), minlength=count) > 0
    bare = keys[~filled]
    a, b = np.triu_indices(len(bare), 1)
    return np.concatenate([keys[filled], mix(bare[a] + mix(bare[b]))])


def band_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The keys of a set in each size band in which a similar set may lie."""
    n = len(shingles)
    largest = n * 100 // percent
    band, edge, keys = 0, 1, []
    while edge < n:
        band, edge = band + 1, max(edge + 1, int(edge * BAND))
    while True:
        keys.append(_word_keys(shingles, edge, percent, band))
        if edge >= largest:
            return np.concatenate(keys)
        band, edge = band + 1, max(edge + 1, int(edge * BAND))


def set_name(shingles: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(mix(shingles).sum() & np.uint64(0x7FFFFFFFFFFFFFFF))


def _sign(words: int, keys_of):
    def run(batches):
        for batch in batches:
            rows = []
            for shingles in shingle_sets(encoded(batch.column("text")), words):
                name = set_name(shingles) if len(shingles) else None
                rows.append((len(shingles), name, *((parity_words(shingles, SKETCH).tobytes(), keys_of(shingles).tobytes()) if len(shingles) else (b"", b""))))
            n, name, sketch, keys = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(name, pa.int64()), pa.array(sketch, pa.binary()), pa.array(keys, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "sketch", "keys"],
            )

    return run


def _spread_keys(buckets: int):
    """The keys of a task's sets by bucket, each once."""

    def flush(keys, names):
        keys, names = np.concatenate(keys), np.concatenate(names)
        order = np.lexsort((names, keys))
        keys, names = keys[order], names[order]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (names[1:] != names[:-1])])
        yield packed_rows((keys[new] % np.uint64(buckets)).astype(np.int64), keys[new], names[new])

    def run(batches):
        keys, names, held = [], [], 0
        for batch in batches:
            for name, part in zip(batch.column("set_id").to_pylist(), batch.column("keys").to_pylist(), strict=True):
                keys.append(np.frombuffer(part, np.uint64))
                names.append(np.full(len(keys[-1]), name, np.int64))
                held += len(keys[-1])
                if held > FLUSH_KEYS:
                    yield from flush(keys, names)
                    keys, names, held = [], [], 0
        if held:
            yield from flush(keys, names)

    return run


def _sharing(batches):
    """Groups of sets that share a key; keys with the same sets make one group."""
    keys, names = unpacked(batches, np.uint64, np.int64)
    order = np.lexsort((names, keys))
    keys, names = keys[order], names[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (names[1:] != names[:-1])])[: len(keys)]
    keys, names = keys[new], names[new]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    if len(first):
        sizes = np.diff(np.append(first, len(keys)))
        group = np.add.reduceat(mix(names.view(np.uint64)), first)
        chosen = np.zeros(len(first), bool)
        chosen[np.unique(group, return_index=True)[1]] = True
        kept = np.repeat(chosen & (sizes > 1), sizes)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(group, sizes)[kept].view(np.int64)), pa.array(names[kept])], ["component", "id"])


def _add_sets(words: int):
    def run(batches):
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(encoded(batch.column("text")), words)]
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sets, pa.binary())], [*kept, "shingles"])

    return run


def linked_pairs(members: list[tuple], across: bool, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join the same members as all links among them do.

    A member is (id, block, size, sketch, shingles). ``across``: only pairs from
    two different blocks are compared. Sketches rule pairs out; what remains, and
    is not joined yet, is compared in full, or passes where shingles are None.
    """
    members = sorted(members, key=lambda m: (m[2], m[0]))
    ids, block, sizes = ([m[i] for m in members] for i in range(3))
    sketches = np.frombuffer(b"".join(m[3] for m in members), np.uint64).reshape(len(members), SKETCH)
    block, sizes, joined = np.array(block), np.array(sizes), np.arange(len(members))
    for i in range(len(members) - 1):
        last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        rest = np.arange(i + 1, last)
        rest = rest[(joined[rest] != joined[i]) & (not across or block[rest] != block[i])]
        if len(rest):
            apart = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(axis=1, dtype=np.int64)
            rest = rest[apart * (100 + percent) <= (sizes[rest] + sizes[i]) * (100 - percent)]
        for j in rest.tolist():
            if joined[i] != joined[j] and (members[i][4] is None or _similar(members[i][4], members[j][4], percent)):
                joined[joined == joined[j]] = joined[i]
                yield ids[i], ids[j]


def _similar(a: bytes, b: bytes, percent: int) -> bool:
    a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common * 100 >= percent * (len(a) + len(b) - common)


def _compare(percent: int):
    """Links within each run of rows of one (component, low, high)."""

    def run(batches):
        current, rows = None, []
        for batch in batches:
            found = []
            for component, low, high, *member in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (component, low, high) != current:
                    if len(rows) > 1:
                        found += linked_pairs(rows, current[1] != current[2], percent)
                    current, rows = (component, low, high), []
                rows.append(tuple(member))
            yield _pairs(found)
        if len(rows) > 1:
            yield _pairs(list(linked_pairs(rows, current[1] != current[2], percent)))

    return run


def compared(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each component of members (component, id, n, sketch, shingles).

    Large components are dealt into blocks, and every two blocks meet in a task of their own.
    """
    rows = F.count(F.lit(1))
    blocks = F.greatest(
        F.least(F.ceil(rows / BLOCK_ROWS), F.lit(MOST_BLOCKS_BY_ROWS)), F.ceil(rows / MOST_ROWS), F.ceil(F.sum(F.length("shingles")) / BLOCK_BYTES)
    )
    large = members.groupBy("component").agg(blocks.cast("int").alias("blocks")).where("blocks > 1")
    placed = members.join(large, "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    tasks = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "block", "n", "sketch", "shingles"
    )
    tasks = tasks.repartition(partitions(members.sparkSession), "component", "low", "high").sortWithinPartitions("component", "low", "high")
    return tasks.mapInArrow(_compare(percent), "a long, b long")


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents are linked when their sets of ``words``-word shingles (A-Z
    folded to a-z, words ended by ASCII white space) have a Jaccard similarity
    of at least ``percent``/100. ``component_id`` is the smallest doc_id that
    links reach. A text with fewer words is a single shingle; null, empty and
    blank texts have no shingle and no link. Repeated doc_ids each keep their row.
    Only doc_id and text are read.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketched = percent >= LEAST_SKETCHED
    keys_of = partial(band_keys, percent=percent) if sketched else lambda shingles: shingles[:0]
    signed = stored(texts.mapInArrow(_sign(words, keys_of), "doc_id long, n_shingles long, set_id long, sketch binary, keys binary"), "sets")
    filled = signed.where("n_shingles > 0")
    sets = filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    sketches = filled.select("set_id", "doc_id", F.col("n_shingles").alias("n"), "sketch").join(sets, ["set_id", "doc_id"]).drop("doc_id").dropDuplicates(["set_id"])

    if sketched:
        packed = filled.select("set_id", "keys").mapInArrow(_spread_keys(partitions(spark)), packed_schema(2))
    else:
        total = filled.agg(F.sum("n_shingles")).first()[0] or 0
        packed = rarest_shared(texts, total, lambda size: size * (100 - percent) // 100 + 1, partial(shingle_sets, words=words), set_name)
    sharing = exchanged(packed, _sharing, "component long, id long").distinct()
    screened = sharing.join(sketches.withColumnRenamed("set_id", "id"), "id").withColumn("shingles", F.lit(None).cast("binary"))
    clusters = connected_components(compared(screened, percent), stored)

    chosen = clusters.join(sketches.withColumnRenamed("set_id", "id"), "id").join(sets.withColumnRenamed("set_id", "id"), "id")
    exact = chosen.join(texts, "doc_id").select("component", F.col("doc_id").alias("id"), "n", "sketch", "text").mapInArrow(
        _add_sets(words), "component long, id long, n long, sketch binary, shingles binary"
    )
    reached = connected_components(compared(stored(exact, "members"), percent), stored).withColumnRenamed("id", "first")
    named = sets.select("set_id", F.col("doc_id").alias("first")).join(reached, "first", "left").select(
        "set_id", F.coalesce("component", "first").alias("component_id")
    )
    return signed.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return similar_groups(read_table(spark, root, "documents"), words=3, percent=90)
