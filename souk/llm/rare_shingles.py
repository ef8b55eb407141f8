"""The rarest shingles of every text, by how many texts of the whole collection hold each.

Similar sets share one of their rarest elements, if all texts agree on what is
rare. So every shingle is
counted where all its holders meet, and the counts of shared shingles go back
to the holders. Shingles that only one text holds take up places among its
rarest, but can link it to nothing and are never sent back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import encoded, exchanged, opened, packed_rows, packed_schema, partitions, slices, squeezed

# Bytes of text whose shingles are handled at once.
PART_BYTES = 1 << 24
# A shingle with more than this share of all occurrences is counted beforehand. There are at most twice as many such shingles.
FREQUENT_SHARE = 1 << 16
# Ranks of such shingles start here, above those of all others. Each text's own entry has a rank below zero.
FREQUENT, OWN = 1 << 41, -(1 << 41)
# Bits of a shingle's hash that are left out, as they only cost space.
SPARED = np.uint64(16)


def _parts(batches, sets_of: Callable, name_of: Callable) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Names and sizes of the different sets in each part of the texts, and their shingles end to end."""
    for batch in batches:
        texts = encoded(batch.column("text"))
        for a, b in slices(texts, PART_BYTES):
            sets = {name_of(s): s >> SPARED for s in sets_of(texts[a:b]) if len(s)}
            if sets:
                yield np.array([*sets], np.int64), np.array([len(s) for s in sets.values()]), np.concatenate([*sets.values()])


def frequent_shingles(texts: DataFrame, total: int, sets_of: Callable, name_of: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that make up a notable share of all ``total`` occurrences, sorted, and their ranks.

    As the counts add up to no more than ``total``, at most 131,072 shingles pass.
    """
    def run(batches):
        for _, _, held in _parts(batches, sets_of, name_of):
            keys, counts = np.unique(held, return_counts=True)
            kept = counts > max(1, len(held) // FREQUENT_SHARE)
            yield pa.RecordBatch.from_arrays([pa.array(keys[kept].view(np.int64)), pa.array(counts[kept])], ["shingle", "n"])

    found = texts.mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = sorted(map(tuple, found.where(F.col("n") > total // (2 * FREQUENT_SHARE)).where("n > 1").collect()))
    keys, counts = np.array(rows, np.int64).reshape(-1, 2).T
    return np.append(keys, (1 << 63) - 1).view(np.uint64), np.append(counts, 0) + FREQUENT


def _spread(frequent, places: Callable, buckets: int, sets_of: Callable, name_of: Callable):
    """Shingles to be counted, by their own bucket; what is known already, by the bucket of the text.

    Of a text's own entry, the rank tells how many of its shared shingles are among
    its ``places(size)`` rarest, less the number of those yet to be counted.
    """
    def run(batches):
        known, ranks = frequent.value
        for names, sizes, held in _parts(batches, sets_of, name_of):
            owner = np.repeat(np.arange(len(names)), sizes)
            at = np.searchsorted(known, held)
            often = known[at] == held
            own = places(sizes) - sizes + np.bincount(owner[often], minlength=len(names))
            # Frequent shingles matter only to texts that hold little else.
            sent = often & (own > 0)[owner]
            counted, holder = held[~often], names[owner[~often]]
            yield packed_rows((counted % np.uint64(buckets)).astype(np.int64), counted, holder, None, None, None, pack=squeezed)
            answered = np.concatenate([names, names[owner[sent]]])
            yield packed_rows(
                answered % buckets, None, None, answered, np.concatenate([np.zeros(len(names), np.uint64), held[sent]]),
                np.concatenate([own + OWN, ranks[at[sent]]]), pack=squeezed,
            )

    return run


def _count(buckets: int):
    """Sends the count of every shingle that several texts hold to all of them."""
    def run(batches):
        keys, names, answered, shingles, ranks = opened(batches, np.uint64, np.int64, np.int64, np.uint64, np.int64)
        order = np.lexsort((names, keys))
        keys, names = keys[order], names[order]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (names[1:] != names[:-1])])[: len(keys)]
        keys, names = keys[new], names[new]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        counts = np.diff(np.append(first, len(keys)))
        n = np.repeat(counts, counts)
        answered = np.concatenate([answered, names[n > 1]])
        yield packed_rows(answered % buckets, answered, np.concatenate([shingles, keys[n > 1]]), np.concatenate([ranks, n[n > 1]]), pack=squeezed)

    return run


def _choose(buckets: int):
    """The rarest shared shingles of each text, by the bucket of the shingle."""
    def run(batches):
        names, keys, ranks = opened(batches, np.int64, np.uint64, np.int64)
        order = np.lexsort((keys, ranks, names))
        names, keys, ranks = names[order], keys[order], ranks[order]
        new = np.concatenate([[True], (names[1:] != names[:-1]) | (keys[1:] != keys[:-1])])[: len(names)]
        names, keys, ranks = names[new], keys[new], ranks[new]
        first = np.flatnonzero(ranks < 0)  # each text's own entry
        sizes = np.diff(np.append(first, len(names)))
        counted = np.add.reduceat((ranks >= 0) & (ranks < FREQUENT), first, dtype=np.int64) if len(first) else first
        place = np.arange(len(names)) - np.repeat(first, sizes)
        kept = (place > 0) & (place <= np.repeat(ranks[first] - OWN + counted, sizes))
        yield packed_rows((keys[kept] % np.uint64(buckets)).astype(np.int64), keys[kept], names[kept])

    return run


def rarest_shared(texts: DataFrame, total: int, places: Callable, sets_of: Callable, name_of: Callable) -> DataFrame:
    """Packed rows (shingle, set) of the shared ones among each set's ``places(size)`` rarest shingles.

    ``sets_of`` gives the shingles of each text, ``name_of`` names a set, and
    ``total`` is the number of shingles of all texts. Equal sets count once.
    """
    buckets = partitions(texts.sparkSession)
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_shingles(texts, total, sets_of, name_of))
    spread = texts.mapInArrow(_spread(frequent, places, buckets, sets_of, name_of), packed_schema(5))
    counted = exchanged(spread, _count(buckets), packed_schema(3))
    return exchanged(counted, _choose(buckets), packed_schema(2))
