"""Line deduplication: repeated runs of lines are deleted wherever they occur again.

Lines are numbered by their content, and runs of lines are named by prefix
doubling: the name of 2k lines follows from the names of its two halves, and a
run of any length from the two longest such runs that cover it. Equal names
then mark repeated runs. Every shortest run that holds enough words is named
from each line onwards and backwards, which together cover every longer run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .frames import encoded, exchanged, packed_rows, packed_schema, partitions, read_table, slices, unpacked, widened
from .tokens import LINES, WORDS, mix, token_hashes

# A repeated run is deleted when it has this many words; shorter ones may be chance or idiom.
MIN_WORDS = 50
FLUSH_RUNS = 1 << 20


def filled_lines(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(hash, words, start, end) of every line with a word, and the first such line of each text."""
    _, starts, _, _, _ = token_hashes(texts, WORDS)
    lines, a, b, first, _ = token_hashes(texts, LINES)
    words = np.searchsorted(starts, b) - np.searchsorted(starts, a)
    filled = words > 0
    before = np.concatenate([[0], np.cumsum(filled)])
    return lines[filled], words[filled], a[filled], b[filled], before[first]


def name_runs(lines: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A name for each run of lines from ``first`` to before ``last``; equal runs get equal names."""
    length = last - first
    out = np.zeros(len(first), np.uint64)
    names, span = lines, 1
    while len(names):
        now = (length >= span) & (length < 2 * span)
        out[now] = mix(mix(names[first[now]]) + names[last[now] - span] + mix(length[now].astype(np.uint64)))
        if len(names) <= span or not (length >= 2 * span).any():
            break
        names = mix(mix(names[:-span]) + names[span:])
        span *= 2
    return out


def shortest_runs(words: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The shortest runs of at least ``least`` words that start or end at each line and stay inside one text."""
    total = np.concatenate([[0], np.cumsum(words)])
    line = np.arange(len(words))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    onward = np.searchsorted(total, total[:-1] + least)
    back = np.searchsorted(total, total[1:] - least, "right") - 1
    ahead = onward <= bounds[1:][text]
    behind = back >= bounds[:-1][text]
    runs = np.unique(np.stack([np.concatenate([line[ahead], back[behind]]), np.concatenate([onward[ahead], line[behind] + 1])]), axis=1)
    return runs[0], runs[1]


def _later(names, docs, firsts, lasts):
    """Which entries come first under their name, and which are later copies."""
    order = np.lexsort((firsts, docs, names))
    names, docs, firsts, lasts = (x[order] for x in (names, docs, firsts, lasts))
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    lead = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (docs != docs[lead]) | (firsts != firsts[lead])
    return [x[new] for x in (names, docs, firsts, lasts)], [x[later] for x in (docs, firsts, lasts)]


def _runs(least: int, buckets: int):
    def flush(held):
        lead, later = _later(*(np.concatenate(x) for x in zip(*held, strict=True)))
        yield packed_rows((lead[0] % np.uint64(buckets)).astype(np.int64), *lead, None, None, None)
        if len(later[0]):
            yield packed_rows(later[0] % buckets, None, None, None, None, *later)

    def run(batches):
        held, size = [], 0
        for batch in batches:
            texts, ids = encoded(batch.column("text")), batch.column("doc_id").to_numpy(zero_copy_only=False)
            for a, b in slices(texts):
                lines, words, _, _, bounds = filled_lines(texts[a:b])
                if len(lines):
                    first, last = shortest_runs(words, bounds, least)
                    text = np.searchsorted(bounds, first, "right") - 1
                    held.append((name_runs(lines, first, last), ids[a:b][text].astype(np.int64), first - bounds[text], last - bounds[text]))
                    size += len(first)
                if size > FLUSH_RUNS:
                    yield from flush(held)
                    held, size = [], 0
        if size:
            yield from flush(held)

    return run


def _copies(batches):
    types = [np.uint64, *[np.int64] * 6]
    names, docs, firsts, lasts, *before = unpacked(batches, *types)
    _, later = _later(names, docs, firsts, lasts)
    docs, firsts, lasts = (np.concatenate(x) for x in zip(before, later, strict=True))
    order = np.lexsort((lasts, firsts, docs))
    yield pa.RecordBatch.from_arrays([pa.array(x[order]) for x in (docs, firsts, lasts)], ["doc_id", "first", "last"])


def _cut(text: bytes, runs: list[dict]) -> tuple[bytes, int, int]:
    """The text without the runs, its lines with a word, and how many of them went."""
    lines, _, starts, ends, _ = filled_lines([text])
    gone = np.zeros(len(lines) + 2, bool)
    for run in runs:
        gone[run["first"] + 1 : run["last"] + 1] = True
    edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
    kept, at = [], 0
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        kept.append(text[at : starts[a]])
        at = int(ends[b - 1]) + 1
    kept.append(text[at:])
    out = b"".join(kept)
    return out[:-1] if at > len(text) and out.endswith(b"\n") else out, len(lines), int(gone.sum())


def without_repeated_runs(documents: DataFrame, least_words: int = MIN_WORDS) -> DataFrame:
    """All columns of the documents, with later copies of repeated line runs cut from ``text``, and n_lines and n_removed.

    A run counts when it has at least ``least_words`` words; the copy in the
    smallest doc_id, and there the first, stays. Lines are equal byte for byte;
    blank lines do not count and go with the run around them. Null texts stay
    null. Rows with one doc_id count as one document, and rows without a doc_id
    are left as they are. Input columns named n_lines or n_removed are replaced.
    """
    kept = [c for c in documents.columns if c not in ("n_lines", "n_removed")]
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    packed = texts.mapInArrow(_runs(least_words, partitions(documents.sparkSession)), packed_schema(7))
    copies = exchanged(packed, _copies, "doc_id long, first long, last long")
    runs = copies.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set(F.struct("first", "last")).alias("_runs"))
    joined = documents.select(*kept).join(runs, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")

    def cut(batches):
        for batch in batches:
            texts, lines, removed = batch.column("text").to_pylist(), [], []
            for i, (text, found) in enumerate(zip(texts, batch.column("_runs").to_pylist(), strict=True)):
                out, n, gone = _cut((text or "").encode(), found or [])
                lines.append(n)
                removed.append(gone)
                if gone:
                    texts[i] = out.decode()
            columns = [pa.array(texts, batch.schema.field(c).type) if c == "text" else batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()), pa.array(removed, pa.int64())], [*kept, "n_lines", "n_removed"])

    return joined.mapInArrow(cut, widened(documents.select(*kept), n_lines=LongType(), n_removed=LongType()))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the line runs that an earlier document, or an earlier place in it, holds."""
    return without_repeated_runs(read_table(spark, root, "documents").select("doc_id", "text"))
