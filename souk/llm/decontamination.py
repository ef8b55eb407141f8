"""Benchmark decontamination: one scan of every text for the word windows of test questions and answers.

The automaton does not hold every window. A window of 13 words always contains
one of the blocks of 7 into which an item is cut, so blocks are enough to find
where a window may lie, and a table of all windows then tells which do. Both
grow with the benchmark's words, not with 13 times as many. Matches are found in
a normalised form of the text and mapped back to places in the original.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from .frames import encoded, read_table, stored, widened

WINDOW = 13
# Words of the benchmark that one scan looks for, some 250 bytes of memory each; a larger one takes several scans.
SCAN_WORDS = 1 << 21
# Windows of a long item that one row holds.
PIECE_WINDOWS = 1 << 14
# ASCII other than letters and digits separates words; A-Z count as a-z.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "struct<places:array<struct<first:int,last:int>>,items:array<string>>"
SPAN = T.StructType().add("first", T.IntegerType()).add("last", T.IntegerType())
RESULT = {
    "n_words": T.LongType(), "n_hit": T.LongType(), "items": T.ArrayType(T.StringType()), "spans": T.ArrayType(SPAN),
    "contaminated": T.BooleanType(),
}


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def _pieces(width: int):
    def run(batches):
        for batch in batches:
            rows = []
            for item, text in zip(batch.column("item").to_pylist(), encoded(batch.column("text")), strict=True):
                words = normal_words(text)
                for i in range(0, max(1, len(words) - width + 1), PIECE_WINDOWS) if words else ():
                    part = words[i : i + PIECE_WINDOWS + width - 1]
                    rows.append((item, b" ".join(part), len(part)))
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            types = pa.string(), pa.binary(), pa.int32()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["item", "words", "n"])

    return run


class Windows:
    """All windows of the given pieces of items, and where they occur in a text."""

    def __init__(self, pieces: list[tuple[str | None, bytes]], width: int):
        self.width, self.block, self.numbers = width, (width + 1) // 2, {}
        texts = [words.split() for _, words in pieces]
        for text in texts:
            for word in text:
                self.numbers.setdefault(word, len(self.numbers) + 1)
        self.side = math.isqrt(len(self.numbers)) + 1
        self.automaton, short = ahocorasick.Automaton(), {}
        held, starts, owners, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for i, text in enumerate(texts):
            if len(text) < width:
                short.setdefault(tuple(text), []).append(pieces[i][0])
                continue
            numbers = self._numbered(text)
            line = self._spelled(numbers)
            for first in range(0, len(text) - self.block + 1, self.block):
                self.automaton.add_word(line[2 * first : 2 * (first + self.block)], (self.block, None))
            n = len(text) - width + 1
            held.append(numbers)
            starts.append(np.arange(at, at + n))
            owners.append(np.full(n, i))
            at += len(text)
        for text, items in short.items():
            line = self._spelled(self._numbered(text))
            # A short item may equal a block of a long one, which then serves both.
            seed = line in self.automaton
            self.automaton.add_word(line, (len(text), items, seed))
        self.automaton.make_automaton()
        self.items = [item for item, _ in pieces]
        self.held, starts, owners = np.concatenate(held), np.concatenate(starts), np.concatenate(owners)
        self._index(starts, owners)

    def _numbered(self, words) -> np.ndarray:
        get = self.numbers.get
        return np.array([get(w, 0) for w in words], np.uint64)

    def _spelled(self, numbers: np.ndarray) -> str:
        """Two letters per word, the first and second from alphabets of their own; 0 stands for all other words."""
        first, second = np.divmod(numbers, np.uint64(self.side))
        return np.stack([first + 1, second + self.side + 2], 1).astype("<u4").tobytes().decode("utf-32-le")

    def _hashed(self, numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
        out = np.zeros(len(starts), np.uint64)
        for i, factor in enumerate(self.factors):
            out += numbers[starts + i] * factor
        return out

    def _same(self, numbers: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the window of ``numbers`` at each of ``a`` equals the held one at ``b``."""
        steps = np.arange(self.width)
        return (numbers[a[:, None] + steps] == self.held[b[:, None] + steps]).all(1)

    def _index(self, starts: np.ndarray, owners: np.ndarray) -> None:
        """Sort the windows by hash, with factors under which different windows never share one."""
        for seed in range(100):
            self.factors = np.random.default_rng(seed).integers(1, 1 << 63, self.width, np.uint64) * np.uint64(2) + np.uint64(1)
            hashes = self._hashed(self.held, starts)
            order = np.argsort(hashes, kind="stable")
            self.hashes, self.starts, self.owners = hashes[order], starts[order], owners[order]
            twice = np.flatnonzero(self.hashes[1:] == self.hashes[:-1])
            if self._same(self.held, self.starts[twice], self.starts[twice + 1]).all():
                return
        raise RuntimeError("no factors tell all windows apart")

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """(first word, word after the last) of every occurrence, and the items that have these windows."""
        numbers = self._numbered(words)
        places, items, seeds = [], set(), []
        if not len(self.automaton) or not numbers.any():
            return places, items
        for end, (count, owners, *seed) in self.automaton.iter(self._spelled(numbers)):
            last = end // 2 + 1
            if owners is None or seed[0]:
                seeds.append(last)
            if owners is not None:
                places.append((last - count, last))
                items.update(owners)
        if seeds:
            starts = np.unique(np.array(seeds)[:, None] - np.arange(self.block, self.width + 1))
            starts = starts[(starts >= 0) & (starts <= len(words) - self.width)]
            hashes = self._hashed(numbers, starts)
            a, b = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
            known = np.flatnonzero(a < b)
            known = known[self._same(numbers, starts[known], self.starts[a[known]])]
            places += [(s, s + self.width) for s in starts[known].tolist()]
            # Equal windows lie together, so each run of them is read once.
            for first, last in set(zip(a[known].tolist(), b[known].tolist(), strict=True)):
                items.update(self.items[i] for i in np.unique(self.owners[first:last]).tolist())
        return places, items


@lru_cache(maxsize=1)
def _shared_windows(pieces: Broadcast, width: int) -> Windows:
    """Built once per Python worker, which keeps it for its next tasks."""
    return Windows(pieces.value, width)


def _judge(text: bytes, n_words: int, found: list[tuple[int, int]], items: set) -> tuple:
    if not found:
        return n_words, 0, [], [], False
    hit = np.zeros(n_words + 2, bool)
    for first, last in found:
        hit[first + 1 : last + 1] = True
    edges = np.flatnonzero(hit[1:] != hit[:-1]).tolist()
    places = [m.span() for m in WORD.finditer(text.decode())]
    spans = [{"first": places[a][0], "last": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2], strict=True)]
    n_hit = int(hit.sum())
    return n_words, n_hit, sorted(items - {None}), spans, 20 * n_hit >= n_words


def _scan(pieces, width: int, kept: list[str], finish: bool):
    types = [to_arrow_type(t) for t in RESULT.values()]

    def run(batches):
        windows = _shared_windows(pieces, width)
        for batch in batches:
            texts, before = encoded(batch.column("text")), batch.column("_found").to_pylist()
            rows = []
            for text, old in zip(texts, before, strict=True):
                words = normal_words(text)
                places, items = windows.find(words)
                if old:
                    places += [(p["first"], p["last"]) for p in old["places"]]
                    items.update(old["items"])
                found = {"places": [{"first": a, "last": b} for a, b in places], "items": list(items)} if not finish and places else None
                rows.append(_judge(text, len(words), places, items) if finish else found)
            if finish:
                columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, *RESULT])
            else:
                found = pa.array(rows, batch.schema.field("_found").type)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], [*kept, "_found"])

    return run


def scanned(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW, columns: list[str] | None = None) -> DataFrame:
    """The chosen columns of every document (default: all) and what the benchmark shares with its text.

    A window is ``width`` consecutive words of an item's text, or all words of a
    shorter one. ``n_hit`` counts the text's words inside occurrences of windows,
    ``items`` lists the items they come from, and ``spans`` the places they cover,
    in characters of the original text. A text is ``contaminated`` when at least
    one word in twenty is hit. Null and empty texts have no words and no hits;
    an item without an id still hits but is not listed. Input columns that bear
    the name of a result column are replaced.
    """
    spark = documents.sparkSession
    kept = [c for c in columns or documents.columns if c not in RESULT]
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    pieces = stored(items.mapInArrow(_pieces(width), "item string, words binary, n int").distinct(), "pieces")
    scans = 1 + (pieces.agg(F.sum("n")).first()[0] or 0) // SCAN_WORDS
    scan = F.pmod(F.xxhash64("words", "item"), F.lit(scans))
    carried = list(dict.fromkeys([*kept, "text"]))
    frame = documents.select(*carried, F.lit(None).cast(FOUND).alias("_found"))
    for i in range(scans):
        held = spark.sparkContext.broadcast([tuple(r) for r in pieces.where(scan == i).select("item", "words").collect()])
        if i < scans - 1:
            frame = stored(frame.mapInArrow(_scan(held, width, carried, False), frame.schema), "scanned")
    return frame.mapInArrow(_scan(held, width, kept, True), widened(frame.select(*kept), **RESULT))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats the benchmark, with a checksum of the items concerned."""
    found = scanned(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), columns=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")).cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
