"""Aligning two tokenizers: which tokens of one cover the same bytes as which of the other.

Tokens of both end together at some bytes; the tokens between two such places
form a group. Any range of bytes is a fragment: what lies before its first
common end is open, as is what follows its last, and between them all groups are
closed. Joining two neighbouring fragments closes the group at their seam, and it
does not matter which neighbours are joined first. So a very long text is cut into
ranges that many tasks align, and the fragments are joined in a tree.
"""

from __future__ import annotations

import os
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import exchanged, expanded, opened, packed_rows, packed_schema, partitions, read_table, squeezed, stored
from .packing import Encoder, byte_tokens

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Longer texts are cut into ranges of so many bytes, and one task joins so many of them.
RANGE, JOINED = 1 << 18, 8
# Words whose alignment a task remembers at most.
REMEMBERED = 1 << 18
# Pairs with more than this share of all (document, pair) entries are looked up in a broadcast table of at most as many pairs.
FREQUENT_SHARE = 1 << 19
# A pair of ids is one number.
SIDE = np.uint32(1 << 15)
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Tokens(NamedTuple):
    """Ids of both tokenizers, and the byte that each token ends before."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*map(np.concatenate, zip(self, other, strict=True)))

    def between(self, first: int, last: int) -> Tokens:
        """Tokens that end after byte ``first`` and not after ``last``."""
        out = []
        for ids, ends in (self[:2], self[2:]):
            lo, hi = np.searchsorted(ends, [first, last], "right")
            out += [ids[lo:hi], ends[lo:hi]]
        return Tokens(*out)


NO_TOKENS = Tokens(*[np.zeros(0, np.int64)] * 4)


class Fragment(NamedTuple):
    """The alignment of a range of bytes; without a common end, all its tokens are in ``head``."""

    cut: bool
    head: Tokens
    groups: bytes
    pairs: np.ndarray
    tail: Tokens


class Tokenizers:
    """A byte-level tokenizer and one of pieces, read from the files of a folder."""

    def __init__(self, folder: str):
        path = os.path.join(folder, BYTE_LEVEL)
        self.a, self.b = Encoder(path), sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        held = byte_tokens(path)
        self.a_sizes = np.zeros(max(held.values()) + 1, np.int64)
        self.a_sizes[[*held.values()]] = [len(t) for t in held]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        if any(b" " in t.lstrip(b" ") for t in self.b_bytes):
            raise ValueError("a piece crosses the end of a word")

    def tokens(self, text: str | None) -> Tokens:
        """Tokens of a text after one space; none if the tokenizers do not give back its bytes."""
        data = b" " + (text or "").encode()
        if not text:
            return NO_TOKENS
        b = self.b.encode(text)
        if b"".join(map(self.b_bytes.__getitem__, b)) != data:
            return NO_TOKENS
        a, b = self.a.encode(" " + text).astype(np.int64), np.array(b)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        return Tokens(a, a_ends, b, b_ends) if a_ends[-1] == len(data) else NO_TOKENS


def _decimals(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers below ``n`` in decimal, each with room for a separator, end to end; their places and sizes."""
    texts = [b"%d," % i for i in range(n)]
    sizes = np.array([len(t) for t in texts])
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes


DECIMALS = _decimals(1 << 16)


def common_ends(t: Tokens) -> np.ndarray:
    return np.intersect1d(t.a_ends, t.b_ends, assume_unique=True)


def closed_groups(t: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Written groups, the end of each token in that text, and all linked pairs; the last tokens must end together.

    Where any token ends, one of each side covers the bytes before: these are the links.
    """
    ends = np.union1d(t.a_ends, t.b_ends)
    pairs = t.a[np.searchsorted(t.a_ends, ends)].astype(np.uint32) * SIDE + t.b[np.searchsorted(t.b_ends, ends)].astype(np.uint32)
    common = common_ends(t)
    side = np.concatenate([2 * np.searchsorted(common, t.a_ends), 2 * np.searchsorted(common, t.b_ends) + 1])
    order = np.argsort(side, kind="stable")
    ids, side = np.concatenate([t.a, t.b])[order], side[order]
    digits, places, sizes = DECIMALS
    at = np.cumsum(sizes[ids])
    text = digits[np.arange(at[-1] if len(at) else 0) + np.repeat(places[ids] - at + sizes[ids], sizes[ids])]
    last = np.flatnonzero(np.append(side[1:] != side[:-1], True)[: len(side)])
    text[at[last] - 1] = np.where(side[last] % 2, ord(";"), ord("|"))
    return text, at, pairs


def fragment(t: Tokens) -> Fragment:
    common = common_ends(t)
    if not len(common):
        return Fragment(False, t, b"", np.zeros(0, np.uint32), NO_TOKENS)
    first, last = int(common[0]), int(common[-1])
    text, _, pairs = closed_groups(t.between(first, last))
    return Fragment(True, t.between(-1, first), text.tobytes(), pairs, t.between(last, 1 << 62))


def joined(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    if not x.cut:
        return Fragment(y.cut, x.head + y.head, y.groups, y.pairs, y.tail)
    if not y.cut:
        return x._replace(tail=x.tail + y.head)
    text, _, pairs = closed_groups(x.tail + y.head)
    return Fragment(True, x.head, x.groups + text.tobytes() + y.groups, np.concatenate([x.pairs, pairs, y.pairs]), y.tail)


TOKENS = "array<long>"
FRAGMENT = ", ".join(["row long, doc_id long, part long, n_a long, n_b long, cut boolean, groups binary, pairs binary", *(
    f"{side}_{c} {TOKENS}" for side in ("head", "tail") for c in Tokens._fields)])


def _written(f: Fragment) -> dict:
    tokens = {f"{side}_{c}": v for side in ("head", "tail") for c, v in getattr(f, side)._asdict().items()}
    return {"cut": f.cut, "groups": f.groups, "pairs": f.pairs.tobytes(), **tokens}


def _join_parts(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("part")

    def read(r, side):
        return Tokens(*(np.asarray(getattr(r, f"{side}_{c}"), np.int64) for c in Tokens._fields))

    whole = reduce(joined, (Fragment(r.cut, read(r, "head"), r.groups, np.frombuffer(r.pairs, np.uint32), read(r, "tail")) for r in rows.itertuples()))
    first = rows.iloc[0]
    return pd.DataFrame([{
        "row": first["row"], "doc_id": first["doc_id"], "part": first["part"] // JOINED, "n_a": rows["n_a"].sum(), "n_b": rows["n_b"].sum(), **_written(whole)}])


def _align_parts(batches):
    """The fragment of every range of a long text."""
    for batch in batches:
        for r in batch.to_pylist():
            t = Tokens(*(expanded(r[c], np.int64) if r[c] else np.zeros(0, np.int64) for c in Tokens._fields))
            out = {"row": r["row"], "doc_id": r["doc_id"], "part": r["part"], "n_a": len(t.a), "n_b": len(t.b), **_written(fragment(t))}
            yield pa.RecordBatch.from_pandas(pd.DataFrame([out]), preserve_index=False)


ALIGNED = ", ".join(["row long, doc_id long", *(f"{c} long" for c in COUNTS), "groups_sha256 string, pairs binary"])
ALIGNED_COLUMNS = ["row", "doc_id", *COUNTS, "groups_sha256", "pairs"]


def _finished(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of ALIGNED from (row, doc_id, n_a, n_b, written groups, pairs)."""
    out = [(row, doc, a, b, g.count(b";"), len(p), sha256(g[:-1]).hexdigest() if a else "", np.sort(p).tobytes()) for row, doc, a, b, g, p in rows]
    types = [pa.int64()] * 6 + [pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], ALIGNED_COLUMNS)


def _close(batches):
    """A whole text has no open ends: its head is the first group."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            text, _, pairs = closed_groups(Tokens(*(np.array(r[f"head_{c}"], np.int64) for c in Tokens._fields)))
            rows.append((r["row"], r["doc_id"], r["n_a"], r["n_b"], text.tobytes() + r["groups"], np.concatenate([pairs, np.frombuffer(r["pairs"], np.uint32)])))
        yield _finished(rows)


PART = ", ".join(["part long", *(f"{c} binary" for c in Tokens._fields)])


class Whole(NamedTuple):
    """The alignment of a text without open ends: numbers of tokens, written groups and linked pairs."""

    n_a: int
    n_b: int
    groups: bytes
    pairs: bytes


def align_all(texts: list[str], tokenizers: Tokenizers) -> list[Whole]:
    """The alignment of each text. They are read as one, so no token may cross from one to the next (see ``words``)."""
    t = tokenizers.tokens(" ".join(texts))
    if not len(t.a):  # one of them is not given back exactly: look for it
        half = len(texts) // 2
        return align_all(texts[:half], tokenizers) + align_all(texts[half:], tokenizers) if half else [Whole(0, 0, b"", b"")] * len(texts)
    bounds = np.cumsum([0, *(len(text.encode()) + 1 for text in texts)])
    a, b = (np.searchsorted(ends, bounds, "right") for ends in (t.a_ends, t.b_ends))
    written, letters, pairs = closed_groups(t)
    written, pairs = written.tobytes(), pairs.tobytes()
    # Every text ends with a group, so each has its own part of the written groups, and of the links.
    letters = np.append(0, letters)[a + b].tolist()
    links = (4 * np.searchsorted(np.union1d(t.a_ends, t.b_ends), bounds, "right")).tolist()
    sizes = zip(np.diff(a).tolist(), np.diff(b).tolist(), strict=True)
    return [Whole(*n, written[letters[i] : letters[i + 1]], pairs[links[i] : links[i + 1]]) for i, n in enumerate(sizes)]


def words(text: str) -> list[str]:
    """Parts of a text that tokens of neither side cross, each without the one space before it.

    They end before a space that follows a character other than white space.
    """
    parts = text.split(" ")
    if "" not in parts and not any(map(str.isspace, {p[-1] for p in parts})):
        return parts
    out, open_end = [], False
    for part in parts:
        if open_end:
            out[-1] += " " + part
        else:
            out.append(part)
        open_end = not part or part[-1].isspace()
    if open_end and len(out) > 1:
        last = out.pop()
        out[-1] += " " + last
    return out


class Aligner:
    """Aligns texts word by word and remembers the alignment of words; all groups are closed between them."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers, self.known = tokenizers, {}

    def align(self, texts: list[str | None]) -> list[Whole]:
        parts = [words(t) if t else [] for t in texts]
        new = {w for p in parts for w in p if w not in self.known}
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, {w for p in parts for w in p}
        # White space at the end of a text would join that before the next word.
        apart = [w for w in new if not w or w[-1].isspace()]
        new = list(new.difference(apart))
        self.known.update(zip(new, align_all(new, self.tokenizers), strict=True))
        self.known.update((w, align_all([w], self.tokenizers)[0]) for w in apart)
        out = []
        for part in parts:
            a, b, groups, pairs = zip(*map(self.known.__getitem__, part), strict=True) if part else ((), (), (), ())
            # A word without tokens is not given back exactly, and so the text is not either.
            out.append(Whole(sum(a), sum(b), b"".join(groups), b"".join(pairs)) if all(a) else Whole(0, 0, b"", b""))
        return out


def _tokenize(folder: str):
    """Aligns texts; of very long ones, writes the tokens that end in each range."""
    def run(batches):
        tokenizers, row = Tokenizers(folder), TaskContext.get().partitionId() << 36
        aligner = Aligner(tokenizers)
        names = [*ALIGNED_COLUMNS, "part", *Tokens._fields]
        for batch in batches:
            for at in range(0, len(batch), 512):
                docs, texts = (batch.column(c).slice(at, 512).to_pylist() for c in ("doc_id", "text"))
                long = {i for i, t in enumerate(texts) if t and len(t) > RANGE}
                found = aligner.align([None if i in long else t for i, t in enumerate(texts)])
                done = _finished([(row + i, docs[i], f.n_a, f.n_b, f.groups, np.frombuffer(f.pairs, np.uint32)) for i, f in enumerate(found) if i not in long])
                yield pa.RecordBatch.from_arrays([*done.columns, pa.nulls(len(done), pa.int64()), *[pa.nulls(len(done), pa.binary())] * 4], names)
                for i in sorted(long):
                    t = tokenizers.tokens(texts[i])
                    last = int(t.a_ends[-1]) if len(t.a) else 1
                    pieces = [(p, *map(squeezed, t.between(p * RANGE, (p + 1) * RANGE))) for p in range(-(-last // RANGE))]
                    columns = [pa.array([p[c] for p in pieces], pa.binary() if c else pa.int64()) for c in range(5)]
                    keys = [pa.array([k] * len(pieces), pa.int64()) for k in (row + i, docs[i])]
                    yield pa.RecordBatch.from_arrays([*keys, *(pa.nulls(len(pieces), c.type) for c in done.columns[2:]), *columns], names)
                row += len(texts)

    return run


def aligned(documents: DataFrame, folder: str) -> DataFrame:
    """Every document's numbers of tokens, groups and links, a digest of its groups, and its linked id pairs.

    ``folder`` holds both tokenizer files and must be readable by every executor.
    ``pairs`` holds a 32-bit number per link, sorted. Texts that are null, empty, or
    not given back exactly by a tokenizer have no tokens. Repeated rows each have a
    result, and a ``row`` of their own; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(texts.mapInArrow(_tokenize(folder), f"{ALIGNED}, {PART}"), "aligned")
    long = found.where("part is not null").select("row", "doc_id", "part", *Tokens._fields)
    most = long.agg(F.max("part")).first()[0]
    done = found.where("part is null").drop("part", *Tokens._fields)
    if most is None:
        return done
    fragments = stored(long.repartition(partitions(documents.sparkSession), "row", "part").mapInArrow(_align_parts, FRAGMENT), "fragments")
    while most:
        fragments = stored(fragments.groupBy("row", F.expr(f"part div {JOINED}")).applyInPandas(_join_parts, FRAGMENT), "fragments")
        most //= JOINED
    return done.unionByName(fragments.mapInArrow(_close, ALIGNED))


def _distinct_pairs(batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place in the batch, pair, times linked) of the different pairs of each document."""
    held = [np.frombuffer(p, np.uint32) for p in batch.column("pairs").to_pylist()]
    owner = np.repeat(np.arange(len(held), dtype=np.uint64), [len(p) for p in held])
    pairs = np.concatenate([np.zeros(0, np.uint32), *held])
    new = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1])])[: len(pairs)])
    return owner[new].astype(np.int64), pairs[new], np.diff(np.append(new, len(pairs)))


def _count_pairs(buckets: int):
    def run(batches):
        for batch in batches:
            pairs, counts = np.unique(_distinct_pairs(batch)[1], return_counts=True)
            yield packed_rows((pairs % buckets).astype(np.int64), pairs, counts, pack=squeezed)

    return run


def _totals(buckets: int):
    """How many documents link each pair."""
    def run(batches):
        pairs, counts = opened(batches, np.uint32, np.int64)
        keys, at = np.unique(pairs, return_inverse=True)
        yield packed_rows((keys % buckets).astype(np.int64), keys, np.bincount(at, counts, len(keys)).astype(np.int64), pack=squeezed)

    return run


def _best(batches):
    """The highest count among the pairs of each first id."""
    for batch in batches:
        pairs, counts = opened([batch], np.uint32, np.int64)
        order = np.lexsort((-counts, pairs // SIDE))
        ids, first = np.unique(pairs[order] // SIDE, return_index=True)
        yield pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int64)), pa.array(counts[order[first]])], ["a", "n"])


def _above(least: int):
    def run(batches):
        for batch in batches:
            pairs, counts = opened([batch], np.uint32, np.int64)
            kept = counts > least
            yield pa.RecordBatch.from_arrays([pa.array(pairs[kept].astype(np.int64)), pa.array(counts[kept])], ["pair", "n"])

    return run


def _known(pairs: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs the table has, and their counts (0 for others)."""
    keys, counts = table
    at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
    found = keys[at] == pairs
    return found, np.where(found, counts[at], 0)


def _sums(owner: np.ndarray, n: int, pairs: np.ndarray, times: np.ndarray, counts: np.ndarray, best: np.ndarray) -> list[np.ndarray]:
    """Per owner: its links with the best count of their first id, and the counts of all its links."""
    is_best = (counts > 0) & (counts == best[pairs // SIDE])
    out = [np.zeros(n, np.int64) for _ in range(2)]
    for total, values in zip(out, (times * is_best, times * counts), strict=True):
        np.add.at(total, owner, values)
    return out


def _score(frequent, best):
    """Sums over the links whose pairs are frequent."""
    kept = ["row", "doc_id", *COUNTS, "groups_sha256"]

    def run(batches):
        for batch in batches:
            owner, pairs, times = _distinct_pairs(batch)
            sums = _sums(owner, len(batch), pairs, times, _known(pairs, frequent.value)[1], best.value)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums)], [*kept, "n_best", "count_sum"])

    return run


def _ask(frequent, buckets: int):
    """Links whose pairs are not frequent go to where those were counted."""
    def run(batches):
        for batch in batches:
            owner, pairs, times = _distinct_pairs(batch)
            rare = ~_known(pairs, frequent.value)[0]
            rows = batch.column("row").to_numpy()[owner[rare]]
            yield packed_rows((pairs[rare] % buckets).astype(np.int64), None, None, pairs[rare], rows, times[rare], pack=squeezed)

    return run


def _answer(best, buckets: int):
    def run(batches):
        keys, counts, pairs, rows, times = opened(batches, np.uint32, np.int64, np.uint32, np.int64, np.int64)
        if len(pairs):
            names, owner = np.unique(rows, return_inverse=True)
            sums = _sums(owner, len(names), pairs, times, _known(pairs, (keys, counts))[1], best.value)
            yield packed_rows(names % buckets, names, *sums, pack=squeezed)

    return run


def _add_answers(batches):
    rows, *sums = opened(batches, np.int64, np.int64, np.int64)
    names, owner = np.unique(rows, return_inverse=True)
    out = [np.zeros(len(names), np.int64) for _ in sums]
    for total, values in zip(out, sums, strict=True):
        np.add.at(total, owner, values)
    yield pa.RecordBatch.from_arrays([pa.array(names), *map(pa.array, out)], ["row", "more_best", "more_sum"])


def with_link_counts(found: DataFrame, ids: int) -> DataFrame:
    """Documents from ``aligned`` with ``n_best`` and ``count_sum``.

    A pair counts as often as there are documents that link it. ``count_sum`` adds
    the counts of all links of a document, and ``n_best`` is how many of them have
    the highest count of their first id, of which there are ``ids``. Frequent pairs
    are looked up in a table of bounded size, the rest where they were counted.
    """
    spark, buckets = found.sparkSession, partitions(found.sparkSession)
    totals = stored(exchanged(found.mapInArrow(_count_pairs(buckets), packed_schema(2)), _totals(buckets), packed_schema(2)), "pairs")
    links = found.agg(F.sum("n_links")).first()[0] or 0
    rows = sorted(map(tuple, totals.mapInArrow(_above(links // FREQUENT_SHARE), "pair long, n long").collect()))
    keys, counts = np.array([*rows, ((1 << 32) - 1, 0)], np.int64).T
    frequent = spark.sparkContext.broadcast((keys.astype(np.uint32), counts))
    best = np.zeros(ids, np.int64)
    for a, n in totals.mapInArrow(_best, "a long, n long").groupBy("a").agg(F.max("n")).collect():
        best[a] = n
    best = spark.sparkContext.broadcast(best)

    none = [F.lit(b"").alias(f"c{i}") for i in range(2, 5)]
    asked = totals.select("bucket", "c0", "c1", *none).union(found.mapInArrow(_ask(frequent, buckets), packed_schema(5)))
    answers = exchanged(exchanged(asked, _answer(best, buckets), packed_schema(3)), _add_answers, "row long, more_best long, more_sum long")
    schema = ", ".join(["row long, doc_id long", *(f"{c} long" for c in COUNTS), "groups_sha256 string, n_best long, count_sum long"])
    return found.mapInArrow(_score(frequent, best), schema).join(answers, "row", "left").select(
        "doc_id", *COUNTS, "groups_sha256",
        *((F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("n_best", "more_best"), ("count_sum", "more_sum"))))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of one of pieces cover each other, in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return with_link_counts(aligned(read_table(spark, root, "documents"), folder), len(Tokenizers(folder).a_sizes))
