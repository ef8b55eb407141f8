"""Language-model scores by partial matching over bytes, beside a plain word-frequency baseline.

The model is a trie of byte contexts. A byte's probability comes from the
longest context that has been followed by it; every longer context costs an
escape, and the bytes it knows are excluded further down. All that was counted
takes part in every score: frequent byte strings have their probabilities at
hand in every task, and an exchange brings all others to their part of the trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import encoded, exchanged, packed_rows, packed_schema, partitions, read_table, slices, stored, unpacked
from .tokens import FOLDED_WORDS, mix, token_hashes

DEPTH = 6
# Every task gets all counts of strings this short. Longer contexts that end in the same SHORT bytes lie in one bucket.
SHORT = 3
# Most byte strings, and most words, that every task has at hand; all others are looked up by an exchange.
COMMON_STRINGS, COMMON_WORDS = 1 << 21, 1 << 19
FLUSH = 1 << 21
FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
START = b"\n" * (DEPTH - 1)
WORD, START_OF_TRIE, STRING = 0, 1, 2


def _tail(codes: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of each code."""
    return codes & np.uint64((1 << 8 * length) - 1)


def byte_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(code, bounds): the last DEPTH bytes at every place of the texts, each with its words single-spaced and an end mark.

    Between the texts lie start marks, which belong to none: text i has the places from bounds[i] + DEPTH - 1 to bounds[i + 1].
    """
    plain = [START + b" ".join(t.translate(FOLD).split()) + b"\n" for t in texts]
    data = np.frombuffer(START + b"".join(plain), np.uint8).astype(np.uint64)
    codes = np.zeros(len(data) - DEPTH + 1, np.uint64)
    for i in range(DEPTH):
        codes = codes << np.uint64(8) | data[i : i + len(codes)]
    return codes, np.cumsum([0, *(len(t) for t in plain)])


def _inside(bounds: np.ndarray, n: int) -> np.ndarray:
    marks = np.zeros(n, bool)
    marks[(bounds[:-1, None] + np.arange(DEPTH - 1)).ravel()] = True
    return np.flatnonzero(~marks)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once with its total."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def count_texts(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(kind, keys, counts) of the words and of the byte strings of SHORT and DEPTH bytes."""
    yield WORD, *np.unique(token_hashes(texts, FOLDED_WORDS)[0], return_counts=True)
    codes, bounds = byte_codes(texts)
    keys, counts = np.unique(codes[_inside(bounds, len(codes))], return_counts=True)
    yield START_OF_TRIE, *summed(_tail(keys, SHORT), counts)
    yield STRING, keys, counts


def _bucket(kind: int, keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(_tail(keys >> np.uint64(8), SHORT) if kind == STRING else keys) % np.uint64(buckets)).astype(np.int64)


def _count(buckets: int):
    def flush(held):
        for kind, parts in held.items():
            if parts:
                keys, counts = summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))
                columns = [None] * 6
                columns[2 * kind : 2 * kind + 2] = keys, counts
                yield packed_rows(_bucket(kind, keys, buckets), *columns)
                parts.clear()

    def run(batches):
        held: dict[int, list] = {WORD: [], START_OF_TRIE: [], STRING: []}
        size = 0
        for batch in batches:
            texts = encoded(batch.column("text"))
            for a, b in slices(texts):
                for kind, keys, counts in count_texts(texts[a:b]):
                    held[kind].append((keys, counts))
                    size += len(keys)
                if size > FLUSH:
                    yield from flush(held)
                    size = 0
        yield from flush(held)

    return run


def _total(batches):
    """Total counts, with log10(count + 0.5) of words and the log10 probabilities of the last bytes of whole strings."""
    columns = unpacked(batches, *[np.uint64, np.int64] * 3)
    for kind in (WORD, START_OF_TRIE, STRING):
        keys, counts = summed(*columns[2 * kind : 2 * kind + 2])
        if len(keys):
            logs = np.log10(counts / _followed(keys, counts)[0]) if kind == STRING else np.log10(counts + 0.5)
            yield pa.RecordBatch.from_arrays([pa.array([kind], pa.int32()), *(pa.array([x.tobytes()]) for x in (keys, counts, logs))], ["kind", "keys", "counts", "logs"])


def most_frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys with the highest counts, at most ``most`` of them, and their logs; keys of one count stay or go together."""

    def spread(batches):
        for batch in batches:
            for held in batch.column("counts").to_pylist():
                values, n = np.unique(np.frombuffer(held, np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(-values), pa.array(n)], ["value", "n"])

    # One row per different count: few, as there are many keys only where counts are small.
    spectrum = np.array(sorted(map(tuple, counts.mapInArrow(spread, "value long, n long").groupBy("value").agg(F.sum("n")).collect())), np.int64).reshape(-1, 2)
    fit = int(np.searchsorted(np.cumsum(spectrum[:, 1]), most, "right"))
    least = int(-spectrum[fit - 1, 0]) if fit else 1 << 62

    def keep(batches):
        for batch in batches:
            for keys, held, logs in zip(*(batch.column(c).to_pylist() for c in ("keys", "counts", "logs")), strict=True):
                kept = np.frombuffer(held, np.int64) >= least
                yield pa.RecordBatch.from_arrays([pa.array([np.frombuffer(x, t)[kept].tobytes()]) for x, t in ((keys, np.uint64), (logs, np.float64))], ["keys", "logs"])

    rows = counts.mapInArrow(keep, "keys binary, logs binary").collect()
    return tuple(np.frombuffer(b"".join(bytes(r[i]) for r in rows), t) for i, t in enumerate((np.uint64, np.float64)))


class Lookup:
    """A hash table from 64-bit keys to places, searched for many keys at once."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.values = np.full(1 << self.bits, -1, np.int32)
        left, at = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(left):
            free = np.flatnonzero(self.values[at] < 0)
            self.values[at[free]] = left[free]
            placed = self.values[at] == left
            self.keys[at[placed]] = keys[left[placed]]
            left, at = left[~placed], at[~placed] + 1 & (1 << self.bits) - 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key among the table's keys, or -1."""
        at = self._slot(keys)
        out = self.values[at]
        left = np.flatnonzero((self.keys[at] != keys) & (out >= 0))
        while len(left):
            at[left] = at[left] + 1 & (1 << self.bits) - 1
            out[left] = self.values[at[left]]
            left = left[(self.keys[at[left]] != keys[left]) & (out[left] >= 0)]
        return out


def _followed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of the sorted strings, what its context's counts and an escape for each known byte add up to; where contexts begin, and how many bytes each knows."""
    contexts = keys >> np.uint64(8)
    first = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]])[: len(keys)])
    known = np.diff(np.append(first, len(keys)))
    return np.repeat(np.add.reduceat(counts, first) + known if len(first) else known, known), first, known


def _find(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key among the sorted known ones, and whether it is there."""
    at = np.searchsorted(known, keys)
    return at, (np.append(known, np.uint64(0))[at] == keys) & (at < len(known))


class ContextTrie:
    """log10 probabilities of bytes after contexts, and of the escape from each context.

    It takes the counts of all strings of SHORT bytes, and those of the strings of
    DEPTH bytes from one or more whole buckets, whose bytes it can then score.
    """

    def __init__(self, short: tuple[np.ndarray, np.ndarray], whole: tuple[np.ndarray, np.ndarray]):
        seen = np.bincount(_tail(short[0], 1).astype(np.int64), short[1], 256)
        keys, chance = np.arange(256, dtype=np.uint64), (seen + 0.5) / (seen.sum() + 128)
        self.levels = [(keys, np.log10(chance), keys[:0], chance[:0])]
        for n in range(2, DEPTH + 1):
            source, shorter = short if n <= SHORT else whole, (keys, chance)
            keys, counts = summed(_tail(source[0], n), source[1])
            total, first, known = _followed(keys, counts)
            chance, escape = counts / total, np.zeros(0)
            if len(first):
                covered = np.add.reduceat(shorter[1][np.searchsorted(shorter[0], _tail(keys, n - 1))], first)
                escape = np.log10(known / total[first] / np.maximum(1 - covered, 1e-9))
            self.levels.append((keys, np.log10(chance), keys[first] >> np.uint64(8), escape))

    def score(self, codes: np.ndarray) -> np.ndarray:
        """The log10 probability of each code's last byte after the others."""
        logs, left = np.zeros(len(codes)), np.arange(len(codes))
        for n in range(DEPTH, 0, -1):
            keys, chance, contexts, escape = self.levels[n - 1]
            at, there = _find(keys, _tail(codes[left], n))
            logs[left[there]] += chance[at[there]]
            left = left[~there]
            at, there = _find(contexts, _tail(codes[left], n) >> np.uint64(8))
            logs[left[there]] += escape[at[there]]
        return logs


def _looked_up(common: tuple[Lookup, np.ndarray], keys: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """For each of n texts: how many of its keys are at hand, the sum of their logs, and its other keys."""
    lookup, logs = common
    place = lookup.find(keys)
    near = place >= 0
    rest, cuts = keys[~near], np.searchsorted(text[~near], np.arange(n + 1)).tolist()
    return np.bincount(text[near], minlength=n), np.bincount(text[near], logs[place[near]], n), [rest[i:j].tobytes() for i, j in zip(cuts, cuts[1:], strict=False)]


def _score(common_strings, common_words, n_texts: int, least_known: int):
    """Scores, and the byte strings and hashes of words that are not at hand."""

    def run(batches):
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            texts = encoded(batch.column("text"))
            for a, b in slices(texts):
                words, _, _, first, _ = token_hashes(texts[a:b], FOLDED_WORDS)
                known, base, rare_words = _looked_up(common_words.value, words, np.repeat(np.arange(b - a), np.diff(first)), b - a)
                codes, bounds = byte_codes(texts[a:b])
                codes = codes[_inside(bounds, len(codes))]
                _, score, rare_strings = _looked_up(common_strings.value, codes, np.repeat(np.arange(b - a), np.diff(bounds) - DEPTH + 1), b - a)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(np.arange(row, row + b - a)), pa.array(np.diff(first) + 1), pa.array(known + least_known),
                     pa.array(base + np.log10(n_texts + 0.5)), pa.array(score), pa.array(rare_words, pa.binary()), pa.array(rare_strings, pa.binary())],
                    ["doc_id", "row", "n_tokens", "known", "base", "score", "rare_words", "rare_strings"],
                )
                row += b - a

    return run


def _ask(kind: int, buckets: int):
    """Rare keys by bucket, with the rows that hold them."""

    def run(batches):
        for batch in batches:
            held = [np.frombuffer(x, np.uint64) for x in batch.column("rare").to_pylist()]
            keys = np.concatenate(held) if held else np.zeros(0, np.uint64)
            if len(keys):
                rows = np.repeat(batch.column("row").to_numpy(), [len(x) for x in held])
                yield packed_rows(_bucket(kind, keys, buckets), keys, rows, None, None)

    return run


def _tell(kind: int, buckets: int):
    """The counts, in the form that questions have."""

    def run(batches):
        for batch in batches:
            for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                keys = np.frombuffer(keys, np.uint64)
                yield packed_rows(_bucket(kind, keys, buckets), None, None, keys, np.frombuffer(counts, np.int64))

    return run


def _answer(weigh):
    """For each row that asked: how many of its rare keys were counted, and the sum of their logs."""

    def run(batches):
        asked, rows, keys, counts = unpacked(batches, np.uint64, np.int64, np.uint64, np.int64)
        if len(asked):
            asked, key = np.unique(asked, return_inverse=True)
            known, logs = weigh(asked, *summed(keys, counts))
            own, place = np.unique(rows, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array(np.bincount(place, known[key], len(own)).astype(np.int64)), pa.array(np.bincount(place, logs[key], len(own)))], ["row", "known", "logs"]
            )

    return run


def _weigh_words(asked: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at, there = _find(keys, asked)
    return there, np.log10(np.where(there, np.append(counts, 0)[at], 0) + 0.5)


def _weigh_strings(short):
    def weigh(asked, keys, counts):
        return _find(keys, asked)[1], ContextTrie(short.value, (keys, counts)).score(asked)

    return weigh


def language_scores(documents: DataFrame, held_out: Column) -> DataFrame:
    """Scores of every document by models learned from the rows that are not held out.

    ``score`` is the log10 probability of the text's bytes, with A-Z folded and
    words single-spaced. ``base_score`` adds up log10((c + 0.5) / (N + 0.5 (V + 1)))
    over the words and one end mark, where c counts the word, N (``train_tokens``)
    all and V the different ones in training. ``n_known`` tokens have c > 0. Null
    and empty texts consist of the end mark. Repeated rows each keep their score;
    other columns are ignored.
    """
    spark = documents.sparkSession
    buckets = partitions(spark)
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", held_out.alias("held_out"))
    train = rows.where("not held_out")
    counts = stored(exchanged(train.select("text").mapInArrow(_count(buckets), packed_schema(6)), _total, "kind int, keys binary, counts binary, logs binary"), "counts")
    words, short, strings = (counts.where(F.col("kind") == kind).drop("kind") for kind in (WORD, START_OF_TRIE, STRING))

    def sizes(batches):
        for batch in batches:
            held = [np.frombuffer(x, np.int64) for x in batch.column("counts").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([int(x.sum()) for x in held], pa.int64()), pa.array([len(x) for x in held], pa.int64())], ["n", "v"])

    n_texts = train.count()
    n, v = (x or 0 for x in words.mapInArrow(sizes, "n long, v long").agg(F.sum("n"), F.sum("v")).first())
    n, v = n + n_texts, v + (n_texts > 0)
    common_words, common_strings = (
        spark.sparkContext.broadcast((Lookup(keys), logs)) for keys, logs in (most_frequent(words, COMMON_WORDS), most_frequent(strings, COMMON_STRINGS))
    )
    held = short.select("keys", "counts").collect()
    start = spark.sparkContext.broadcast(tuple(np.frombuffer(b"".join(bytes(r[i]) for r in held), t) for i, t in enumerate((np.uint64, np.int64))))
    scored = stored(
        rows.select("doc_id", "text").mapInArrow(
            _score(common_strings, common_words, n_texts, int(n_texts > 0)),
            "doc_id long, row long, n_tokens long, known long, base double, score double, rare_words binary, rare_strings binary",
        ), "scores",
    )

    def answers(kind, rare, table, weigh):
        asked = scored.select("row", F.col(rare).alias("rare")).mapInArrow(_ask(kind, buckets), packed_schema(4))
        told = table.select("keys", "counts").mapInArrow(_tell(kind, buckets), packed_schema(4))
        return exchanged(asked.union(told), _answer(weigh), "row long, known long, logs double").withColumn("kind", F.lit(kind))

    word, string = F.col("kind") == WORD, F.col("kind") == STRING
    rest = answers(WORD, "rare_words", words, _weigh_words).union(answers(STRING, "rare_strings", strings, _weigh_strings(start))).groupBy("row").agg(
        F.sum(F.when(word, F.col("known"))).alias("k"), F.sum(F.when(word, F.col("logs"))).alias("b"), F.sum(F.when(string, F.col("logs"))).alias("s")
    )
    share = F.log10(F.lit(n + 0.5 * (v + 1)))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("k", F.lit(0))).alias("n_known"), F.lit(n).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("b", F.lit(0.0)) - F.col("n_tokens") * share).alias("base_score"),
        (F.col("score") + F.coalesce("s", F.lit(0.0))).alias("score"),
    )


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document; a fifth of them, by a checksum of doc_id, is not learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scores = language_scores(read_table(spark, root, "documents"), held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
