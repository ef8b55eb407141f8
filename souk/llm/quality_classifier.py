"""A quality classifier that can be read: a generalised additive model with pairwise interactions.

Each feature is cut into bins and has a table with one addend per bin; a few
pairs of features have a table over both. The tables are learned by cyclic
boosting: in turn, every feature gets a shallow tree fitted to what the model
still has wrong, and the tree's leaves are added to its table. Scoring looks up
and adds.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from .frames import encoded, read_table, slices, widened
from .text_measures import MEASURES, measure_texts

BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, LEAVES, RATE = 150, 40, 4, 0.1
# The most labelled documents a model is fitted on: a random sample of the labels, taken by hash.
SAMPLE = 50_000
THRESHOLD = 0.7
FEATURES = (
    "log_words", "word_length", "symbols", "upper", "digits", "stops", "shouts", "line_length",
    "repeated_lines", "repeated_words", "distinct_words", "stutters",
)


def features(measures: np.ndarray) -> np.ndarray:
    """Ratios that do not depend on a text's length, besides the length itself."""
    m = {name: measures[:, i].astype(float) for i, name in enumerate(MEASURES)}
    words, chars, lines = (np.maximum(m[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([
        np.log1p(m["n_words"]), m["word_chars"] / words, m["n_symbols"] / words, m["n_upper"] / chars, m["n_digits"] / chars,
        m["n_stops"] / words, m["n_shouts"] / words, np.log1p(m["n_words"] / lines), m["n_dup_lines"] / lines,
        m["n_repeat_words"] / words, m["n_distinct_words"] / words, m["n_stutters"] / words,
    ], axis=1)


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        at = self.bins(x)
        total = self.base + self.tables[np.arange(at.shape[1]), at].sum(axis=1)
        for k, (i, j) in enumerate(self.pairs):
            total += self.pair_tables[k, _coarse(at[:, i]), _coarse(at[:, j])]
        return 1 / (1 + np.exp(-total))


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _leaves(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The addend of each bin after a tree of at most LEAVES leaves, grown by its best cuts."""
    g, h = np.cumsum(slope), np.cumsum(weight)
    worth = lambda a, b: (g[b] - (g[a - 1] if a else 0)) ** 2 / (h[b] - (h[a - 1] if a else 0) + 1)
    parts = [(0, len(slope) - 1)]
    while len(parts) < LEAVES:
        cuts = [(worth(a, c) + worth(c + 1, b) - worth(a, b), a, b, c) for a, b in parts for c in range(a, b)]
        gain, a, b, c = max(cuts, default=(0, 0, 0, 0))
        if gain <= 1e-9:
            break
        parts.remove((a, b))
        parts += [(a, c), (c + 1, b)]
    out = np.zeros(len(slope))
    for a, b in parts:
        out[a : b + 1] = (g[b] - (g[a - 1] if a else 0)) / (h[b] - (h[a - 1] if a else 0) + 1)
    return out


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit the tables; with one label only, every text gets about that label's share."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    edges = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for i in range(x.shape[1])]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((x.shape[1], BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if len(np.unique(y)) < 2:
        return model
    at = model.bins(x)
    total = np.full(len(y), model.base)

    def step(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)

    for _ in range(ROUNDS):
        for i in range(x.shape[1]):
            add = RATE * _leaves(*step(at[:, i], BINS))
            model.tables[i] += add
            total += add[at[:, i]]
    cells = {(i, j): _coarse(at[:, i]) * PAIR_BINS + _coarse(at[:, j]) for i, j in combinations(range(x.shape[1]), 2)}
    gain = {}
    for pair, cell in cells.items():
        slope, weight = step(cell, PAIR_BINS**2)
        gain[pair] = (slope**2 / (weight + 1)).sum()
    model.pairs = sorted(gain, key=gain.get, reverse=True)[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for k, pair in enumerate(model.pairs):
            slope, weight = step(cells[pair], PAIR_BINS**2)
            add = RATE * slope / (weight + 1)
            model.pair_tables[k] += add.reshape(PAIR_BINS, PAIR_BINS)
            total += add[cells[pair]]
    return model


def _featured(batches):
    for batch in batches:
        texts = encoded(batch.column("text"))
        rows = [f for a, b in slices(texts) for f in features(measure_texts(texts[a:b])).tolist()]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.list_(pa.float64()))], ["label", "x"])


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """Fit on documents with a label of 0 or 1, at most about ``sample`` of them, chosen by a hash of doc_id."""
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))
    # Broadcast: the sample's size is bounded, and the texts need no exchange.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text").mapInArrow(_featured, "label int, x array<double>").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(FEATURES))
    order = np.lexsort((*x.T, rows["label"]))
    return fit(x[order], rows["label"].to_numpy(float)[order])


def scored(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """All columns of the documents and ``score``, the probability that the text is good; null text counts as empty."""
    columns = [c for c in documents.columns if c != "score"]

    def run(batches):
        for batch in batches:
            texts = encoded(batch.column("text"))
            parts = [model.score(features(measure_texts(texts[a:b]))) for a, b in slices(texts)]
            score = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns if c in batch.schema.names), pa.array(score)], [*columns, "score"])

    kept = documents.select(*columns)
    return kept.mapInArrow(run, widened(kept, score=DoubleType()))


def held_out() -> F.Column:
    """A quarter of all documents, by a checksum of doc_id: their labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labels of three quarters of them."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = learn(documents, read_table(spark, root, "labels").where(~held_out()))

    def score_only(batches):
        for batch in batches:
            texts = encoded(batch.column("text"))
            parts = [model.score(features(measure_texts(texts[a:b]))) for a, b in slices(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(parts) if parts else np.zeros(0))], ["doc_id", "score"])

    rows = documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(score_only, "doc_id long, score double")
    return rows.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
