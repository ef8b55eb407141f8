"""Counts over whole texts that quality rules and the quality classifier judge by."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .frames import encoded, slices
from .tokens import LINES, SPACES, WORDS, mix, token_hashes

WINDOW = 5
CHARACTERS = {
    "word_chars": [b for b in range(256) if b not in SPACES and not 0x80 <= b < 0xC0],  # first bytes of code points
    "n_symbols": list(b"#*$%&|<>"),
    "n_upper": list(range(65, 91)),
    "n_lower": list(range(97, 123)),
    "n_digits": list(range(48, 58)),
    "n_stops": list(b".,;:?"),
    "n_shouts": list(b"!"),
}
MEASURES = ["n_words", *CHARACTERS, "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_stutters"]
SCHEMA = ", ".join(f"{name} long" for name in MEASURES)


def _distinct(keys: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """How many different keys each owner has, and which entries have a key that their owner holds more than once."""
    _, first, inverse, counts = np.unique(
        mix(keys + mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True, return_inverse=True, return_counts=True
    )
    return np.bincount(owner[first], minlength=n), counts[inverse] > 1


def measure_texts(texts: list[bytes]) -> np.ndarray:
    """One row of MEASURES for each text."""
    n = len(texts)
    out = np.zeros((n, len(MEASURES)), np.int64)
    column = {name: out[:, i] for i, name in enumerate(MEASURES)}
    histogram = np.stack([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts])
    for name, characters in CHARACTERS.items():
        column[name][:] = histogram[:, characters].sum(axis=1)

    words, starts, _, first, _ = token_hashes(texts, WORDS)
    owner = np.repeat(np.arange(n), np.diff(first))
    column["n_words"][:] = np.diff(first)
    column["n_distinct_words"][:] = _distinct(words, owner, n)[0]
    column["n_stutters"][:] = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
    if len(words) >= WINDOW:
        last = len(words) - WINDOW + 1
        windows = np.zeros(last, np.uint64)
        for i in range(WINDOW):
            windows += mix(words[i : i + last] + np.uint64(i + 1))
        inside = np.flatnonzero(owner[:last] == owner[WINDOW - 1 :])
        repeated = inside[_distinct(windows[inside], owner[inside], n)[1]]
        covered = np.zeros(len(words), bool)
        for i in range(WINDOW):
            covered[repeated + i] = True
        column["n_repeat_words"][:] = np.bincount(owner[covered], minlength=n)

    lines, line_starts, line_ends, first, _ = token_hashes(texts, LINES)
    owner = np.repeat(np.arange(n), np.diff(first))
    filled = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    lines, owner = lines[filled], owner[filled]
    column["n_lines"][:] = np.bincount(owner, minlength=n)
    column["n_dup_lines"][:] = column["n_lines"] - _distinct(lines, owner, n)[0]
    return out


def _measure(batches):
    for batch in batches:
        texts = encoded(batch.column("text"))
        parts = [measure_texts(texts[a:b]) for a, b in slices(texts)]
        rows = np.concatenate(parts) if parts else np.zeros((0, len(MEASURES)), np.int64)
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(c) for c in rows.T.copy())], [*kept, *MEASURES])


def measured(documents: DataFrame) -> DataFrame:
    """doc_id and MEASURES of every document; null text counts as empty.

    Words end at ASCII white space. ``word_chars`` counts code points in words,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words inside five-word windows that the text holds more
    than once. ``n_stutters`` counts words equal to the one before.
    """
    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(_measure, f"doc_id long, {SCHEMA}")
