"""Hashes of the words or lines of many texts at once.

A token's hash is a polynomial in its bytes modulo 2**64, read off one running
sum over the whole slice, so that no Python code runs per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

CHUNK = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Splitter:
    """Where tokens end, and whether A-Z count as a-z."""

    def __init__(self, separators: bytes, fold: bool = False):
        self.ends = np.zeros(256, bool)
        self.ends[list(separators)] = True
        self.values = mix(np.arange(1, 257, dtype=np.uint64))
        if fold:
            self.values[65:91] = self.values[97:123]
        self.values[self.ends] = 0


SPACES = bytes([*range(9, 14), 32])
WORDS = Splitter(SPACES)
FOLDED_WORDS = Splitter(SPACES, fold=True)
LINES = Splitter(b"\n")


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, np.uint64), np.full(n, INVERSE, np.uint64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _chunks(data: np.ndarray, splitter: Splitter):
    """Pieces of about CHUNK bytes that end at a separator."""
    first = 0
    while first < len(data):
        last = min(first + CHUNK, len(data))
        if last < len(data):
            ends = np.flatnonzero(splitter.ends[data[first:last]])
            if len(ends):
                last = first + int(ends[-1]) + 1
            else:
                while last < len(data) and not splitter.ends[data[last]]:
                    last += 1
        yield first, last
        first = last


def token_hashes(texts: list[bytes], splitter: Splitter) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of every token in the texts joined by newlines, the texts' first tokens, and the joined bytes."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    hashes, starts, ends = [], [], []
    for first, last in _chunks(data, splitter):
        part = data[first:last]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~splitter.ends[part]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        a, b = edges[::2], edges[1::2]
        if len(a):
            size = CHUNK if len(part) <= CHUNK else 1 << int(len(part)).bit_length()
            up, down = _powers(size)
            sums = np.add.reduceat(splitter.values[part] * up[: len(part)], a)
            hashes.append(mix(sums * down[a]))
            starts.append(a + first)
            ends.append(b + first)
    empty = np.zeros(0, np.int64)
    hashes = np.concatenate(hashes) if hashes else empty.astype(np.uint64)
    starts, ends = (np.concatenate(x) if x else empty for x in (starts, ends))
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=bounds[1:])
    return hashes, starts, ends, np.searchsorted(starts, bounds), data
