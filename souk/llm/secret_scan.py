"""Secrets in texts: patterns for known forms, and a convolutional network for the rest.

Patterns find assignments to names such as ``token``, access keys and long hex
strings. Any other long string of letters and digits is a candidate, too. The
network reads the characters of every candidate and of what surrounds it; its
scores are calibrated, and the threshold keeps a stated share of known secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from hashlib import sha256
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .frames import read_table, widened

# Known forms of secrets. Of an assignment, the second group counts.
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "other")
LEAST_ASSIGNED = 12
# Other candidates: long, with letters and digits.
LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MIXED = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])")

# Characters that the network sees: before a candidate, its first and last ones, and after it.
BEFORE, FIRST, LAST, AFTER = 20, 28, 8, 8
WIDTH, FILTERS = 5, 24
SYMBOLS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0 '=-_/+."
OTHER, NONE, CODES = len(SYMBOLS), len(SYMBOLS) + 1, len(SYMBOLS) + 2
ALIKE = str.maketrans({**dict.fromkeys("123456789", "0"), '"': "'", ":": "=", "\n": " ", "\t": " "})
# Share of known secrets that the threshold lets through.
RECALL = 0.95
FINDING = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("score", "double")


class Finding(NamedTuple):
    """A candidate with its surroundings, and whether it is a secret."""

    before: str
    value: str
    after: str
    secret: bool


class Network(NamedTuple):
    """One layer of convolutions, pooled over what is before the candidate and over the rest, and one output."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    threshold: float


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known forms, in order; each kind by itself does not overlap."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_ASSIGNED]
    found += [(m.start(), kind, m.end()) for kind, form in ((1, ACCESS), (2, HEX)) for m in form.finditer(text)]
    return sorted(found)


def other_candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Further long strings of letters and digits that touch no known form."""
    found, i = [], 0
    ends = np.maximum.accumulate([end for *_, end in known]).tolist() if known else []
    for m in LONG.finditer(text):
        while i < len(known) and ends[i] <= m.start():
            i += 1
        if (i == len(known) or known[i][0] >= m.end()) and MIXED.match(m[0]):
            found.append((m.start(), 3, m.end()))
    return found


def _codes(before: str, value: str, after: str) -> list[int]:
    last = value[max(FIRST, len(value) - LAST) :]
    parts = ((before[-BEFORE:], BEFORE, True), (value[:FIRST], FIRST, False), (last, LAST, False), (after[:AFTER], AFTER, False))
    out = []
    for text, size, right in parts:
        codes = [c if c >= 0 else OTHER for c in map(SYMBOLS.find, text.translate(ALIKE))]
        pad = [NONE] * (size - len(codes))
        out += pad + codes if right else codes + pad
    return out


def _layers(codes: np.ndarray, net: Network):
    """Windows of characters, what the filters make of them, and the pooled values."""
    seen = np.lib.stride_tricks.sliding_window_view(np.eye(CODES, dtype=np.float32)[codes], WIDTH, axis=1)
    seen = seen.reshape(len(codes), codes.shape[1] - WIDTH + 1, CODES * WIDTH)
    made = np.maximum(seen @ net.filters + net.bias, 0)
    cut = BEFORE - WIDTH + 1
    pooled = np.concatenate([made[:, :cut].max(axis=1), made[:, cut:].max(axis=1), made[:, cut:].mean(axis=1), np.ones((len(codes), 1), np.float32)], axis=1)
    return seen, made, pooled


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def scores(codes: list[list[int]], net: Network) -> np.ndarray:
    """The calibrated probability that each candidate is a secret, rounded so that it does not depend on its batch."""
    parts = [_layers(np.array(codes[i : i + 512]), net)[2] @ net.weights for i in range(0, len(codes), 512)]
    return np.round(_sigmoid(np.concatenate([np.zeros(0), *parts]) * net.scale[0] + net.scale[1]), 4)


def _slopes(codes: np.ndarray, secret: np.ndarray, net: Network) -> list[np.ndarray]:
    """How the loss changes with the filters, their bias and the output's weights."""
    seen, made, pooled = _layers(codes, net)
    error = (_sigmoid(pooled @ net.weights) - secret).astype(np.float32) / len(secret)
    back, cut, rows = np.zeros_like(made), BEFORE - WIDTH + 1, np.arange(len(codes))[:, None]
    of_pool = error[:, None] * net.weights[:-1]
    for part, first, last in ((0, 0, cut), (1, cut, made.shape[1])):
        back[rows, made[:, first:last].argmax(axis=1) + first, np.arange(FILTERS)] += of_pool[:, part * FILTERS : (part + 1) * FILTERS]
    back[:, cut:] += (of_pool[:, 2 * FILTERS :] / (made.shape[1] - cut))[:, None]
    back *= made > 0
    flat = back.reshape(-1, FILTERS)
    return [seen.reshape(len(flat), -1).T @ flat, flat.sum(axis=0), pooled.T @ error]


def train(findings: Iterable[Finding], recall: float = RECALL, passes: int = 8, seed: int = 1) -> Network:
    """Learns from labelled findings, which should be mixed; a fourth of them sets scale and threshold.

    They are held on the driver and should be a bounded sample of some thousands.
    """
    findings = list(findings)
    codes = np.array([_codes(f.before, f.value, f.after) for f in findings])
    secret = np.array([f.secret for f in findings], np.float32)
    rng, split = np.random.default_rng(seed), len(findings) * 3 // 4
    weights = [rng.normal(0, 0.1, (CODES * WIDTH, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.1, 3 * FILTERS + 1)]
    weights = [w.astype(np.float32) for w in weights]
    mean, spread = ([np.zeros_like(w) for w in weights] for _ in range(2))
    plain, step = (np.array([1.0, 0.0]), 0.5), 0
    for _ in range(passes):
        for rows in np.array_split(rng.permutation(split), max(1, split // 128)):
            step += 1
            for i, slope in enumerate(_slopes(codes[rows], secret[rows], Network(*weights, *plain))):
                mean[i] += 0.1 * (slope - mean[i])
                spread[i] += 0.001 * (slope**2 - spread[i])
                weights[i] -= 0.003 * mean[i] / (1 - 0.9**step) / (np.sqrt(spread[i] / (1 - 0.999**step)) + 1e-8)
    kept, truth = codes[split:], secret[split:]
    raw = _layers(kept, Network(*weights, *plain))[2] @ weights[2]
    scale, x = np.array([1.0, 0.0]), np.stack([raw, np.ones(len(raw))])
    # Targets short of 0 and 1 keep the curve from growing ever steeper where both kinds are told apart without fault.
    aim = np.where(truth == 1, 1 - 1 / (truth.sum() + 2), 1 / ((1 - truth).sum() + 2))
    for _ in range(30):  # Newton's method for a logistic curve through the held-back findings
        p = _sigmoid(raw * scale[0] + scale[1])
        scale -= np.linalg.solve((x * (p * (1 - p))) @ x.T + np.eye(2), x @ (p - aim) + (scale - [1, 0]))
    calibrated = _sigmoid(raw * scale[0] + scale[1])
    # Where more than the stated share is at least as likely secret as not, even odds decide.
    return Network(*weights, scale, min(0.5, float(np.quantile(calibrated[truth == 1], 1 - recall))))


def made_up_findings(n: int, seed: int) -> list[Finding]:
    """Labelled findings that are all made up: random strings in the forms of credentials, and harmless ones that look alike."""
    rng = Random(seed)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"

    def some(letters: str, least: int, most: int | None = None) -> str:
        return "".join(rng.choices(letters, k=rng.randint(least, most or least)))

    def words(count: int, between: str) -> str:
        return between.join("".join(some("bcdfglmnprst", 1) + some("aeiou", 1) for _ in range(rng.randint(1, 4))) for _ in range(count))

    every = lower + upper + digits
    secrets = [
        (["key=", 'auth: "', "Bearer ", "pwd = ", "credentials: ", "export KEY="], lambda: some(every, 20, 64)),
        (["", "key: ", "use "], lambda: rng.choice(["sk-", "ghp_", "xoxb-", "pk_live_", "glpat-"]) + some(every, 20, 44)),
        (["Authorization: ", "jwt=", ""], lambda: "eyJ" + some(every + "_-", 30, 80)),
        (["private ", "secretkey ", "aws "], lambda: some(every + "/+", 40)),
        (["key ", "psk=", "auth="], lambda: some(every, 32) + "=="),
    ]
    harmless = [
        (["integrity=sha512-", "etag ", "checksum ", "image/png;base64,", "digest: "], lambda: some(every, 20, 64)),
        (["id ", "uuid=", "", "session "], lambda: "-".join(some("0123456789abcdef", k) for k in (8, 4, 4, 4, 12))),
        (["see ", "file ", "/", ""], lambda: words(4, "-") + "-" + some(digits, 4)),
        (["call ", "", "def "], lambda: words(4, "_") + some(digits, 1)),
        (["new ", ""], lambda: words(4, " ").title().replace(" ", "") + some(digits, 2)),
        (["on ", "at "], lambda: f"2024-0{some('123456789', 1)}-1{some(digits, 1)}T1{some(digits, 1)}-00-00"),
        (["", "tel ", "no. "], lambda: some(digits, 3) + "-" + some(digits, 4) + "-" + some(digits, 6) + some(upper, 1)),
        (["key=", "auth ", ""], lambda: some("xX", 1) * rng.randint(12, 30) + "0000"),
        (["path ", "url "], lambda: words(5, "/") + "/" + some(digits, 3)),
    ]
    out = []
    for i in range(n):
        names, make = rng.choice(secrets if i % 2 else harmless)
        out.append(Finding(f"{words(5, ' ')} {rng.choice(names)}", make(), rng.choice([" ", '" ', "\n", ". ", ""]) + words(5, " "), bool(i % 2)))
    return out


def _scan(net, kept: list[str]):
    def run(batches):
        for batch in batches:
            spans, codes = [], []
            for text in batch.column("text").to_pylist():
                known = base_spans(text or "")
                spans.append(sorted(known + other_candidates(text or "", known)))
                codes += [_codes(text[max(0, a - BEFORE) : a], text[a:b], text[b : b + AFTER]) for a, _, b in spans[-1]]
            chances, rows = iter(scores(codes, net.value).tolist()), []
            for found in spans:
                judged = [(a, kind, b, next(chances)) for a, kind, b in found]
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "score": p} for a, k, b, p in judged if k < 3 or p >= net.value.threshold])
            secrets = pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), secrets], [*kept, "secrets"])

    return run


def with_secrets(documents: DataFrame, net: Network, columns: list[str] | None = None) -> DataFrame:
    """The chosen columns of every document (default: all) and ``secrets``, an array of (kind, start, end, score).

    Places count code points, ends are exclusive. Known forms are always listed,
    other candidates from the network's threshold. Null and empty texts have no
    secrets, repeated rows have theirs each, and an input column ``secrets`` is replaced.
    """
    kept = [c for c in columns or documents.columns if c != "secrets"]
    net = documents.sparkSession.sparkContext.broadcast(net)
    read = documents.select(*dict.fromkeys([*kept, "text"]))
    return read.mapInArrow(_scan(net, kept), widened(documents.select(*kept), secrets=T.ArrayType(FINDING)))


def _digest(batches):
    for batch in batches:
        rows = []
        for found in batch.column("secrets").to_pylist():
            written = [(f["kind"], f"{f['kind']}:{f['start']}:{f['end']}") for f in found]
            counts = [sum(k == kind for k, _ in written) for kind in KINDS[:3]]
            rows.append((*counts, sha256(",".join(w for k, w in written if k != "other").encode()).hexdigest(), ",".join(w for _, w in written)))
        columns = [pa.array([r[i] for r in rows], pa.int64() if i < 3 else pa.string()) for i in range(5)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *columns], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets, by a network trained on made-up findings."""
    found = with_secrets(read_table(spark, root, "documents"), train(made_up_findings(6000, seed=1)), ["doc_id"])
    return found.mapInArrow(_digest, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
