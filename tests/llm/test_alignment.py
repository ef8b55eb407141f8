"""Alignment of two tokenizers against one computed byte by byte, and fragments joined in any order."""

import os
from collections import Counter, defaultdict
from functools import reduce
from hashlib import sha256

import numpy as np
import pytest

from souk.llm import alignment

rng = np.random.default_rng(3)
FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = ["the", "naïve", "漢字", "tokenizers", "1234567", "😀", "it's", "\n\n", "  ", "<s>", "<|endoftext|>", "ab\tcd", "<0x41>"]
# Made up for the test: odd texts, copies, texts that a tokenizer does not give back, and one of several ranges.
TEXTS = [None, "", " ", "a", "a", *(" ".join(rng.choice(WORDS, n)) for n in (3, 40, 400)), "a▁b", "\x00", " ".join(rng.choice(WORDS, 150_000))]


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.Tokenizers(FOLDER)


def _plain(tokenizers, text):
    """Groups and links of a text, from sets of the bytes that each token covers."""
    t = tokenizers.tokens(text)
    covers = []
    for ids, ends in (t[:2], t[2:]):
        starts = [0, *ends.tolist()][: len(ids)]
        covers.append(list(zip(ids.tolist(), starts, ends.tolist(), strict=True)))
    owner = [{byte: i for i, (_, lo, hi) in enumerate(side) for byte in range(lo, hi)} for side in covers]
    links = {(owner[0][byte], owner[1][byte]) for byte in owner[0]}
    common = {hi for *_, hi in covers[0]} & {hi for *_, hi in covers[1]}
    groups = [([], [])]
    for _, side, i in sorted((hi, s, i) for s in (0, 1) for i, (*_, hi) in enumerate(covers[s])):
        groups[-1][side].append(covers[side][i][0])
        if side and covers[side][i][2] in common:
            groups.append(([], []))
    text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups[:-1])
    return len(t.a), len(t.b), len(groups) - 1, [(covers[0][a][0], covers[1][b][0]) for a, b in links], sha256(text.encode()).hexdigest() if text else ""


@pytest.mark.parametrize("share", [1, 1 << 19], ids=["all pairs rare", "most pairs frequent"])
def test_documents_equal_byte_by_byte_alignment(spark, tokenizers, monkeypatch, share):
    monkeypatch.setattr(alignment, "FREQUENT_SHARE", share)
    plain = [_plain(tokenizers, t) for t in TEXTS]
    held = Counter(pair for *_, links, _ in plain for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    expected = {i: (a, b, g, len(links), sha, sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links)) for i, (a, b, g, links, sha) in enumerate(plain)}
    assert expected[0] == expected[1] == expected[8] == (0, 0, 0, 0, "", 0, 0) and expected[10][0] > 100_000
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, row int").repartition(3)
    got = alignment.with_link_counts(alignment.aligned(documents, FOLDER), len(tokenizers.a_sizes)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected


def test_empty_table(spark, tokenizers):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_link_counts(alignment.aligned(none, FOLDER), len(tokenizers.a_sizes)).count() == 0


def test_words_are_aligned_as_in_the_whole_text(tokenizers):
    spaced = [" ", "  ", "\n", "\n ", " \n", "\u3000", "\x1c ", "\t\t", "\xa0"]
    texts = ["".join(rng.choice([*spaced, "a", "it's", "9", "é!", "漢"], n)) for n in rng.integers(1, 14, 3000)]
    assert alignment.Aligner(tokenizers).align(texts) == [alignment.align_all([t], tokenizers)[0] for t in texts]


def test_fragments_join_in_any_order(tokenizers):
    t = tokenizers.tokens(TEXTS[7])
    cuts = sorted({-1, 1 << 40, *rng.integers(0, int(t.a_ends[-1]), 60).tolist()})
    parts = [alignment.fragment(t.between(a, b)) for a, b in zip(cuts, cuts[1:], strict=False)]

    def written(f):
        return f.cut, f.groups, f.pairs.tolist(), [c.tolist() for c in (*f.head, *f.tail)]

    whole = written(alignment.fragment(t))
    assert written(reduce(alignment.joined, parts)) == whole
    assert written(reduce(lambda y, x: alignment.joined(x, y), reversed(parts))) == whole
