"""Benchmark windows: against a search for every window, in one scan and in several, and for a large benchmark."""

import random

import pyarrow as pa
import pytest

from souk.llm import decontamination as D


def brute_force(text, items, width):
    """(hit words, items) by comparing every window with every place in the text."""
    words, hit, found = D.normal_words((text or "").encode()), set(), set()
    for item, question in items:
        asked = D.normal_words((question or "").encode())
        for i in range(max(1, len(asked) - width + 1)) if asked else ():
            window = asked[i : i + width]
            for j in range(len(words) - len(window) + 1):
                if words[j : j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found |= {item} - {None}
    return len(hit), sorted(found)


def made_up(seed, width):
    rng = random.Random(seed)
    vocabulary = ["a", "B", "c9", "été", "日本", "d"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", "  ", "-", "\n"]) for _ in range(n))

    items = [(str(i), text(rng.randrange(3 * width))) for i in range(12)]
    items += [(None, text(width)), ("copy", items[0][1]), ("null", None), ("long", text(60))]
    texts = [text(rng.randrange(60)) for _ in range(20)] + ["", None, "?!", items[-1][1], "x " + (items[3][1] or "") * 2, "y"]
    return items, texts


@pytest.mark.parametrize("width", [1, 2, 5, 6])
@pytest.mark.parametrize("scan_words", [D.SCAN_WORDS, 50])
def test_scan_equals_brute_force(spark, monkeypatch, width, scan_words):
    monkeypatch.setattr(D, "SCAN_WORDS", scan_words)
    items, texts = made_up(width, width)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for r in D.scanned(docs, benchmark, width).collect():
        assert (r.n_hit, r["items"]) == brute_force(r.text, items, width), r.text


def test_long_items_are_cut_without_losing_a_window(monkeypatch):
    monkeypatch.setattr(D, "PIECE_WINDOWS", 4)
    for n in range(1, 20):
        batch = pa.record_batch({"item": ["i"], "text": [" ".join(map(str, range(n)))]})
        pieces = [w.split() for b in D._pieces(5)([batch]) for w in b.column("words").to_pylist()]
        windows = [tuple(p[i : i + 5]) for p in pieces for i in range(max(1, len(p) - 4))]
        assert windows == [tuple(str(j).encode() for j in range(i, min(i + 5, n))) for i in range(max(1, n - 4))]


def test_a_million_words_take_one_scan():
    rng = random.Random(1)
    vocabulary = [b"w%d" % i for i in range(30000)]
    items = [(str(i), b" ".join(rng.choices(vocabulary, k=100))) for i in range(10000)]
    assert sum(len(t.split()) for _, t in items) < D.SCAN_WORDS
    windows = D.Windows(items, D.WINDOW)
    for i in range(0, 10000, 997):
        words = items[i][1].split()
        assert windows.find([b"x", *words[31:45], b"x"]) == ([(1, 14), (2, 15)], {str(i)})
        assert windows.find(words[31:43]) == ([], set())
