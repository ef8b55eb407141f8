"""The text operators against brute force on small made-up texts, odd rows included."""

import os
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from souk.llm import decontamination, language_model, line_runs, packing, page_text, quality_classifier, quality_rules, repeated_passages, sharding, similar_documents

WORDS = [f"w{i}" for i in range(400)]
rng = np.random.default_rng(7)
BASE = [" ".join(rng.choice(WORDS, 120)) for _ in range(6)]


def _edited(text, n):
    words = text.split()
    for i in rng.choice(len(words), n, replace=False):
        words[i] = "new" + str(i)
    return " ".join(words)


# Made up for the tests: copies, near copies, shared passages, and rows that are empty, blank, null or not ASCII.
TEXTS = [
    *BASE, *(_edited(BASE[0], n) for n in (1, 1, 2, 3, 5, 8)), BASE[1], BASE[1].upper(), BASE[2] + "\n" + BASE[3], "x\n" + BASE[3] + "\ny\n" + BASE[3],
    None, "", " \n\t ", "one", "one two", "one two", "é ß Ünï " * 30, "a" * 300, "b" + "a" * 300, "w1 | w2 | #w3# $$ && w4 <|endoftext|>",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", "here", 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string, score int").repartition(3)


def _folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_groups_equal_all_pairs(documents, words, percent):
    sets = []
    for text in TEXTS:
        w = re.findall(r"[^\x20\x09-\x0D]+", _folded(text))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    got = {r[0]: (r[1], r[2]) for r in similar_documents.similar_groups(documents, words, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(group) - 5


def test_passages_of_earlier_documents_go(documents):
    first, expected = {}, {}
    for doc, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], doc) != doc:
                gone[i : i + 50] = b"\1" * 50
        expected[doc] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeated_passages.without_repeated_passages(documents).collect()}
    assert got == expected


def test_repeated_line_runs_go_once_kept(documents):
    rows = {r["doc_id"]: r for r in line_runs.without_repeated_runs(documents).collect()}
    assert rows[12]["text"] == "" and rows[12]["n_removed"] == 1  # an exact copy
    assert rows[15]["text"] == "x\ny"
    assert rows[16]["text"] is None and rows[1]["text"] == TEXTS[1]
    assert rows[20]["text"] == rows[21]["text"] == "one two"  # too short to count as repeated


def test_contamination_covers_windows_and_maps_back(spark, documents):
    question = " ".join(BASE[4].split()[10:30])
    benchmark = spark.createDataFrame([(1, question.replace(" ", ", ")), (2, "One two"), (3, None), (3, "?!"), (None, "nowhere")], "item_id long, text string")
    rows = {r["doc_id"]: r for r in decontamination.scanned(documents, benchmark).collect()}
    assert (rows[4]["n_hit"], rows[4]["items"], rows[4]["contaminated"]) == (20, ["1"], True)
    span = rows[4]["spans"][0]
    assert TEXTS[4][span["first"] : span["last"]] == question
    assert [i for i, r in rows.items() if r["items"] == ["2"]] and not rows[16]["contaminated"] and rows[16]["n_words"] == 0
    assert decontamination.scanned(documents, benchmark.limit(0)).where("contaminated").count() == 0


def test_scores_add_up_and_learn_only_from_training_rows(documents):
    rows = language_model.language_scores(documents, F.col("doc_id") % 5 == 1).collect()
    assert len(rows) == len(TEXTS) and all(r["score"] < 0 and r["n_known"] <= r["n_tokens"] for r in rows)
    train = sum(len(_folded(t).split()) + 1 for i, t in enumerate(TEXTS) if i % 5 != 1)
    assert {r["train_tokens"] for r in rows} == {train}


def test_rare_byte_strings_and_words_count_in_scores(documents, monkeypatch):
    def scores():
        return {r["doc_id"]: (r["n_known"], pytest.approx(r["base_score"]), pytest.approx(r["score"])) for r in language_model.language_scores(documents, F.col("doc_id") % 5 == 1).collect()}

    def chance(text, at):
        """The log10 probability of one byte, straight from the definition."""
        result = 0.0
        for n in range(5, -1, -1):
            after = followers.get(text[at - n : at], {}) if n else {bytes([b]): followers[b""].get(bytes([b]), 0) + 0.5 for b in range(256)}
            byte, total = text[at : at + 1], sum(after.values()) + (len(after) if n else 0)
            if byte in after:
                return result + np.log10(after[byte] / total)
            if after:
                shorter = followers[text[at - n + 1 : at]] if n > 1 else None
                whole = sum(shorter.values()) + len(shorter) if shorter else sum(followers[b""].values()) + 128
                known = sum((shorter[b] if shorter else followers[b""][b] + 0.5) / whole for b in after)
                result += np.log10(len(after) / total / (1 - known))

    plain = [b"\n" * 5 + b" ".join(_folded(t).encode().split()) + b"\n" for t in TEXTS]
    followers = {}
    for text in (t for i, t in enumerate(plain) if i % 5 != 1):
        for at in range(5, len(text)):
            for n in range(6):
                after = followers.setdefault(text[at - n : at], {})
                after[text[at : at + 1]] = after.get(text[at : at + 1], 0) + 1
    every = scores()
    assert {i: s[2] for i, s in every.items()} == {i: sum(chance(t, at) for at in range(5, len(t))) for i, t in enumerate(plain)}
    monkeypatch.setattr(language_model, "COMMON_STRINGS", 40)
    monkeypatch.setattr(language_model, "COMMON_WORDS", 5)
    few = scores()
    assert {i: (s[0], s[1].expected, s[2].expected) for i, s in few.items()} == every


def test_rules_keep_prose_and_reject_junk(spark):
    prose = ". ".join(" ".join(rng.choice(WORDS, 9)) for _ in range(20))
    texts = [prose, "too short", None, "%%% ".join(prose.split()), "same words again and again " * 20]
    ledger = quality_rules.rule_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["doc_id"] for r in ledger.where(~quality_rules.fails("v1")).collect()] == [0]
    counts = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality_rules.ablation(ledger, "v1").collect()}
    assert counts["symbols"] == (1, 1) and counts["few_words"] == (2, 2)


def test_classifier_is_right_on_held_out_documents(spark, sf001):
    rows = quality_classifier.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out")
    right, n = rows.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right > 0.93


def test_classifier_without_labels_gives_every_text_a_score(documents):
    model = quality_classifier.learn(documents, documents.selectExpr("doc_id", "1 quality").limit(0))
    assert {r["score"] for r in quality_classifier.scored(documents, model).collect()} == {0.5}


def test_pages_keep_the_article_alone():
    page = """<title>t</title><nav><a href=/>Home</a></nav><div class="cookie-notice"><p>We use cookies to make this site work well.</p></div>
    <article><h1>Heading</h1><p>A paragraph &amp; more\n of it with words enough to be one.<p>Short.<div class="comments"><p>What a reader says about this at length.</p></div>
    </article><footer>&copy; us</footer><script>"<p>no</p>"</script>"""
    assert page_text.main_text(page) == "Heading\nA paragraph & more of it with words enough to be one.\nShort."
    assert page_text.main_text("") == ""


@pytest.mark.parametrize("names", ["has-sidebar", "content with-sidebar", "fixed-header", "sidebar-layout", "page menu_left", "comments-open"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_pages_keep_an_article_whose_wrapper_names_boilerplate(names, tag):
    long = " ".join(["A paragraph with words enough to be one."] * 6)
    page = f"""<body><nav><a href=/>Home</a></nav><div class="{names}"><{tag}><div class="entry-header"><h1>Heading</h1></div><p>{long}</p><p>Short.</p><p>{long}</p></{tag}>
    <div class="sidebar"><p>Read what else we have written about this.</p></div><div class="comments"><p>{long}</p><p>{long}</p></div>
    <div class="related"><article><h3><a href=/2>Another heading</a></h3><p>What it is about.</p></article></div></div></body>"""
    assert page_text.main_text(page).split("\n") == ["Heading", long, "Short.", long]


def test_pages_keep_long_text_in_many_small_elements_that_name_boilerplate():
    long = " ".join(["A paragraph with words enough to be one."] * 6)
    widget = '<div class="widget"><div class="widget-container"><p>{}</p></div></div>'
    page = "".join(widget.format(text) for text in [long] * 4 + ["Follow us."])
    assert page_text.main_text(page) == "\n".join([long] * 4)


@pytest.mark.parametrize("attributes", ["class=it's", 'title="5" tall"', "title='a > b'", 'data-x=a"b', "a = 'b\\' c", '"'])
def test_pages_read_stray_quotes_as_browsers_do(attributes):
    assert page_text.main_text(f"<article><p {attributes}>It's a text with \"words\" enough to be one.</p></article>") == "It's a text with \"words\" enough to be one."


def test_pages_keep_formulas_and_what_only_mentions_hidden():
    page = """<article><p title="a hidden gem, display: none">The area of a square with sides of this length is
    <math><semantics><mrow><mi>a</mi><mo>=</mo><msup><mi>s</mi><mn>2</mn></msup></mrow><annotation encoding="application/x-tex">a=s^2</annotation></semantics></math>.</p>
    <p hidden>Not shown to anyone who reads the page.</p><p style="display: none">Nor is this one shown to any reader.</p></article>"""
    assert page_text.main_text(page) == "The area of a square with sides of this length is a=s2."


@pytest.mark.parametrize("special", [True, False])
def test_token_ids_equal_the_tokenizer_file(special):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    encoder, tokenizer = packing.Encoder(path, special), Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special
    assert (encoder.encode("a <|endoftext|> b").tolist() == [64, 220, 50256, 275]) == special
    odd = ["", " ", "a  b\n\n c ", "it's they'LL", "<|endoftext|>", "漢字 e\u0301 😀\x00\x1c", " " * 1_000_000 + "x", "a" * 100_000, " \u3000\t9"]
    for text in [*odd, *(t or "" for t in TEXTS)]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_is_an_exact_round_trip(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.packed_pieces(documents, path, size=64).collect()
    for doc, text in enumerate(TEXTS):
        own = sorted((p["start"], bytes(p["ids"])) for p in pieces if p["doc_id"] == doc)
        assert b"".join(i for _, i in own) == np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n <= 64 and n & (n - 1) == 0 for n in filled.values())


def test_shards_are_even_and_slots_gapless(spark, documents):
    rows = sharding.sharded(documents, 3).collect()
    assert len(rows) == len(TEXTS)
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(3)]
    assert sum(sizes) == sum(len((t or "").encode()) + 1 for t in TEXTS) and max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for s in range(3):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))


def test_shards_do_not_part_equal_texts(spark):
    # Forty copies of each of sixty made-up texts, and one text that fills half of everything.
    rows = [(i, f"text {i % 60} " * 3) for i in range(2400)] + [(i, "hot " * 8) for i in range(3000, 5000)]
    placed = sharding.sharded(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 4).collect()
    shards = {}
    for r in placed:
        shards.setdefault(r["text"], set()).add(r["shard"])
    hot = shards.pop("hot " * 8)
    assert len(placed) == len(rows) and all(len(s) == 1 for s in shards.values()) and len(hot) > 1
    sizes = [sum(r["size"] for r in placed if r["shard"] == s) for s in range(4)]
    assert max(sizes) < 1.15 * min(sizes)
    for s in range(4):
        assert sorted(r["slot"] for r in placed if r["shard"] == s) == list(range(sum(r["shard"] == s for r in placed)))


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    for result in (
        similar_documents.similar_groups(none), repeated_passages.without_repeated_passages(none), line_runs.without_repeated_runs(none),
        language_model.language_scores(none, F.lit(False)), quality_rules.rule_ledger(none), packing.packed_pieces(none, path), sharding.sharded(none),
    ):
        assert result.count() == 0
