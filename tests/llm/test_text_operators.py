"""Tokens, packing, benchmark leaks, secrets, personal data, toxicity and page texts.

Texts, credentials and personal data are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridelake.llm import decontamination, main_text, packing, personal_data, secrets, tokens, toxicity
from ridelake.llm.fm_index import FMIndex

ODD = ["", None, " \n\t", "A~. B., x.y, 5. ÉA, it'S .", "<|endoftext|> hi", "a\x1cb\x85c　d", "ΑΣ İŉ ﬁ e ́x", "word " * 3000]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return tokens.tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def test_ids_equal_the_tokenizers(tokenizer):
    whole = Tokenizer.from_str(tokenizer)
    for text, ids in zip(ODD, tokens.TokenEncoder(tokenizer).encode(pa.array(ODD)), strict=True):
        assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_packing_and_lengths(spark, tokenizer):
    texts = [(i if i % 9 else None, "the cat sat " * (i * i % 91), 0) for i in range(120)] + [(500 + i, t, 1) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, length int").repartition(4)
    whole, window = Tokenizer.from_str(tokenizer), 128
    ids = {i: np.array([*whole.encode(t or "", add_special_tokens=False).ids, 7], "<u4") for i, t, _ in texts if i}
    pieces = packing.pack(docs, tokenizer, 7, window=window, open_windows=4, with_ids=True).toPandas()
    for doc_id, own in pieces.dropna(subset="doc_id").sort_values("start").groupby("doc_id"):
        assert b"".join(own["ids"]) == ids[doc_id].tobytes() and set(own["doc_tokens"]) == {len(ids[doc_id])}
        assert [zlib.crc32(part) for part in own["ids"]] == own["ids_crc32"].tolist()
    used = pieces.sort_values("offset").groupby("sequence_id")["length"]
    assert (used.cumsum() - pieces["length"] == pieces["offset"]).all() and used.sum().max() <= window
    assert used.sum().mean() > 0.9 * window

    lengths = tokens.token_lengths(docs, tokenizer, extra_tokens=1)
    sizes = pieces.groupby(["doc_id", "start"], dropna=False)["length"].sum()
    assert lengths.agg({"documents": "sum"}).first()[0] == len(texts)
    totals = tokens.totals_at(lengths, [10, 100000]).collect()
    assert {r["max_tokens"]: r["tokens_left"] for r in totals}[100000] == sizes.sum() == pieces["length"].sum()
    for row in lengths.collect():
        if row["tokens"] == max(map(len, ids.values())):
            assert row["truncated_tokens"] == pieces["length"].sum() and row["share_within"] == 1
    assert packing.pack(docs.limit(0), tokenizer, 7).count() == tokens.token_lengths(docs.limit(0), tokenizer).count() == 0


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    for size, most in [(1, 2), (60, 2), (500, 9)]:
        text = rng.integers(0, most + 1, size)
        phrases, lengths = rng.integers(1, most + 1, (30, 4)), rng.integers(1, 5, 30)
        found = sorted(zip(*(x.tolist() for x in FMIndex(text, most).find(phrases, lengths)), strict=True))
        want = [(i, j) for i, (p, n) in enumerate(zip(phrases, lengths, strict=True)) for j in range(size - n + 1) if (text[j : j + n] == p[:n]).all()]
        assert found == want


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_hits(spark, block_bytes):
    items = [(1, " ".join(f"q{i}" for i in range(20))), (2, "Short item"), (3, None), (12, "..."), (2, "Short item"), (4, "is it so")]
    texts = [
        (1, "x " + " ".join(f"Q{i}," for i in range(3, 18)) + " y short ITEM short", "a"),
        (2, " ".join(f"q{i}" for i in range(12)), "a"),
        (3, None, "a"), (4, "", None), (None, "is it so is it so", "a"), (5, "nothing here", "a"), (5, "nothing here", "a"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(texts, "doc_id long, text string, hits string")
    found = decontamination.benchmark_hits(docs, benchmark, block_bytes=block_bytes).collect()
    got = sorted((str(r["doc_id"]), r["n_words"], [tuple(s) for s in r["hits"]], r["item_ids"]) for r in found)
    none = [("3", 0, [], []), ("4", 0, [], []), ("5", 2, [], []), ("5", 2, [], []), ("None", 6, [(0, 6)], ["4"])]
    assert got == [("1", 20, [(1, 16), (17, 19)], ["1", "2"]), ("2", 12, [], []), *none]


def test_secrets(spark):
    key, shared, github = "0123456789abcdef" * 2, "AKIA" + "Q" * 16, "ghp_" + "zQ1" * 12
    texts = [
        (1, f'é token = "{key}" secret: x, password=abc', "ann"), (2, f"{shared} {github}", "ann"), (3, f"{shared} {shared}", "bob"),
        (4, None, "bob"), (5, "", None), (6, f"see {github}", "ann"), (7, "API_KEY: token: abcdef123", None), (7, "API_KEY: token: abcdef123", None),
        (None, f"ghp_{'Zq7' * 12}", None), (None, f"{shared}", "cy"),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    frame = secrets.find_secrets(docs)
    got = frame.select("doc_id", secrets.listed(frame["base"]), secrets.listed(frame["issued"]), "n_live", "n_copied").collect()
    unnamed = sorted(tuple(r) for r in got if r["doc_id"] is None)
    assert unnamed == [(None, "", "issued:0:40", 1, 0), (None, "access:0:20", "", 0, 1)]
    got = sorted(r for r in got if r["doc_id"] is not None)
    assert [tuple(r) for r in got] == [
        (1, "assign:2:43,hex:11:43", "", 1, 0), (2, "access:0:20", "issued:21:61", 1, 1), (3, "access:0:20,access:21:41", "", 0, 1),
        (4, "", "", 0, 0), (5, "", "", 0, 0), (6, "", "issued:4:44", 1, 0), (7, "", "", 0, 0), (7, "", "", 0, 0),
    ]


@pytest.mark.parametrize("owner", ["ann", None])
def test_secret_in_many_repositories_is_copied(spark, owner):
    example, own = "ghp_" + "xY2" * 12, "ghp_" + "aB3" * 12
    texts = [(i, f"use {example}" + f" {own}" * (i < 2), owner) for i in range(20)]
    found = secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string, source string"))
    got = {r["doc_id"]: (len(r["issued"]), r["n_live"], r["n_copied"]) for r in found.collect()}
    assert got == {i: (1, 1, 1) if i < 2 else (0, 0, 1) for i in range(20)}


def _private(rng):
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    card = digits(15)
    card += next(d for d in "0123456789" if personal_data.passes_luhn(card + d))
    return rng.choice([f"kim.{digits(2)}@mail{digits(1)}.example.com", f"10.{rng.randrange(256)}.3.{rng.randrange(256)}", card, f"+1 ({digits(3)}) 555-{digits(4)}", digits(5), digits(24)])


def test_personal_data(spark):
    rng = random.Random(4)
    fill = lambda: " ".join(rng.choice(["the", "on", "Maria", "sat,", "über", "and."]) for _ in range(rng.randrange(4, 30)))
    texts = [(i, f"{fill()} {_private(rng)} {fill()} {_private(rng)} {fill()}", "x") for i in range(500)]
    texts += [(900, None, "x"), (901, "", "x"), (902, "1" * 6000 + "." + "2" * 5000 + ".3.4", None), (None, "a@b.com_x@y.org", "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, base string")
    tagger = personal_data.train(docs.where("doc_id < 350"), steps=200)
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs, tagger).collect()}
    assert len(found) == len(texts) and found[900]["base"] == found[901]["added"] == []
    assert [tuple(s) for s in found[None]["base"]] == [("email", 0, 7), ("email", 7, 15)]
    hits = wrong = total = 0
    for _, text, _ in texts[350:500]:
        windows = personal_data.windows_of(text)
        tags = tagger.tag(personal_data._rows([text[a : a + personal_data.WINDOW] for a, _ in windows]))
        seen, want = set(personal_data.tagged_spans(text, windows, tags)), set(personal_data.rule_spans(text))
        hits, wrong, total = hits + len(seen & want), wrong + len(seen - want), total + len(want)
    assert hits >= 0.9 * total and wrong <= 0.1 * total
    assert personal_data.train(docs.limit(0)) is None


def test_tagger_learns_from_rare_spans_among_copies(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "fit", lambda windows, steps: windows)
    texts = [(f"order {i % 300} of the day",) for i in range(3000)] + [(f"ask kim{i}@mail.example.com",) for i in range(3)]
    windows = personal_data.train(spark.createDataFrame(texts, "text string"), max_windows=40)
    assert len({part for part, _ in windows}) == len(windows) == 40
    assert sorted(part for part, spans in windows if spans) == [f"ask kim{i}@mail.example.com" for i in range(3)]


def test_long_spans_are_followed_to_their_ends():
    class Marked:
        """Tags every character but spaces as part of an address."""

        def tag(self, rows):
            space = personal_data._rows([" "])[0, 0]
            return np.where((rows == space) | (rows == personal_data.PAD), 0, 2)

    for before, after in [(2, 31), (2, 900), (300, 5), (700, 700)]:
        address = "k" * before + "7" + "m" * 18 + "(at)" + "x" * after
        text = "so " * 50 + address + " and" * 50
        assert personal_data.find_tagged([text, ""], Marked()) == [[(150, 0, 150 + len(address))], []]


def test_toxicity(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("aeioustrn") for _ in range(6)) for _ in range(300)]
    texts, labels = [], []
    for i in range(1200):
        toxic = i % 8 == 0
        text = rng.choices(words, k=rng.randrange(5, 80)) + ["vile" + rng.choice(words) for _ in range(2 * toxic)]
        texts.append((i, " ".join(rng.sample(text, len(text))), "x"))
        labels.append((i, int(toxic) if i % 2 == 0 else None))
    texts += [(5000, None, "x"), (5001, "", None), (None, "vilesome", "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, score string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs.where("doc_id < 900"), known.where("doc_id < 900"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, model).collect()}
    right = [(scores[i] >= 0.5) == (i % 8 == 0) for i in range(900, 1200)]
    assert np.mean(right) > 0.95 and len(scores) == len(texts)
    assert scores[5000] == scores[5001] < 0.5 and all(0 <= s <= 1 for s in scores.values())
    assert toxicity.train(docs.limit(0), known.limit(0)).score(set()) < 0.5


def test_one_word_that_begins_like_an_insult_is_not_toxic(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("aeioustrn") for _ in range(6)) for _ in range(300)]
    insults = {i: 3 if i % 8 == 0 else int(i % 8 == 1) for i in range(2400)}
    texts = [(i, " ".join(rng.choices(words, k=30) + ["vile" + rng.choice(words) for _ in range(n)])) for i, n in insults.items()]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    known = spark.createDataFrame([(i, int(n == 3)) for i, n in insults.items()], "doc_id long, toxic int")
    model = toxicity.train(docs.where("doc_id < 1800"), known.where("doc_id < 1800"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs.where("doc_id >= 1800"), model).collect()}
    for kind, toxic in ((0, True), (1, False), (2, False)):
        assert np.mean([(s >= 0.5) == toxic for i, s in scores.items() if i % 8 == kind]) > 0.95


def test_page_texts(spark):
    chrome = '<nav><a href="/">Home</a></nav><div>Our site &amp; you</div>'
    article = '<article><h1>T{0}</h1><p><b>One &lt;{0}<br>two<p>Same line</p><div class="ad-box">Buy</div><ul><li>a<li>b</ul></article>'
    pages = [(i, "https://Example.com/p", f'<head><title>x</title><script>"</p>"</script></head>{chrome}' + article.format(i), 1) for i in range(8)]
    pages += [(20 + i, "https://plain.example/x", f"<body>{chrome}<p>Only {i}</p><!-- no --><footer>f</footer>", 1) for i in range(8)]
    pages += [(40, None, None, 1), (41, "odd", "", 1), (42, "odd", "a < b <p title='>'>c</p>" + "<div>" * 3000 + "deep", 1), (None, "odd", "<p>x", 1)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, host int")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(frame).collect()}
    want = {i: f"T{i}\n\nOne <{i} two\n\nSame line\n\na\n\nb" for i in range(8)} | {20 + i: f"Only {i}" for i in range(8)}
    assert got == want | {40: "", 41: "", 42: "a < b\n\nc\n\ndeep", None: "x"}
    assert re.fullmatch(main_text.HOST + ".*", "//a.b/c")[1] == "a.b"


@pytest.mark.parametrize("most_sent", [0, main_text.MOST_SENT])
def test_template_of_a_small_section_goes(spark, most_sent):
    pages = [(i, "//large.example/", f"<div>Section {i % 40}</div><p>Own {i}</p>") for i in range(240)]
    frame = spark.createDataFrame([*pages, pages[0]], "page_id long, url string, html string")
    got = [tuple(r) for r in main_text.extract_main_text(frame, most_sent=most_sent).select("page_id", "text").collect()]
    assert sorted(got) == sorted([(0, "Own 0"), *((i, f"Own {i}") for i in range(240))])


def test_copies_of_a_page_are_no_template(spark):
    bodies = {0: "<p>Own text</p><p>More of it</p>", 1: "<article><div><p>Own text</p><p>More of it</p></div></article>"}
    pages = [(i, f"//copies{i % 2}.example/", f"<nav>{i}</nav>{bodies[i % 2]}") for i in range(24)]
    pages += [(100 + i, f"//copies{i % 2}.example/", f"<p>Other {i}</p>") for i in range(24)]
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: "Own text\n\nMore of it" for i in range(24)} | {100 + i: f"Other {i}" for i in range(24)}
