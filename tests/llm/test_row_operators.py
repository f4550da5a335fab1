"""Operators that treat each text by itself, against libraries and brute force."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from flightlens.llm import bpe_codec, language_id, masked_lm, page_wrappers, token_counts
from tests.llm.rows import ODD, documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ENGLISH = "the cat and the dog went out into the rain and the wind. "
GERMAN = "der hund und die katze gingen hinaus in den regen und den wind. "


def mixed_texts(n):
    draw = random.Random(5)
    return ["".join(draw.choice("abcthe r'sldvm  \n\t.!19éß日😀<|>") for _ in range(draw.randint(0, 90))) for _ in range(n)]


def test_tree_encoding_equals_encoding_in_one_go():
    codec = bpe_codec.encoding(open(RANKS, "rb").read())
    for text in [*mixed_texts(2000), "a" * 999, "it's " * 99]:
        ids = codec.encode_ordinary(text)
        assert bpe_codec.encode(codec, text, leaf=16) == ids
        assert bpe_codec.decode(codec, ids, leaf=3) == text.encode()


def test_round_trip_of_odd_rows(spark):
    encoded = bpe_codec.encode_documents(documents(spark, ODD), RANKS)
    rows = bpe_codec.decode_documents(encoded, RANKS).collect()
    assert sorted((r["doc_id"], bytes(r["data"]).decode()) for r in rows) == sorted((r[0], r[1] or "") for r in ODD)


def test_compiled_tokenizer_counts_as_the_library():
    library = Tokenizer.from_file(TOKENIZER)
    own = token_counts.Tokenizer(open(TOKENIZER, encoding="utf-8").read())
    texts = [*mixed_texts(5000), "", "<|endoftext|>a <|endoftext|>", "'re're 'r 'l", "  's", "\n's", "a" * 2000, "x\0y\x1c z\x85"]
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert own.count(texts).tolist() == expected


def test_full_transition_table_is_rebuilt():
    own = token_counts.Tokenizer(open(TOKENIZER, encoding="utf-8").read())
    texts = mixed_texts(300)
    expected = own.count(texts).tolist()
    own.counter.most_states = 50
    assert own.count(texts).tolist() == expected == own.count(texts).tolist()


def test_language_of_held_out_and_odd_rows(spark):
    train = documents(spark, [(i, text * 3, lang, "web") for i, (text, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 20)])
    model = language_id.fit(train)
    docs = documents(spark, [(50, "the dog and the cat"), (51, "die katze und der hund"), *ODD])
    found = {r["doc_id"]: r["p"] for r in docs.select("doc_id", language_id.predict(docs, model).alias("p")).collect()}
    assert (found[50]["lang"], found[51]["lang"]) == ("en", "de")
    assert all(found[i]["lang"] == "und" and found[i]["score"] == 0 for i in (1, 2, 3, 7))
    assert all(0 <= p["score"] <= 1 for p in found.values())


def test_languages_of_any_size_are_learned():
    for documents in (1, 1500, 10**10, 10**15):
        share = language_id.drawn_below(1500, documents) / language_id.DRAWS
        assert share * documents == pytest.approx(min(documents, 1500))


def test_probabilities_after_a_context_add_up_to_one(spark):
    model = language_id.fit(documents(spark, [(i, ENGLISH, "en", "web") for i in range(5)]))
    for context in (b"the ", b"qq", b"n", b"t\xff"):
        after = model.bits([context + bytes([b]) for b in range(256)]) - model.bits([context])
        assert np.exp2(-after).sum() == pytest.approx(1, abs=1e-3)


def test_nothing_learned_is_undetermined(spark):
    docs = documents(spark, [(1, "some text", None, None)])
    model = language_id.fit(docs)
    assert docs.select(language_id.predict(docs, model)["lang"]).first()[0] == "und"


def test_masked_model_prefers_its_own_word_order(spark):
    docs = documents(spark, [(i, ENGLISH * 20) for i in range(60)])
    model = masked_lm.fit(docs)
    shuffled = ENGLISH.split()
    random.Random(1).shuffle(shuffled)
    scores = {r["doc_id"]: r for r in masked_lm.score(documents(spark, [(100, ENGLISH), (101, " ".join(shuffled)), *ODD]), model).collect()}
    assert scores[100]["log_likelihood"] > scores[101]["log_likelihood"]
    assert all(scores[i]["log_likelihood"] == 0 and scores[i]["perplexity"] is None for i in (1, 2, 3))


def small_model(bits=10):
    rng = np.random.default_rng(0)
    model = masked_lm.MaskedModel(bits, masked_lm._start(rng.integers(0, 9, 1 << bits).astype(float)))
    return masked_lm.MaskedModel(bits, model.weights.astype(np.float64) + rng.normal(0, 0.3, model.weights.shape))


def test_masked_scores_equal_a_plain_loop():
    texts = ["the cat  sat", "", " \n", "The end\tof it all "]
    model = small_model()
    code, text = masked_lm.hashed_words(texts)
    assert text.tolist() == [0] * 3 + [3] * 5 and len(set(code.tolist())) == 7 and code[0] == code[3]
    near = model.weights[1 << model.bits:].reshape(4, -1, masked_lm.WIDTH)
    for i, found in enumerate(model.log_p(code, text)):
        around = [code[i + s] >> np.uint64(64 - model.near_bits) if 0 <= i + s < len(code) and text[i + s] == text[i] else -1
                  for s in masked_lm.REACH]
        hidden = np.tanh(sum(table[int(w)] for table, w in zip(near, around, strict=True)))
        hidden[-1] = 1
        expected, node = 0.0, 1
        for bit in f"{int(code[i]):064b}"[:model.bits]:
            p_left = 1 / (1 + np.exp(-model.weights[node] @ hidden))
            expected += np.log(p_left if bit == "0" else 1 - p_left)
            node = 2 * node + int(bit)
        assert found == pytest.approx(expected)


def test_masked_probabilities_add_up_to_one():
    model = small_model()
    around = masked_lm.hashed_words(["a b c d"])[0]
    every = np.arange(1 << model.bits, dtype=np.uint64) << np.uint64(64 - model.bits)
    code = np.insert(np.repeat(around[None], len(every), 0), 2, every, axis=1)
    log_p = model.log_p(code.ravel(), np.repeat(np.arange(len(every)), 5)).reshape(code.shape)[:, 2]
    assert np.exp(log_p).sum() == pytest.approx(1)


def test_masked_model_gradient(monkeypatch):
    model, slopes = small_model(), {}

    class Slopes(masked_lm.Learner):
        def step(self, rows, slope):
            for row, x in zip(rows, slope, strict=True):
                slopes[row] = slopes.get(row, 0) + x

    words = masked_lm.hashed_words(["the cat and the dog", "and the end"])
    model.log_p(*words, Slopes(model.weights))
    for row in list(slopes)[::7]:
        step = np.zeros_like(model.weights)
        step[row, 3] = 1e-5
        up, down = (masked_lm.MaskedModel(model.bits, model.weights + s).log_p(*words).sum() for s in (step, -step))
        assert (up - down) / 2e-5 == pytest.approx(slopes[row][3], abs=1e-5)


def test_masked_model_of_long_texts_and_of_nothing(spark):
    text = "one two three\n" * 20_000
    assert "".join(masked_lm.pieces(text)) == text and max(map(len, masked_lm.pieces(text))) <= masked_lm.PIECE
    assert [len(x) for x in masked_lm.pieces("x" * (masked_lm.PIECE + 1))] == [masked_lm.PIECE, 1]
    model = masked_lm.fit(documents(spark, []))
    found = {r["doc_id"]: r["n_words"] for r in masked_lm.score(documents(spark, [(1, text), (2, "x")]), model).collect()}
    assert found == {1: 60_000, 2: 1}
    assert masked_lm.score(documents(spark, []), model).count() == 0


PAGE = """<html><head><title>T</title><script>"</p>"</script></head><body><header class="site">Top</header>
<div id="cookie-notice">Cookies</div><main><article class="post"><header><h1>Title {0}</h1></header>{1}
<form><p>Sign up</p></form><div class="ad-slot">Buy</div><p>End &lt;b&gt;&nbsp;x
y<section class="comments"><p>First!</p></section></article><aside>More</aside></main><footer>F</footer></body></html>"""


def test_main_text_of_pages(spark):
    bodies = ["<p>One <a href=x>two</a>, three.</p>", "<ul><li>a</li><li>b</li></ul>", "<p>x<p>y<p>z", ""]
    rows = [(i, f"https://host.example/{i}", PAGE.format(i, body), "k") for i, body in enumerate(bodies)]
    rows += [(10, None, None, "k"), (11, "nonsense", "", "k"), (12, None, "plain words", "k"), (12, None, "plain words", "k"),
             (13, "http://b.example", "<div class=menu>m</div><div class=text>A<p>B</div><div class=footer>f", "k")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = sorted((r["page_id"], r["text"]) for r in page_wrappers.main_text(pages).collect())
    main = ["One two, three.\n\n", "a\n\nb\n\n", "x\n\ny\n\nz\n\n", ""]
    assert found == [*((i, f"Title {i}\n\n{text}End <b> x y") for i, text in enumerate(main)),
                     (10, ""), (11, ""), (12, "plain words"), (12, "plain words"), (13, "A\n\nB")]


def test_pages_of_a_host_with_different_parts(spark):
    tops = ["<header>Top</header>", "<nav><ul><li>A<li>B</ul></nav>", "<div class=ad><p>Buy</p></div><header><p>Top</p></header>", ""]
    bodies = ["<p>a{0}</p>", "<p>a{0}</p><ul><li>b<li><p>c</p></ul>", "<div class=ad>Buy</div><p>a{0}</p><p>b</p>"]
    pages = [(i, f"http://host.example/{i}", f"<body>{top}<article>{body.format(i)}</article><footer>F</footer></body>")
             for i, (top, body) in enumerate((t, b) for t in tops for b in bodies)]
    found = page_wrappers.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    rest = ["", "\n\nb\n\nc", "\n\nb"]
    assert {r["page_id"]: r["text"] for r in found} == {i: f"a{i}{rest[i % 3]}" for i in range(12)}


def test_text_of_the_template_is_not_main_text(spark):
    plain = "<div><ul><li>Home<li>News</ul></div><div>We moved.</div><div><p>Text {0}</p><p>More {0}</p></div><div>All rights reserved</div>"
    wide = ("<div class='has-sidebar'><article><div>Join us</div><h1>Title</h1><p>Text {0}</p></article>"
            "<div class=sidebar>Side {0}</div><div class=related><article>Other {0}</article></div></div>")
    pages = [(10 * k + i, f"http://{host}.example/{i}", page.format(i))
             for k, (host, page) in enumerate([("a", plain), ("b", wide)]) for i in (1, 2, 3)]
    pages += [(20 + i, "http://c.example", "<div>Only page</div>") for i in (1, 2)] + [(31, "http://b.example/plain", "<div>No article</div>")]
    found = {r["page_id"]: r["text"] for r in page_wrappers.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Text {i}\n\nMore {i}" for i in (1, 2, 3)}, **{10 + i: f"Title\n\nText {i}" for i in (1, 2, 3)},
                     21: "Only page", 22: "Only page", 31: "No article"}


def one_page(body):
    return page_wrappers.extract(body, page_wrappers.fold(page_wrappers.read(body)[0])[0])


def test_pages_that_end_inside_a_tag():
    started = time.monotonic()
    for tail in ("".join(f' a{i}="x"' for i in range(10_000)), ' class="x" id="y"', ' title="never closed', " a='b' \"" * 5000):
        assert one_page("<p>Text</p><div" + tail) == "Text"
    assert time.monotonic() - started < 2
    assert one_page('<p class="a"">One</p><p title="1 > 0">two</p>') == "One\n\ntwo"


@pytest.mark.parametrize("page", [
    "<form id=page><header>Top</header><div><h1>Title</h1><p>Text</p></div><footer>F</footer></form>",
    "<form><article><h1>Title</h1><p>Text</p></article></form><form><p>Sign up</p></form>",
    "<nav><ul><li>Menu</ul><article><h1>Title</h1><p>Text</p></article>",
    "<article><h1>Title</h1><section class=related-work><p>Text</p></section><section class=related-posts>Other</section></article>"])
def test_articles_stay_whatever_encloses_them(page):
    assert one_page(page) == "Title\n\nText"


def test_wrapper_decides_on_pages_without_telling_names(spark):
    page = "<div><p>Home</p></div><div><h2>Abstract</h2><p>Text {0}</p><h2>Results</h2><p>More {0}</p></div><div><p>Call us</p></div>"
    pages = spark.createDataFrame([(i, "http://a.example", page.format(i)) for i in (1, 2)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_wrappers.main_text(pages).collect()}
    assert found == {i: f"Abstract\n\nText {i}\n\nResults\n\nMore {i}" for i in (1, 2)}
    assert one_page(page.format(1)) == "Home\n\nAbstract\n\nText 1\n\nResults\n\nMore 1\n\nCall us"  # no other page to compare with


def test_no_pages(spark):
    assert page_wrappers.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_wrappers_stay_balanced():
    wrapper = page_wrappers.align(["body", "header", "#", "/", "article", "#", "/", "/"], ["body", "nav", "#", "/", "article", "#", "/", "/"])
    assert wrapper == ["body", "nav", "#", "/", "header", "#", "/", "article", "#", "/", "/"]


def test_long_unfolded_page():
    page = "<article>" + "".join(f"<p>{i}</p>" for i in range(5000)) + "</article>"
    stream, _ = page_wrappers.fold(page_wrappers.read(page)[0])
    assert stream == ["article", "p", "#", "/", "/"]
    assert page_wrappers.extract(page, stream).count("\n\n") == 4999


def test_empty_batch_prediction():
    assert len(language_id.ContextTrees(pd.DataFrame({"lang": [], "length": [], "code": [], "n": []})).predict(pd.Series([], dtype=object))) == 0


def test_language_costs_do_not_depend_on_pieces(monkeypatch):
    # Made-up text, counted and coded whole and in pieces of seven bytes.
    rows = pd.DataFrame({"lang": ["a", "b"], "text": ["the cat sat on the mat " * 9, "le chat est là, très là " * 9]})

    def costs():
        counts = pd.concat(language_id._window_counts(iter([rows])))
        counts = counts.groupby(["lang", "length", "code"], as_index=False)["n"].sum()
        return language_id.ContextTrees(counts).predict(pd.Series(["the chat " * 5, "x", None, "là"]))

    whole = costs()
    monkeypatch.setattr(language_id, "PIECE", 7)
    pd.testing.assert_frame_equal(costs(), whole, rtol=1e-6)
