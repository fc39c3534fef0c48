"""URL rules, page texts, token ids and languages on small made-up rows."""

import os
import struct
from pathlib import Path

import pytest
import sentencepiece

from chatlake.llm.encoding import decode, encode, encode_and_check
from chatlake.llm.html_text import extract_text, main_text
from chatlake.llm.language_id import labelled_sample, predict, train
from chatlake.llm.pieces import Pieces
from chatlake.llm.token_counts import count_tokens
from chatlake.llm.url_filter import judge_urls

TEXTS = ["", None, " ", "a  b\n\n c   ", "wörld 😀 梦 x.", "\tfoo\x00bar", "The important languages of the world.", "aaaa" * 3000, "The important languages of the world."]


@pytest.fixture(scope="module")
def pieces():
    return Pieces.load(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")


def unigram_model(pieces: Pieces) -> bytes:
    """The tokenizer file as a unigram model with the scores of ``pieces``, for the original library."""

    def number(n):
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    def read(data, at):
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            shift, at = shift + 7, at + 1
            if data[at - 1] < 128:
                return value, at

    data, at, out, piece = pieces.model, 0, b"", 0
    while at < len(data):
        tag, at = read(data, at)
        size, at = read(data, at)
        body, at = data[at : at + size], at + size
        if tag >> 3 == 1:
            known = pieces.scores.get(pieces.processor.id_to_piece(piece))
            body += b"\x15" + struct.pack("<f", known[1] / 64) + b"\x18\x01" if known else b""
            piece += 1
        elif tag >> 3 == 2:
            body += b"\x18\x01"
        out += number(tag) + number(len(body)) + body
    return out


def test_ids_and_counts_equal_the_original_tokenizer(spark, pieces):
    original = sentencepiece.SentencePieceProcessor(model_proto=unigram_model(pieces))
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    ids = {r.doc_id: list(r.token_ids) for r in encode(rows, pieces).collect()}
    counts = {r.doc_id: r.n_tokens for r in count_tokens(rows, pieces).collect()}
    for i, text in enumerate(TEXTS):
        assert ids[i] == original.encode(text or "")
        assert counts[i] == len(ids[i])


def test_decoding_gives_the_text_back(spark, pieces):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    assert [r.decoded for r in decode(encode(rows, pieces), pieces).orderBy("doc_id").collect()] == [t or "" for t in TEXTS]
    assert all(r.round_trip for r in encode_and_check(rows, pieces).collect())
    assert encode_and_check(rows.limit(0), pieces).count() == 0


def test_longest_rule_wins_and_terms_need_boundaries(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block")]
    urls = {
        "https://M.Example.org/es/1?x": ("m.example.org", "/es/1", "example.org/es/", "block"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://a.com/de/1#top": ("a.com", "/de/1", "com/de/", "block"),
        "http://casino-win.net/1": ("casino-win.net", "/1", None, "block"),
        "http://essex.net/1": ("essex.net", "/1", None, "allow"),
        "http://free.net/free": ("free.net", "/free", None, "allow"),
        "http://free.net/cheap": ("free.net", "/cheap", None, "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(rows, rules).orderBy("page_id").collect()]
    assert got == list(urls.values())


LONG = "The cat sat on the mat and it was a very good mat for the cat to sit on all day."


def test_main_text_leaves_page_furniture_out(spark):
    page = (
        f'<title>T</title><nav><a href="/">Home</a></nav><div id="cookie-banner">We use cookies for the good of all who read the site.</div>'
        f"<article><header><h1>Cats &amp; mats</h1></header><p>Short.</p><p>{LONG}<p>The\n <b>end</b></article>"
        f'<section class="comments"><p>{LONG} I like it.</p></section><footer>{LONG}</footer><script>var a="<p>{LONG}</p>"</script>'
    )
    want = f"Cats & mats\nShort.\n{LONG}\nThe end"
    assert main_text(page) == want
    rows = spark.createDataFrame([(1, page, 5), (2, None, 5), (3, "", 5), (4, "<p>a &quo", 5)], "page_id long, html string, n_chars long")
    assert [tuple(r) for r in extract_text(rows).orderBy("page_id").collect()] == [
        (1, want, len(want)), (2, "", 0), (3, "", 0), (4, "a &quo", 6),
    ]


def test_languages_of_held_out_texts(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    sample = labelled_sample(documents.where("doc_id % 4 != 0"), id_column="doc_id", text_column="text", lang_column="lang")
    model = train(sample)
    rows = predict(documents.where("doc_id % 4 = 0 and lang is not null"), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows) > 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "the " * 50_000)], "doc_id long, text string")
    assert [r.lang_pred for r in predict(odd, model).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]
    assert {r.lang_pred for r in predict(odd, train(sample.limit(0))).collect()} == {"und"}


# Made-up sentences with enough function words to be running text.
STORY = ["The house on the hill was as old as the trees that stood around it and all of them were still there.", "He said that it was not for him to say what they had done with the letters in the box on the table."]
ASIDE = "This is what the others had to say about it, and it was not what you would have liked to hear from them at all."


def page(body):
    return f"<html><head><title>t</title></head><body>{body}</body></html>"


@pytest.mark.parametrize(
    "attributes",
    ['class="content has-sidebar"', 'class="post no-comments"', 'class="entry share-enabled"', 'id="main-with-sidebar"', 'class="sidebar-layout"', 'class="widget-page" id="x"'],
)
def test_articles_stay_in_elements_named_after_their_furniture(attributes):
    paragraphs = "".join(f"<p>{p}</p>" for p in STORY)
    menu = '<ul class="menu"><li><a href="/">Home</a></li></ul>'
    text = page(f'{menu}<div {attributes}>{paragraphs}</div><div class="comment-list"><p>{ASIDE}</p><p>{ASIDE}</p><p>{ASIDE}</p></div>')
    assert main_text(text) == "\n".join(STORY)


@pytest.mark.parametrize("attributes", ['class="ad"', 'class="site-sidebar"', 'id="comments"', 'class="related-posts"', 'role="navigation"', "hidden", 'style="display:none"'])
def test_furniture_goes(attributes):
    assert main_text(page(f"<p>{STORY[0]}</p><p>{STORY[1]}</p><div {attributes}><p>{ASIDE}</p></div>")) == "\n".join(STORY)


def test_a_page_inside_a_form_keeps_its_article_and_loses_other_forms():
    inner = f"<p>{STORY[0]}</p><p>{STORY[1]}</p>"
    assert main_text(page(f'<form id="page">{inner}</form>')) == "\n".join(STORY)
    assert main_text(page(f"{inner}<form><p>{ASIDE}</p></form>")) == "\n".join(STORY)


def test_paragraphs_full_of_links_stay_between_text_and_link_lists_go():
    linked = f'<a href="/a">{ASIDE[:70]}</a>{ASIDE[70:]}'
    links = "".join(f'<li><a href="/{i}">Page {i}</a></li>' for i in range(5))
    assert main_text(page(f"<p>{STORY[0]}</p><p>{linked}</p><ul>{links}</ul><p>{STORY[1]}</p>")) == "\n".join([STORY[0], ASIDE, STORY[1]])
    assert main_text(page(f"<p>{STORY[0]}</p><p>{STORY[1]}</p><ul>{links}</ul><p>{linked}</p>")) == "\n".join(STORY)


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).collect() == []
