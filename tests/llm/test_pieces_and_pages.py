from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from devicelens.llm import pieces
from devicelens.llm.html_text import UNSEEN, default_tree, extract_main_text, main_blocks
from devicelens.llm.url_filter import judge_pages
from tests.llm.samples import SCHEMA, odd_documents


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return pieces.default_model()


def test_pieces_round_trip_and_samples(spark, model):
    docs = odd_documents(spark)
    encoded = pieces.encode_pieces(docs, model, samples=3)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    decoded = pieces.decode_pieces(encoded, model).collect()
    assert len(decoded) == docs.count()
    assert all(r["text"] == (texts[r["doc_id"]] or "") for r in decoded)
    samples = encoded.select("doc_id", "round_trip", F.explode("samples").alias("s")).select("doc_id", "round_trip", "s.*")
    again = pieces.decode_pieces(samples, model).collect()
    assert all(r["text"] == (texts[r["doc_id"]] or "") for r in again)
    assert all(r["round_trip"] and len({tuple(s["ids"]) for s in r["samples"]}) == len(r["samples"]) for r in encoded.collect())
    assert encoded.orderBy("doc_id").collect() == pieces.encode_pieces(docs, model, samples=3).orderBy("doc_id").collect()
    assert pieces.encode_pieces(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_inclusion_scores_are_unbiased(model):
    lattice = pieces.build_lattice(model)
    processor = pieces.sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = np.array(processor.encode("the cat"), np.int32)
    drawn = [pieces.sample_segmentations(lattice, ids, 2, seed) for seed in range(4000)]
    mass = [sum(np.exp(p - q) for _, p, q in own) for own in drawn]
    assert abs(np.mean(mass) - 1) < 0.05
    first = [tuple(own[0][0]) for own in drawn]
    expected = {tuple(s): np.exp(p) for own in drawn for s, p, _ in own}
    assert all(abs(first.count(s) / len(first) - p) < 0.04 for s, p in expected.items())


def test_every_way_to_cut_a_text_is_drawn(model):
    lattice = pieces.build_lattice(model)
    processor = pieces.sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = np.array(processor.encode("those  cats"), np.int32)
    text = "".join(processor.id_to_piece(ids.tolist()))
    ways = [[()]]
    for end in range(1, len(text) + 1):
        found = [(begin, processor.piece_to_id(text[begin:end])) for begin in range(end)]
        ways.append([(*way, i) for begin, i in found if i != processor.unk_id() for way in ways[begin]])
    drawn = pieces.sample_segmentations(lattice, ids, len(ways[-1]) + 1, 1)
    assert {tuple(s.tolist()) for s, _, _ in drawn} == set(ways[-1])
    assert len(drawn) == len(ways[-1])
    assert abs(sum(np.exp(p) for _, p, _ in drawn) - 1) < 1e-9


def test_samples_do_not_depend_on_other_texts_or_on_the_way_of_walking(model, monkeypatch):
    lattice = pieces.build_lattice(model)
    processor = pieces.sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["", "unbroken" * 400, "the cat sat", "  ", "the cat sat", *(f"word{i} " * 3 for i in range(40))]
    ids = [np.array(x, np.int32) for x in pieces.encode_texts(processor, texts)]
    seeds = [-3, 5, 7, 8, 7, *range(40)]
    together = pieces.sample_texts(lattice, ids, 3, seeds)
    alone = [pieces.sample_segmentations(lattice, own, 3, seed) for own, seed in zip(ids, seeds, strict=True)]
    monkeypatch.setattr(pieces, "FEW", 0)
    stepwise = pieces.sample_texts(lattice, ids, 3, seeds)
    for text, *found in zip(texts, together, alone, stepwise, strict=True):
        for a, b, c in zip(*found, strict=True):
            assert processor.decode(a[0].tolist()) == text
            assert a[0].tolist() == b[0].tolist() == c[0].tolist()
            assert a[1:] == pytest.approx(b[1:]) and a[1:] == pytest.approx(c[1:])


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Site</a></header><nav><ul><li><a href=/a>Menu</a></li></ul></nav><div class="ad">Buy this now for less money</div>
<main><article><h1>Tea &amp;  more</h1><p>One <b>bo</b>ld <a href='x>y'>link</a>&nbsp;here.<p>If 4 < 5<br>then<!-- <p>no</p> -->
<form><input>Send</form><aside>Side note that is quite long indeed</aside><p>End.</p></article><section id="comments"><p>Nice one</p></section></main>
<footer>&copy; me</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = [(1, PAGE), (2, None), (3, ""), (4, "<p"), (5, "a < b &lt; c"), (5, "a < b &lt; c"), (6, "<div>" * 3000 + "<article><p>deep</p>")]
    found = extract_main_text(spark.createDataFrame(pages, "page_id int, html string").withColumn("text", F.lit("?")))
    texts = [(r["page_id"], r["text"]) for r in found.orderBy("page_id").collect()]
    assert texts[0] == (1, "Tea & more One bold link here. If 4 < 5 then End.")
    assert texts[1:3] == [(2, ""), (3, "")]
    assert texts[-1] == (6, "deep")
    assert len(texts) == len(pages)


@pytest.mark.parametrize("name", sorted(UNSEEN))
def test_elements_without_end_tag_hide_no_text(name):
    assert main_blocks(f"<article><p>One</p><{name} id=a><p>Two</p></article>", default_tree()) == ["One", "Two"]


def test_options_end_at_the_next_one_or_with_their_list():
    page = "<header><input list=x><datalist id=x><option value=a>A<option value=b>B</datalist></header><article><p>One</p>{}<p>Two</p></article>"
    for more in ("", "<select><option>C</option></select>", "<select><option>C<option>D</select>", "<button>E</button>"):
        assert main_blocks(page.format(more), default_tree()) == ["One", "Two"]
    assert main_blocks("<article><button><p>One</p><button>B</button><p>Two</p></article>", default_tree()) == ["One", "Two"]


@pytest.mark.parametrize("start", ["<main class='site-main has-sidebar'>", "<div class='content with-sidebar'>", "<div id=social><article class='post tag-advertising'>"])
def test_names_of_containers_around_the_main_text_do_not_hide_it(start):
    text = " ".join(["word"] * 40)
    page = f"<body>{start}<p>{text}</p><p>{text}</p><div class=sidebar><p>Side note</p></div>"
    assert main_blocks(page, default_tree()) == [text, text]


def test_words_and_links_decide_in_articles_and_side_parts():
    text = " ".join(["word"] * 150)
    links = "".join(f"<li><a href=/{i}>More to read</a></li>" for i in range(4))
    assert main_blocks(f"<article><h1>Tea</h1><p>{text}</p><ul>{links}</ul></article>", default_tree()) == ["Tea", text]
    assert main_blocks(f"<form><p>{text}</p><p>{text}</p><p>Send</p></form>", default_tree()) == [text, text]
    assert main_blocks(f"<div hidden><p>{text}</p><p>{text}</p></div>", default_tree()) == []


def test_page_verdicts(spark):
    pages = [
        (1, "http://WWW.Example.NET/en/x?q", None, "www.example.net", "/en/x", "example.net/en/", "allow"),
        (2, "https://a.net/b#c/d", "", "a.net", "/b", "net/", "block"),
        (3, "https://a.net?x", "", "a.net", "", None, "block"),
        (4, "https://good.org/fr/", '<a class=b href="//friend.com/x">', "good.org", "/fr/", "org/fr/", "allow"),
        (5, "http://friend.com/a", "<p>", "friend.com", "/a", None, "allow"),
        (6, "http://farm.com/a", "<A HREF='http://a.net/'>x</A>", "farm.com", "/a", None, "block"),
        (7, None, PAGE, "", "", None, "allow"),
        (8, "no address", PAGE, "", "", None, "allow"),
        (9, "x://notexample.net.com/de/", PAGE, "notexample.net.com", "/de/", None, "allow"),
        (2, "https://a.net/b#c/d", "", "a.net", "/b", "net/", "block"),
    ]
    table = spark.createDataFrame([p[:3] for p in pages], "page_id int, url string, html string").withColumn("host", F.lit("?"))
    found = judge_pages(table).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, found), key=str) == sorted(((p[0], *p[3:]) for p in pages), key=str)
    assert judge_pages(table.limit(0)).count() == 0


LONG = "word " * 130


@pytest.mark.parametrize("start", ['<article title="The hidden city">', '<div class="content hidden md:block">', '<article data-note="display: none">'])
def test_hidden_is_an_attribute_not_a_word_in_one(start):
    assert main_blocks(f"{start}<p>{LONG}</p>", default_tree()) == [LONG.strip()]


@pytest.mark.parametrize("start", ["<div hidden>", '<div class="a" hidden="">', '<div style="color: red; display: none">', "<div aria-hidden=true>"])
def test_hidden_parts_are_not_text(start):
    assert main_blocks(f"<article><p>{LONG}</p>{start}<p>Unseen</p></div></article>", default_tree()) == [LONG.strip()]


@pytest.mark.parametrize("side", ["<footer>{}</footer>", "<aside>{}</aside>", "<section class=comments>{}</section>"])
def test_long_side_parts_go_and_short_endings_stay(side):
    ending = "And that was the end of it all"
    page = f"<article><p>{LONG}</p></article><p>{ending}</p>" + side.format(f"<p>{LONG}</p>" * 3)
    assert main_blocks(page, default_tree()) == [LONG.strip(), ending]
