import os
import random
import time

import numpy as np
import pytest

from loomwork.llm.main_text import container_scores, extract_main_text, page_blocks
from loomwork.llm.piece_merges import PieceEncoder, encode_pieces


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_merges_match_the_library(model):
    encoder = PieceEncoder(model, remembered=300)
    rng = random.Random(3)
    parts = list(" \n\t'sdonthe1²é日▁.,!\x85\x00") + ["<s>", "</s>", "  ", "\r\n", "<0x41>"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert np.frombuffer(encoder.encode(text), "i4").tolist() == encoder.library.encode(text)


def test_documents_match_the_library(docs, texts, no_docs, model):
    library = PieceEncoder(model).library
    rows = {r.doc_id: r for r in encode_pieces(docs, model, end_id=2).collect()}
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected = [*library.encode(text or ""), 2]
        assert rows[doc_id].ids == expected and rows[doc_id].decoded == library.decode(expected)
    assert encode_pieces(no_docs, model, end_id=2).count() == 0


# The pages below are made up for these tests.
ARTICLE = "<h1>A &amp; B</h1><p>First  <b>bold</b>\n text.<br>More.<p>Second &lt;one&gt;&nbsp;here"
EXPECTED = "A & B\n\nFirst bold text. More.\n\nSecond <one> here"
PAGES = {
    "plain": f"<html><body><nav><a href=x>Menu</a></nav><article>{ARTICLE}</article><footer>(c)</footer>",
    "classes": f"<div class='site-header'>Name</div><div class='post-12 entry'>{ARTICLE}"
    "<div class='social share'>Share this</div><form>Mail <input></form></div>"
    "<div id=comments><p>What a long comment this is, longer than all of the article text itself. Yes. Yes.</p></div>"
    "<div class=\"cookie-notice\">We use cookies</div><aside>Other news</aside>",
    "code": f"<body class='has-sidebar'><script>if (a<b) '</p>'</script><style>p{{}}</style><!-- <p>no</p> -->"
    f"<main><section>{ARTICLE}</section><script>late()</script></main><div class=ad>Buy!</div></body>",
    "cut": f"<body><div class=ads>Buy</div><main>{ARTICLE}</main><foo",
}


@pytest.mark.parametrize("same_host", [True, False])
def test_main_text_of_differently_built_pages(spark, same_host):
    rows = [
        (i, f"https://{'x' if same_host else name}.example.org/{i}", html, "old")
        for i, (name, html) in enumerate(PAGES.items())
    ]
    rows += [(90, None, None, None), (91, "no url", "", None), (92, "http://e.example", "just text", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found == {i: EXPECTED for i in range(4)} | {90: "", 91: "", 92: "just text"}
    assert extract_main_text(pages.limit(0)).count() == 0


def test_pages_of_a_host_agree_on_the_container(spark):
    long = "<div class=story><p>" + "A sentence of the story. " * 9 + "</p></div>"
    short = "<div class=story><p>Short but a story.</p></div><div class=extra><p>Some further text.</p></div>"
    rows = [(i, "http://h.example/", f"<body>{long}</body>") for i in range(5)]
    rows += [(9, "http://h.example/9", f"<body>{short}</body>"), (10, "http://other.example/", f"<body>{short}</body>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found[9] == found[10] == "Short but a story.\n\nSome further text."


def test_long_asides_within_an_article_do_not_hide_it(spark):
    comments = "<div class=comments><p>" + "A reader has much to say. " * 20 + "</p></div>"
    short = f"<article><p>A short text.</p><blockquote>A quote.</blockquote>{comments}</article><footer>(c)</footer>"
    links = f"<article><p><a href=x>A linked text</a> here.</p><ul><li><a href=y>More</a></ul>{comments}</article>"
    long = f"<article><p>{'A sentence of the text. ' * 9}</p></article>"
    rows = [(1, "http://a.example/", short), (2, "http://b.example/", links)]
    rows += [(3, "http://c.example/", long), (4, "http://c.example/4", short), (5, "http://c.example/5", links)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found[1] == found[4] == "A short text.\n\nA quote."
    assert found[2] == found[5] == "A linked text here.\n\nMore"


def test_text_beside_and_around_the_usual_container_is_kept(spark):
    def div(name, text):
        return f"<div class={name}><p>{text}</p></div>"

    usual, more = "The first part of it. " * 6, "The second part of it. " * 4
    links = "<ul><li><a href=x>" + "Another page of this site " * 12 + "</a></ul>"
    lead = f"<div class=body>{div('lead', usual)}<ul><li><a href=x>See this</a></ul></div>"
    pages = {
        "both": f"<article>{div('body', usual)}{div('more', more)}</article>",
        "apart": f"<article>{div('body', more)}{links}{div('more', usual)}</article>",
        "around": f"<article>{lead}</article>",
    }
    rows = [("usual", f"http://h.example/{i}", f"<article>{div('body', usual * 3)}</article>") for i in range(5)]
    rows += [(name, "http://h.example/", html) for name, html in pages.items()]
    rows += [("alone", "http://other.example/", pages["around"])]
    table = spark.createDataFrame(rows, "name string, url string, html string")
    found = {r.name: r.text for r in extract_main_text(table).collect()}
    first, second = usual.strip(), more.strip()
    assert found["both"] == f"{first}\n\n{second}"
    assert found["apart"] == f"{second}\n\n{first}"
    assert found["around"] == f"{first}\n\nSee this"
    assert found["alone"] == first


def test_places_with_the_same_text_on_a_host_are_left_out(spark):
    # Class names that say nothing in English, and a page that is there three times.
    def page(k):
        article = f"<h1>Title {k}</h1><p>This is the story number {k}, which no other page tells.</p>"
        return (
            f"<body><div class=fusszeile>Alle Rechte vorbehalten</div><article>{article}</article>"
            "<div class=right-rail>Most read this week</div><div class=bottom>All rights reserved</div></body>"
        )

    rows = [(k, "https://h.example/x", page(min(k, 6)), "a", "b") for k in range(9)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, page_host string, winner string")
    found = extract_main_text(pages).collect()
    assert {(r.page_host, r.winner) for r in found} == {("a", "b")} and len(found) == 9
    for row in found:
        k = min(row.page_id, 6)
        assert row.text == f"Title {k}\n\nThis is the story number {k}, which no other page tells."


def test_unclosed_containers_take_little_time():
    started = time.process_time()
    blocks = page_blocks("<div>a" * 20_000)
    assert len(blocks) == 20_000 and container_scores(blocks) == {"/div": 20_000}
    assert time.process_time() - started < 5
