"""Page operators: extraction on made-up layouts, archives by round trip."""

from __future__ import annotations

import io
from collections import Counter

import numpy as np
import pytest

from lapidary.llm import html_text, warc

# A made-up page with the usual parts around an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p><p>no</p>";</script></head><body>
<header><a href="/">Home</a> Site name</header><nav><ul><li><a href="/a">One</a></li><li><a href='x>y'>Two</a></li></ul>
</nav><div class="cookie-notice">We use cookies to make this site work for you and our many partners</div>
<article><h1>A &amp; B</h1><p>First   paragraph with <b>bold</b>&nbsp;words<br>and a <a href="/l">link</a>.
<p>Short.</p><form><p>Your name</p><input></form><!-- <p>hidden</p> --><p>1 &lt; 2 &#233;</p></article>
<div id="comments"><p>I liked this article a lot and want to say so in a long comment without links.</p></div>
<aside><p>Other things to read on another day</p></aside><footer>&copy; 2020 Somebody</footer></body></html>"""


def test_main_text_of_a_page():
    table = np.array(html_text.LABELLED_BLOCKS, dtype=float)
    tree = html_text.train_tree(table[:, :-1], table[:, -1])
    assert html_text.main_text(PAGE, tree) == "A & B\nFirst paragraph with bold words and a link.\nShort.\n1 < 2 é"


LONG = "This made-up paragraph has as many words as a usual one in a longer text about nothing in particular " * 3


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=x><body><article><p>{}</p></article></body></html>",
    "<head><title>T<body><article><p>{}</p></article>",
    "<body><svg class=x/><article><p>{}</p></article><svg><text>no</text></svg></body>",
    "<body><svg><text>no</text><path/></svg><script src='x'/><div><p>{}</p></div>",
    "<body><div><button>no</div><article><p>{}</p></article><button>no</button>",
    "<body><select><option>no<main><p>{}</p></main>",
    "<body><form action=x><input type=hidden><div><p>{}</p></div><select><option>no</option></select></form>",
    "<body><main><form><p>{}</p><button>no</button></form></main>",
])
def test_text_after_unclosed_elements_and_in_forms(page):
    table = np.array(html_text.LABELLED_BLOCKS, dtype=float)
    tree = html_text.train_tree(table[:, :-1], table[:, -1])
    assert html_text.main_text(page.format(LONG), tree) == LONG.strip()


@pytest.mark.parametrize(("page", "kept"), [
    ('<div class="content-sidebar-wrap"><article><p>{}</p></article></div>', True),
    ('<div class="site has-sidebar"><div><p>{}</p></div></div>', True),
    ('<div id="header"><div><main><p>{}</p></main></div></div>', True),
    ('<div class="sidebar"><div><p>{}</p></div></div>', False),
    ('<div class="site-footer"><p>{}</p></div>', False),
    ('<div class="related-posts"><article><p>{}</p></article></div>', False),
    ('<aside><article><p>{}</p></article></aside>', False),
])
def test_articles_inside_named_wrappers(page, kept):
    table = np.array(html_text.LABELLED_BLOCKS, dtype=float)
    tree = html_text.train_tree(table[:, :-1], table[:, -1])
    assert html_text.main_text(page.format(LONG), tree) == (LONG.strip() if kept else "")


MENU = '<ul><li><a href="/">Home</a><li><a href="/n">All news</a><li><a href="/c">Contact us</a></ul>'


# Made-up pages in usual layouts, with the text that a reader would call the article.
@pytest.mark.parametrize(("page", "text"), [
    ('<article><header class="entry-header"><h1>A headline</h1></header><p>{}</p></article>', "A headline\n{}"),
    ('<article><div class="article-header"><h1>A headline</h1></div><p>{}</p></article>', "A headline\n{}"),
    ('<article><p>{}</p><p class="ad">Buy two made-up things today</p><p>The end.</p></article>', "{}\nThe end."),
    ('<main><p>{}</p><h2>Sources</h2><ul><li><a href="a">First source</a><li><a href="b">Second</a></ul></main>',
     "{}\nSources\nFirst source\nSecond"),
    ('<article><p>{}</p><p><a href="a">A paragraph that is one link</a></p><p class="lead">Last.</article>',
     "{}\nA paragraph that is one link\nLast."),
    ('<article><p>{}</p><div class="share-bar">Share this</div><div class="comments"><p>Nice one</p></div></article>', "{}"),
    ("<div id=nav>" + MENU + "</div><div><h1>The lake</h1><p>{}</p><p>Is it deep?</p><p>Yes.</p><p>How deep?</p></div>",
     "The lake\n{}\nIs it deep?\nYes.\nHow deep?"),
    (MENU + "<div><h1>Soup</h1><p>{}</p><ul><li>two onions</li><li>salt</li><li>some water</li></ul></div>" + MENU,
     "Soup\n{}\ntwo onions\nsalt\nsome water"),
    ("<form action=x>" + MENU + "<div><p>{}</p><p>Short words.</p></div><form><p>Your mail</p><input></form></form>",
     "{}\nShort words."),
    ("<body><p>One short paragraph.</p></body>", "One short paragraph."),
    (MENU + "<table><tr><td><p>{}<p>Closing words.</td></tr></table><div class=footer>All rights kept</div>",
     "{}\nClosing words."),
    ("<div class=top>My site</div>" + MENU + "<div><p>{}</p></div><p class='cookie-notice'>We use cookies</p>", "{}"),
    (MENU + '<div class="post"><h2>Verses</h2><p>A line<p>Another line<p>The last line</div>' + MENU,
     "Verses\nA line\nAnother line\nThe last line"),
])
def test_usual_layouts(page, text):
    table = np.array(html_text.LABELLED_BLOCKS, dtype=float)
    tree = html_text.train_tree(table[:, :-1], table[:, -1])
    assert html_text.main_text(page.replace("{}", LONG), tree) == text.replace("{}", LONG.strip())


def test_tree_on_held_out_blocks():
    table = np.array(html_text.LABELLED_BLOCKS, dtype=float)
    right = 0
    for fold in range(7):
        held = np.arange(len(table)) % 7 == fold
        tree = html_text.train_tree(table[~held, :-1], table[~held, -1])
        right += sum(html_text.classify(tree, tuple(row[:-1])) == bool(row[-1]) for row in table[held])
    assert right >= 0.85 * len(table)


def test_extraction_of_odd_pages(spark):
    rows = [(1, "u", None), (2, "u", ""), (3, None, "<p"), (3, None, "<p"), (None, "u", PAGE), (5, "u", "<script>x"),
            (6, "u", "<article>" + "<div>" * 500 + "deep text" + "&amp;" * 2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'clash' text")
    found = html_text.extract_text(pages).collect()
    assert Counter(r.page_id for r in found) == Counter(r[0] for r in rows)
    by_id = {r.page_id: r.text for r in found}
    assert by_id[1] == by_id[2] == by_id[5] == "" and by_id[6] == "deep text" + "&" * 2000
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_articles_of_sample_pages(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    for row in html_text.extract_text(pages).join(pages.select("page_id", "html"), "page_id").collect():
        article = row.html.partition("<article>")[2].partition("</article>")[0]
        words = [word for block in html_text.text_blocks(f"<article>{article}</article>") for word in block.text.split()]
        assert row.text.split() == words


@pytest.mark.parametrize("revisit_bytes", [0, 10])
def test_archives_give_back_every_page(spark, tmp_path, revisit_bytes):
    big = "<p>" + "long page " * 50_000
    rows = [(1, "http://a/ b\r\n", "same page text"), (2, "u", "same page text"), (0, None, "same page text"), (3, "u", ""),
            (4, "u", None), (5, "u", big), (6, "u", "é ß"), (6, "u", "é ß"), (None, "u", "same page text"),
            *((i, "u", f"<html>page {i} of many alike</html>" * 20) for i in range(10, 60))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    found = warc.archive_pages(pages, str(tmp_path), revisit_bytes).collect()
    assert len(found) == len(rows)
    first = {"same page text": 0, "": 3 if revisit_bytes == 0 else None}
    expected = Counter()
    for page_id, _, text in rows:
        payload = (text or "").encode()
        target = first.get(text or "")
        refers = target if target is not None and page_id != target else None
        expected[page_id, "response" if refers is None else "revisit", refers, None if refers is not None else payload,
                 len(payload), warc.sha1_base32(payload)] += 1
    assert Counter((r.page_id, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload),
                    r.payload_bytes, r.payload_digest) for r in found) == expected


def test_archive_starts_with_its_dictionary():
    records = [warc.warc_record(i, "u", b"<html>some page text %d</html>" % i * 30, None, "2024-01-01T00:00:00Z")
               for i in range(200)]
    data = warc.compress_archive(records)
    assert data[:4] == bytes.fromhex("5d2a4d18") and int.from_bytes(data[4:8], "little") > 0
    assert [body for _, body in warc.read_records(io.BytesIO(data))] == [r.split(b"\r\n\r\n", 1)[1][:-4] for r in records]


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_pages(pages, str(tmp_path)).count() == 0
