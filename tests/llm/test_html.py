import time

import pytest
from filmlake.llm.html import extract_text, main_text

# Pages made up for the tests.
STORY = ["The river rose, slowly at first.", "By noon, the lower streets were under water; nobody had slept.", "It fell again on Sunday."]
PARAGRAPHS = "".join(f"<p>{p}</p>\n" for p in STORY)
CHROME = """<!DOCTYPE html><html><head><title>River | The Paper</title><style>p{color:red}</style>
<script>if (1 < 2) document.write("<p>An advert, for you.</p>");</script></head><body class="has-sidebar">
<header><h1>The Paper</h1><p>All the news, every day.</p></header>
<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>
<div id="cookie-notice"><p>We use cookies, and so do our partners, to make this site better for you.</p></div>"""
REST = """<aside><p>Other people also read this, and that.</p></aside>
<div class="ad-slot">Buy a boat, now. It floats.</div>
<section id="comments"><h2>Comments</h2><div class="comment"><p>I was there, and it was worse than you say.</p></div></section>
<form action="/s"><label>Search</label><input name="q"></form><footer>&copy; The Paper. All rights reserved.</footer></body></html>"""


def _page(article):
    return CHROME + article + REST


@pytest.mark.parametrize("article", [
    f"<article><h1>A wet week</h1>{PARAGRAPHS}</article>",
    f"<main><article class='post'><header class='entry-header'><h1>A wet week</h1></header>{PARAGRAPHS}"
    "<div class='share-buttons'>Share this, please.</div></article></main>",
    f"<div class='page'><div class='post-body'><h1>A wet week</h1>{PARAGRAPHS}</div></div>",
    f"<div class='page'><h1>A wet week</h1><div class='text'>{PARAGRAPHS}</div></div>",
    f"<form id='aspnetForm'><div><article><h1>A wet week</h1>{PARAGRAPHS}</article></div></form>",
    f"<table><tr><td><a href='/a'>One</a><td><h1>A wet week</h1>{PARAGRAPHS}</table>",
], ids=["article", "main", "div", "title-above", "form-around", "table"])
def test_layouts(article):
    assert main_text(_page(article)) == "\n\n".join(["A wet week", *STORY])


def test_blocks_and_characters():
    page = """<article><p>Fish &amp; chips,&nbsp;&#163;3 &lt;b&gt;<br>or   <b>so</b>.<p>An <i>un</i>closed one
      <!-- no </p> --> here.<ul><li>First, a point.<li>Then another.</ul>A tail.<pre>a = 1
    b = 2</pre><ul class=more><li><a href=x>More</a><li><a href=y>And more</a></ul></article>"""
    assert main_text(page).split("\n\n") == ["Fish & chips, £3 <b> or so.", "An unclosed one here.", "First, a point.", "Then another.",
                                             "A tail.", "a = 1 b = 2"]


@pytest.mark.parametrize("page", [None, "", "   ", "<html></html>", "<nav><a href=/>Home</a></nav>", "<!-- open", "<p", "</p></div>"])
def test_pages_without_text(page):
    assert main_text(page) == ""


def test_plain_text_is_its_own_article():
    assert main_text("5 < 6 &amp; 7 > 3") == "5 < 6 & 7 > 3"


@pytest.mark.parametrize("part", ["<div>", "<p>word ", "</p>", "<a \"", "<a '", "<", "&", "<b>", "<script", "<li><ul>", "<!--", "<td>x"])
def test_time_grows_with_length(part):
    start = time.perf_counter()
    main_text("<div>" * 20_000 + part * 50_000)
    assert time.perf_counter() - start < 10


def test_rows(spark):
    page = _page(f"<article>{PARAGRAPHS}</article>")
    pages = spark.createDataFrame([(1, page, "x", 5), (1, page, "x", 5), (2, None, None, None), (None, "", "", 0)],
                                  "page_id long, html string, text string, `n.chars` long")
    got = extract_text(pages)
    assert got.columns == [*pages.columns, "_text", "n_chars"]
    text = "\n\n".join(STORY)
    assert sorted((r["_text"], r.n_chars) for r in got.collect()) == [("", 0), ("", 0), (text, len(text)), (text, len(text))]
    assert extract_text(pages.limit(0)).count() == 0
