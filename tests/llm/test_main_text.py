"""Pages as people write them: nothing of the article may be lost.  All pages are made up."""

from __future__ import annotations

import time

import pytest

from ridelake.llm import main_text
from ridelake.llm.main_text import Page

PAGES = {
    '<article><p>a <svg class="i" /> b</p><p>c</p></article>': "a b|c",
    '<article><p>a <iframe src="x" /> b</p><p>c</p></article>': "a b|c",
    "<article><p>a</p><script src=x /><p>b</p></article>": "a|b",
    "<p data-a=it's>a</p><p>b</p>": "a|b",
    '<p>a <a title="it"s" href=x>b</a> c</p>': "a b c",
    '<article><h2 id="social-life-of-bees">a</h2><section id="related-work"><p class="share-price">b</p></section></article>': "a|b",
    '<article><section id="ad-hoc-methods">a</section></article>': "a",
    '<article><p>a</p><div class="ad">x</div><div class="comments"><p>y</p></div><form><p>z</p></form></article>': "a",
    '<form action="/"><header>x</header><h1>a</h1><p>b</p><div class="main-nav">y</div><form><p>mail</p></form></form>': "a|b",
    "<div><p>" + "long text " * 9 + "</p></div><article>teaser</article>": ("long text " * 9).strip() + "|teaser",
    "<article><p>a</p></article><div>x</div>": "a",
    "a < b <3 c &lt; d <!-- x > y --> e <!--> f <? g > h </ > i": "a < b <3 c < d e f h i",
    "<p>a<p>b<ul><li>c<li>d</ul></span></p>e": "a|b|c|d|e",
    "<select><option>x<option>y</select><p>a<button>x</button></p><title>t</title>": "a",
    "<SCRIPT>if (a </b) '</p>'</SCRIPT ><P CLASS=x>a</P>": "a",
    "<textarea>x": "x",
}


@pytest.mark.parametrize("source", PAGES, ids=range(len(PAGES)))
def test_text_of_a_page(source):
    assert Page(source).text().replace("\n\n", "|") == PAGES[source]


def _texts(spark, pages):
    frame = spark.createDataFrame([(i, "//host.example/", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    return {r["page_id"]: r["text"].split("\n\n") for r in main_text.extract_main_text(frame).collect()}


def test_lines_that_pages_share_stay_among_their_own(spark):
    menu = '<div><a href="/">Home</a> <a href="/all">All recipes</a></div>'
    pages = [
        f"<body>{menu}<h1>Dish {i}</h1><h2>Ingredients</h2><p>{i} eggs</p><h2>Method</h2><p>Bake at 180.</p><p><a href=/>More</a></p></body>"
        for i in range(6)
    ]
    for i, text in _texts(spark, pages).items():
        assert text == [f"Dish {i}", "Ingredients", f"{i} eggs", "Method", "Bake at 180."]


def test_boxes_that_pages_share_go(spark):
    box = "<div><p>Join our club</p><p>Ten offers a week</p></div>"
    pages = [f"<article><h1>Story {i}</h1>{box}<div>The end</div></article><div>All rights reserved</div>" for i in range(6)]
    for i, text in _texts(spark, pages).items():
        assert text == [f"Story {i}", "The end"]


@pytest.mark.parametrize(
    "source",
    ["<a ", "<a b='", '<p a="', "<div>", "<div></p>", "<div></b></i>", "<script>", "<!--", "<!-- x", "</", "<", "<svg ", "&amp", "<p <p>"],
)
def test_time_grows_with_the_length(source):
    def seconds(size):
        page, began = source * (size // len(source)), time.process_time()
        Page(page)
        return time.process_time() - began

    assert seconds(1_000_000) < 10
