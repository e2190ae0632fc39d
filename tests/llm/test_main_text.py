"""Article extraction: pages made from known blocks give those blocks back, whatever stands around them."""

from __future__ import annotations

import html
import random

import pytest

from shoplens.llm.main_text import article_text, main_texts

NOISE = [
    '<nav><ul><li><a href="/">Home</a></li><li><a href="/a">A long list, of links, to other pages of this site</a></li></ul></nav>',
    '<div class="ad">Buy this, now, and that as well, before it is gone for ever and ever.</div>',
    '<div id="cookie-notice"><p>We use cookies, as every page does, and we tell you so at some length.</p></div>',
    "<script>var t = '<p>not, a, text</p>';</script><style>p { margin: 0 }</style>",
    '<aside><p>In other news, something happened, somewhere, to someone, for some reason.</p></aside>',
    '<form action="/search"><label>Search, find or browse</label><input name="q"><select><option>all</option></select></form>',
    '<section class="comments"><article><p>First! I read all of it, and I disagree, with each and every word of it.</p></article></section>',
    '<div role="navigation">Previous, next</div><div style="display: none">Hidden, but long enough, to be found</div>',
    "<header><h2>The site, its name</h2></header>",
    "<footer><p>All rights reserved, by us, in all countries of the world.</p></footer>",
    "<!-- <p>a remark</p> --><![odd[ section ]]>",
]
FRAMES = [
    "<article>{}</article>",
    "<main><div>{}</div></main>",
    '<div class="page with-sidebar"><main><article>{}</article></main></div>',
    '<form id="whole-page"><div class="content">{}</div></form>',
    "<table><tr><td>{}</td></tr></table>",
    "{}",
]


def page(rng, blocks, frame):
    markup = []
    for i, block in enumerate(blocks):
        text = html.escape(block).replace(" ", rng.choice([" ", "\n\t ", "<br>", " <b>"]), 1)
        tag = "h1" if not i else rng.choice(["p", "p", "blockquote", "pre"])
        markup.append(f"<{tag}>{text}" + ("" if tag == "p" and rng.random() < 0.3 else f"</{tag}>"))
    around = [rng.sample(NOISE, 5), rng.sample(NOISE, 5)]
    return f"<!DOCTYPE html><html><head><title>T</title></head><body>{''.join(around[0])}{frame.format(''.join(markup))}{''.join(around[1])}</body></html>"


@pytest.mark.parametrize("frame", FRAMES)
def test_known_blocks_come_back(frame):
    rng = random.Random(frame)
    for _ in range(60):
        word = lambda: "".join(rng.choice("abcdé<&,") for _ in range(rng.randint(1, 8)))
        blocks = [" ".join(word() for _ in range(rng.randint(2, 60))) for _ in range(rng.randint(3, 9))]
        assert article_text(page(rng, blocks, frame)).split("\n") == blocks


def test_siblings_and_inner_parts_stay():
    text = "A sentence, with commas, that is long enough to count. " * 3
    one, two = (f"<div><p>{text}{n}</p><div><ul><li>point {n}</li></ul></div></div>" for n in (1, 2))
    linked = f'<div><a href="/x">{text}</a></div>'
    got = article_text(f"<body><div><h1>Title</h1>{one}{linked}{two}</div></body>")
    assert got.split("\n") == ["Title", f"{text}1", "point 1", f"{text}2", "point 2"]


def test_character_references_and_white_space():
    assert article_text("<p>caf&eacute;&#33;  &lt;b&gt; &amp;am\n\n&#x1F600; R&amp;D &am<br>end") == "café! <b> &am 😀 R&D &am end"


@pytest.mark.parametrize("page", ["", "<p>", "</div></p>", "<nav>only a menu</nav>", "<!-- <p>a remark</p> -->", "<![if x]>", "<div>" * 3000])
def test_pages_without_text(page):
    assert article_text(page) == ""


def test_table_keeps_its_other_columns(spark):
    rows = [(1, "u", "<p>one</p>", "old"), (1, "u", "<p>one</p>", "old"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = main_texts(pages)
    assert got.columns == ["page_id", "url", "text"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "u", "one"), (1, "u", "one"), (None, None, "")]
    assert main_texts(pages.limit(0)).count() == 0
