"""Main-text extraction: block cutting, decoding, held-out layouts, and pages of the test tables."""

from __future__ import annotations

import html
import itertools
import re

import numpy as np

from cardflow.llm import html_text
from cardflow.llm.html_blocks import leaf_blocks
from cardflow.llm.page_layouts import labelled_pages


def texts(page):
    return [b.text for b in leaf_blocks(page)]


def test_blocks_of_broken_markup():
    assert texts("<p>One<p><b>Two<br>more<p>Three") == ["One", "Two more", "Three"]
    assert texts("a &lt;b&gt; &eacute; &amp;amp;&nbsp;\n c") == ["a <b> é &amp; c"]
    assert texts('<script>var t="</p>";</script>x<style>p{}</style><!-- no --><div title="a > b">y</div>') == ["x", "y"]
    assert texts("<script>never closed") == texts("") == texts(None) == texts("<div") == []
    assert texts("1 < 2 and 3 > 2</p></div>") == ["1 < 2 and 3 > 2"]
    assert len(texts("<div>" * 20_000 + "deep")) == 1


def test_unclosed_elements_do_not_swallow_later_ones():
    blocks = leaf_blocks('<ul class="menu"><li><a href="/">A</a><li>B</ul><div id=mainText>C</div>')
    assert [(b.text, b.tag, b.linked) for b in blocks] == [("A", "li", 1.0), ("B", "li", 0.0), ("C", "div", 0.0)]
    assert blocks[2].around == {"in div", "named main", "named text"}


def test_decoding_finds_the_best_labelling():
    model = html_text.layout_model()
    page, _ = labelled_pages(1, 77)[0]
    blocks = leaf_blocks(page)[:9]
    scores = [sum(model.weights[model.slots[f]] for f in html_text.features(b) if f in model.slots) for b in blocks]

    def score(labels):
        moves = sum(model.moves[a, b] for a, b in itertools.pairwise(labels))
        return model.first[labels[0]] + moves + sum(s[x] for s, x in zip(scores, labels))

    best = max(itertools.product((0, 1), repeat=len(blocks)), key=score)
    assert np.isclose(score(best), score([int(x) for x in model.decode(blocks)]))


def test_held_out_layouts():
    model, right, total = html_text.layout_model(), 0, 0
    for page, article in labelled_pages(200, 9):
        blocks, left = leaf_blocks(page), list(article)
        for block, inside in zip(blocks, model.decode(blocks)):
            is_article = bool(left) and block.text == left[0]
            del left[:is_article]
            right, total = right + (inside == is_article), total + 1
    assert right / total > 0.98


def test_pages_table(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet")
    found = {r.page_id: r for r in html_text.extract_pages(pages).collect()}
    assert len(found) == pages.count()
    for row in pages.collect():
        article = re.search(r"<article>(.*)</article>", row.html or "", re.S)
        want = " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article[1])).split()) if article else ""
        assert found[row.page_id].text == want and found[row.page_id].n_chars == len(want)


def test_pages_without_text(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<nav><a href='/'>Home</a></nav>"), (None, "u", "<article><p>Some text.</p></article>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS text")
    assert [(r.page_id, r.text, r.n_chars) for r in html_text.extract_pages(pages).collect()] == \
        [(1, "", 0), (2, "", 0), (3, "", 0), (None, "Some text.", 10)]
    assert html_text.extract_pages(pages.limit(0)).count() == 0
