"""Main text of pages: held-out accuracy, Viterbi against all labellings, and pages with flaws (all made up for the test)."""

from __future__ import annotations

from itertools import product

import pytest

from copyaudit.llm.extraction import block_labels, extract_main_text, learn_extractor
from copyaudit.llm.page_blocks import text_blocks
from copyaudit.llm.page_samples import labelled_pages

PROSE = "A long paragraph of the article, with some commas, that goes on for a while. It even has two sentences."


@pytest.fixture(scope="module")
def extractor():
    return learn_extractor(labelled_pages(1000))


def test_held_out_pages(extractor):
    wrong = blocks = 0
    for html, text in labelled_pages(200, seed=7):
        found = text_blocks(html)
        assert "\n".join(b.text for b, known in zip(found, block_labels(found, text)) if known) == text
        blocks += len(found)
        wrong += sum(a != b for a, b in zip(block_labels(found, text), extractor.is_article(found)))
    assert wrong < 0.02 * blocks


def test_labels_are_the_most_likely_ones(extractor):
    for html, _ in labelled_pages(40, seed=3):
        blocks = text_blocks(html)[:9]
        scores = [extractor.score(b) for b in blocks]
        best = max(product((0, 1), repeat=len(blocks)), key=lambda labels: sum(s * x for s, x in zip(scores, labels)) + sum(
            extractor.steps[x][y] for x, y in zip(labels, labels[1:])))
        assert extractor.is_article(blocks) == list(map(bool, best))


def test_other_parts_go(extractor):
    page = f"""<!DOCTYPE html><html><head><title>Not this</title><style>p{{}}</style><script>var t="</p>";</script><body>
<header><a href=/>Site</a></header><nav><ul><li><a href=/a>Menu</a><li><a href=/b>More</a></ul></nav>
<div class="cookie-notice">We use cookies. {PROSE}</div><!-- <p>hidden</p> --><main><article><h1>Title &amp; more</h1>
<p>{PROSE}<br>Next &lt;line&gt;
  here<p><b>Unclosed<select><option>x<option>y</select><div class=ad>Buy: {PROSE}</div><p>{PROSE}</p></article>
<section class="comments"><p>Reader says: {PROSE}</p></section></main><aside><p>Aside. {PROSE}</p></aside>
<form><p>Leave your address</p></form><footer>&copy; 2020 us</footer>"""
    assert extractor.main_text(page) == f"Title & more\n{PROSE} Next <line> here\nUnclosed\n{PROSE}"


def test_rows_with_odd_pages(spark, extractor):
    html = [None, "", "<p>", "<script>only", f"<article><p>{PROSE}</p><p>cut off <b cla", f"<article><p>{PROSE}</p></article>",
            "<article>" + f"<p>{PROSE}</p>" * 20_000]
    pages = spark.createDataFrame([(i // 2, None, h, "x") for i, h in enumerate(html)], "page_id int, url string, html string, text string")
    rows = extract_main_text(pages.coalesce(1), extractor).collect()
    assert [r.text for r in rows] == ["", "", "", "", f"{PROSE}\ncut off", PROSE, "\n".join([PROSE] * 20_000)]
    assert [r.n_chars for r in rows] == [len(r.text) for r in rows]
    assert extract_main_text(pages.limit(0), extractor).count() == 0
    assert learn_extractor([]).main_text(html[5]) == ""
