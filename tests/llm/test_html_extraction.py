import html
import itertools
import re

import numpy as np
import pytest

from moodmill.llm.dom import DomForest
from moodmill.llm.html_extraction import MainTextModel, decode_tree, extract_main_text
from moodmill.llm.page_layouts import generate_page, generate_pages
from moodmill.llm.tables import read_table
from tests.llm.corpora import to_multiset

# Synthetic news page written for these tests.
ARTICLE_BLOCKS = [
    "Harbour bridge reopens",
    "The bridge over the old harbour reopened on Monday, after repairs that took fourteen months & cost €3 million.",
    "What changes",
    "Lorries may cross again.",
    "Cyclists get a lane.",
    "Engineers say that the new deck, which is lighter than the old one, should last for another sixty years.",
]
NEWS_PAGE = f"""<!DOCTYPE html><html><head><title>Town news</title><style>p {{ margin: 0 }}</style></head><body>
<div id="cookieConsent"><p>We use cookies to improve your visit, and to show adverts.</p><button>Fine</button></div>
<header><a href="/">Town news</a><nav><ul><li><a href="/a">Sport</a><li><a href="/b">Weather</a></ul></nav></header>
<div class="layout with-sidebar"><main><article><h1>{ARTICLE_BLOCKS[0]}</h1>
  <p>The bridge over the <a href="/h">old har<b>bour</b></a> reopened on Monday,<br>after repairs
     that took fourteen&nbsp;months &amp; cost &#x20AC;3 million.<script>show("</p><p>advert")</script>
  <div class="ad-slot">Buy two loaves and get the third one free, this week only.</div>
  <h2>{ARTICLE_BLOCKS[2]}</h2><ul><li>{ARTICLE_BLOCKS[3]}<li>{ARTICLE_BLOCKS[4]}</ul><!-- <p>draft</p> -->
  <p>{ARTICLE_BLOCKS[5]}<span style="display: none">tracking</span></p></article>
  <section id="comments"><h3>2 comments</h3><article class="comment"><p>About time, I have been driving around the
  harbour for more than a year now, and it has cost me a fortune in petrol.</p></article></section>
  <form><p>Get our letter every Friday.</p><input name="mail"></form></main>
<aside><h3>Most read</h3><p>Ten walks for a rainy Sunday, and where to find tea afterwards.</p></aside></div>
<footer>&copy; Town news</footer>"""


@pytest.fixture(scope="module")
def model(spark):
    return MainTextModel.fit(generate_pages(spark))


def test_extracts_article_and_removes_boilerplate(model):
    div_page = NEWS_PAGE
    for tag, css_class in dict(
        article="post", main="content", aside="sidebar", nav="menu", footer="foot"
    ).items():
        div_page = re.sub(
            rf"<(/?){tag}\b",
            r"<\1div",
            div_page.replace(f"<{tag}>", f'<div class="{css_class}">'),
        )
    assert (
        model.extract(DomForest([NEWS_PAGE, div_page]))
        == ["\n".join(ARTICLE_BLOCKS)] * 2
    )


def test_exact_match_rate_is_high_on_held_out_layouts(model):
    pages = [generate_page(seed) for seed in range(10**6, 10**6 + 400)]
    texts = model.extract(DomForest(page["html"] for page in pages))
    assert sum(text == page["text"] for text, page in zip(texts, pages)) > 0.95 * len(
        pages
    )


def test_extracted_text_matches_article_element_on_sample_pages(
    spark, model, sample_dir
):
    for page in extract_main_text(
        read_table(spark, sample_dir, "pages"), model, keep=["html"]
    ).collect():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert page.text == "\n".join(filter(None, lines))


def test_handles_malformed_and_edge_case_pages(spark, model):
    # Most of this markup is deliberately malformed.
    long_lines = [
        f"Line {number} of a very long article, with 😀." for number in range(40_000)
    ]
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "<script>never closed <p>text", ""),
        (
            4,
            "<nav><a href=/>Home</a></nav><article></article><footer>Imprint</footer>",
            "",
        ),
        (
            5,
            f"</div></p><![odd[ x ]]><article><h1>Title</h2><p>a < b &#{'9' * 5000};<p class",
            "Title\na < b �",
        ),
        (6, "<div>" * 20_000 + f"<article><p>{ARTICLE_BLOCKS[5]}", ARTICLE_BLOCKS[5]),
        (7, "<article><p>" + "<p>".join(long_lines), "\n".join(long_lines)),
        *[(None, NEWS_PAGE, "\n".join(ARTICLE_BLOCKS))] * 2,
    ]
    pages_df = spark.createDataFrame(
        [case[:2] for case in cases], "page_id long, html string"
    )
    pages_df = pages_df.selectExpr(
        "*", "string(NULL) AS url", "'other' AS text", "-1 AS n_chars"
    )
    assert to_multiset(extract_main_text(pages_df, model).collect()) == to_multiset(
        (page_id, None, text, len(text)) for page_id, _, text in cases
    )
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_model_learns_main_text_from_labelled_pages(spark):
    pages = [
        (
            f"<article><p>Skip {n}.</p></article><aside><p>Keep {n}.</p></aside>",
            f"Keep {n}.",
        )
        for n in range(30)
    ]
    labelled_df = spark.createDataFrame(
        [*pages, (None, None)], "html string, text string"
    )
    assert MainTextModel.fit(labelled_df, n_trees=2).extract(
        DomForest([pages[0][0]])
    ) == ["Keep 0."]
    with pytest.raises(ValueError, match="no pages"):
        MainTextModel.fit(labelled_df.limit(0))


def test_decode_tree_finds_highest_scoring_rooted_subtree():
    rng = np.random.default_rng(0)
    for _ in range(100):
        parent, log_odds = np.array(
            [rng.integers(max(node, 1)) for node in range(8)]
        ), rng.normal(size=8)
        masks = (np.array(mask) for mask in itertools.product((False, True), repeat=8))
        best_mask = max(
            (mask for mask in masks if mask[parent][mask].all()),
            key=lambda mask: log_odds[mask].sum(),
        )
        assert decode_tree(parent, log_odds) == best_mask.tolist()
