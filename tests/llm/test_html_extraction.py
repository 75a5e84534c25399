"""Test main-text extraction on pages not seen in training. The inline pages are synthetic."""

from __future__ import annotations

import html
import re
from itertools import product
from random import Random

import numpy as np
import pytest

from fleetvitals.llm import html_extraction, layouts, queries
from tests.llm import site_styles
from tests.llm.support import run_duckdb, make_df
from tests.support import data_dir, collect_tuples

FIRST_PARAGRAPH = "The river rose through the night and by morning had covered the lower meadows, as it does in most wet years."
SECOND_PARAGRAPH = "Farmers moved their sheep to higher ground, and the old bridge was closed until engineers could inspect it."
COMMENT_TEXT = "I have lived here for forty years and never seen anything like it, although my neighbour says that she has."
COMMENT_HTML = f'<div class="c"><b>Kim</b><p>{COMMENT_TEXT}</p></div>'
ARTICLE_HTML = (
    f"<h1>Flood in the valley</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
)
MENU_HTML = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About us</a></li></ul>'

SITE_LAYOUTS = {
    "semantic": f"""<body><header><h1><a href="/">The Post</a></h1><p>News since 1900</p></header><nav>{MENU_HTML}</nav>
        <main><article>{ARTICLE_HTML}</article><section id="comments"><h2>Comments</h2><article><p>{COMMENT_TEXT}</p></article>
        </section></main><aside><h3>About</h3><p>{COMMENT_TEXT}</p></aside><footer>All rights reserved.</footer>""",
    "class names": f"""<div id="cookieNotice">We use cookies. <button>Accept</button></div>
        <div class="topMenu">{MENU_HTML}</div><div class="wrap with-sidebar"><div class="post-content">{ARTICLE_HTML}</div>
        <div class="sidebar"><p>{COMMENT_TEXT}</p></div></div>
        <div class="comment-area">{COMMENT_HTML * 6}</div><div id="foot">2025</div>""",
    "furniture inside the article": f"""<article><h1>Flood in the valley</h1><div class="share-bar">{MENU_HTML}</div>
        <p>{FIRST_PARAGRAPH}</p><div class="advert">Buy boots at half price, only this week.</div><p>{SECOND_PARAGRAPH}</p>
        <form><label>Your address</label><input name="mail"><button>Subscribe</button></form>
        <div class="comments"><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></div></article>""",
    "no helpful markup": f"""<div class="a1">{MENU_HTML}</div><div class="b2"><div class="c3">{ARTICLE_HTML}</div>
        <div class="d4"><h3>More</h3>{MENU_HTML}</div></div><div class="e5">&copy; 2025 <a href="/">The Post</a></div>""",
    "layout table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table><div class=footer>Printed on the web</div>",
    "page inside a form": f'<body><form id="all"><nav>{MENU_HTML}</nav><div id="content">{ARTICLE_HTML}</div></form></body>',
}

BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TITLED_PARAGRAPH_HTML = f"<h1>Flood in the valley</h1><p>{FIRST_PARAGRAPH}</p>"
# Markup that is easy to misclassify because of misleading or non-English names.
EDGE_CASE_PAGES = {
    "self-closed title": f"<svg><title/><path d='M0 0'/></svg><article>{ARTICLE_HTML}</article>",
    "self-closed style": f"<svg><style type='text/css' /></svg><article>{ARTICLE_HTML}</article>",
    "topic among the classes": f'<article class="post tag-social"><h2>Flood in the valley</h2>{BODY_HTML}</article>',
    "topic on a div": f'<nav>{MENU_HTML}</nav><div class="post category-ads"><h2>Flood in the valley</h2>{BODY_HTML}</div>',
    **{
        f"section {name}": f'<article>{TITLED_PARAGRAPH_HTML}<section id="{name}"><p>{SECOND_PARAGRAPH}</p></section></article>'
        for name in ("side-effects", "binary-search")
    },
    "heading": f'<article><h1>Flood in</h1><h2 id="social-impact">the valley</h2>{BODY_HTML}</article>',
    "code": f'<article>{TITLED_PARAGRAPH_HTML}<pre><code><span class="hljs-comment">{SECOND_PARAGRAPH}</span></code></pre></article>',
    "link": f"""<article>{ARTICLE_HTML.replace("sheep", '<a class="popup">sheep</a>')}</article>""",
    "comment list": f'<article>{ARTICLE_HTML}<ol class="commentlist"><li><p>{COMMENT_TEXT}</p></li></ol></article>',
    "German comments": f'<article>{ARTICLE_HTML}<div class="kommentare"><p>{COMMENT_TEXT}</p></div></article>',
    **{
        f"advert {tag} {name}": f'<article>{TITLED_PARAGRAPH_HTML}<{tag} class="{name}">Buy boots.</{tag}><p>{SECOND_PARAGRAPH}</p></article>'
        for tag in ("div", "ins")
        for name in ("adsbygoogle", "werbung")
    },
}


@pytest.fixture(scope="module")
def extract(spark):
    model = html_extraction.fit_extractor(layouts.generate_layout_samples(spark))
    return lambda pages_df: html_extraction.extract_main_text(pages_df, model)


@pytest.fixture
def texts(spark, extract):
    def extract_texts(*html_pages: str | None) -> list[str]:
        pages_df = make_df(
            spark,
            "pages",
            [(page_id, None, page) for page_id, page in enumerate(html_pages)],
            "text",
        )
        return [
            text for _, text in collect_tuples(extract(pages_df), "page_id", "text")
        ]

    return extract_texts


def test_extracts_articles_from_sample_pages(spark):
    expected = []
    for page_id, url, page in collect_tuples(
        run_duckdb(data_dir("sf0.01"), "FROM pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert (
        collect_tuples(queries.page_main_texts(spark, data_dir("sf0.01"))) == expected
    )


@pytest.mark.parametrize(
    "sites", [SITE_LAYOUTS, EDGE_CASE_PAGES], ids=["plain", "misleading"]
)
def test_extracts_only_main_text_from_hand_written_layouts(texts, sites):
    assert dict(zip(sites, texts(*sites.values()))) == dict.fromkeys(
        sites, f"Flood in the valley {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_learns_class_and_id_features_from_labelled_pages(spark):
    def build_page(index: int, main_text: str, boilerplate: str) -> str:
        parts = [
            f'<div class="sidebar">{main_text}</div>',
            f'<div id="sidebar">{boilerplate}</div>',
        ]
        return "".join(parts[:: 1 if index % 2 else -1])

    training_rows = [
        (build_page(i, f"yes {i}", f"not {i}"), f"yes {i}") for i in range(60)
    ]
    model = html_extraction.fit_extractor(
        spark.createDataFrame(training_rows, "html string, main_text string")
    )
    assert (
        model.main_texts([build_page(i, "this", "that") for i in range(2)])
        == ["this"] * 2
    )


def test_precision_and_recall_on_held_out_layouts(spark, extract):
    pairs = collect_tuples(
        extract(layouts.generate_layout_samples(spark, 300, seed=1)),
        "text",
        "main_text",
    )
    extracted_words, expected_words = (
        " ".join(column).split() for column in zip(*pairs)
    )
    true_positives = sum(map(str.isupper, extracted_words))
    assert (
        min(true_positives / len(extracted_words), true_positives / len(expected_words))
        > 0.97
    )


@pytest.mark.parametrize(
    ("styles", "least"),
    [(site_styles.TUNING_TEMPLATES, 0.97), (site_styles.HOLDOUT_TEMPLATES, 0.9)],
)
def test_precision_and_recall_on_publishing_system_templates(texts, styles, least):
    rng = Random(1)
    pages, articles = zip(
        *(
            site_styles.render_page(template, rng)
            for template in styles.values()
            for _ in range(25)
        )
    )
    extracted_words, expected_words = (
        " ".join(page_texts).split() for page_texts in (texts(*pages), articles)
    )
    true_positives = sum(map(str.isupper, extracted_words))
    assert (
        min(true_positives / len(extracted_words), true_positives / len(expected_words))
        > least
    )


def test_html_parsing_matches_browser_behaviour(texts):
    cases = {
        "un<b>bro</b>ken<br>line\n\t two": "unbroken line two",
        "&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy; 1 < 2": "<p> &amp; é😀 © 1 < 2",
        "a<script>if (a < b) w('</p>')</SCRIPT >b<style>p {}</style>c<!-- <p>no</p> -->d": "abcd",
        "<span title='a > b' data-x=\"<p>\">kept</span>": "kept",
        'a<span style="display: none">x<span>y</span>z</span>b<noscript>x</noscript> <svg/>c': "ab c",
        "one</p></div></b><P>two<ul><li>three<li>four</ul>": "one two three four",
        f"&#{'9' * 5000};": "�",
    }
    pages = (
        f"<article><p>{FIRST_PARAGRAPH}</p><p>{markup}</p></article>"
        for markup in cases
    )
    assert texts(*pages) == [f"{FIRST_PARAGRAPH} {text}" for text in cases.values()]


def test_handles_edge_case_pages(texts):
    long_article = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000
    nested_article = "<div>" * 5000 + f"<article><p>{FIRST_PARAGRAPH}<a href='cut off"
    empty_pages = [
        None,
        "",
        "<",
        "<html><head><title>x</title>",
        "<!-- open",
        "<a " * 50_000,
        f"<nav>{MENU_HTML}</nav>",
    ]
    extracted = texts(
        long_article, nested_article, nested_article, FIRST_PARAGRAPH, *empty_pages
    )
    assert extracted[:4] == [
        " ".join([FIRST_PARAGRAPH] * 20_000),
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
    ]
    assert set(extracted[4:]) <= {"", "<"}


def test_model_without_training_examples_keeps_all_visible_text(spark):
    model = html_extraction.fit_extractor(
        spark.createDataFrame([(None, "x")], "html string, main_text string")
    )
    pages_df = make_df(
        spark, "pages", [(1, None, "<nav>a</nav><p>b<script>c</script>")]
    )
    assert collect_tuples(
        html_extraction.extract_main_text(pages_df, model), "text"
    ) == [("a b",)]


def test_node_selection_is_optimal_under_parent_constraint():
    rng = np.random.default_rng(12)
    for _ in range(50):
        parent, depth, log_odds = [0], [0], rng.normal(size=8)
        for node in range(1, 8):
            parent.append(rng.integers(node))
            depth.append(depth[parent[-1]] + 1)
        masks = (np.array(mask) for mask in product([False, True], repeat=8))
        best_mask = max(
            (mask for mask in masks if (mask <= mask[parent]).all()),
            key=lambda mask: log_odds[mask].sum(),
        )
        assert (
            html_extraction.select_main_nodes(
                np.array(parent), np.array(depth), log_odds
            )
            == best_mask
        ).all()
