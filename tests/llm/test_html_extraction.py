"""All HTML pages in this module are synthetic test data."""

import random
import re
from html import unescape
from itertools import compress, product

import numpy as np
import pytest

from shoprelay.llm.boosting import BoostedTrees
from shoprelay.llm.dom import KNOWN, DomForest
from shoprelay.llm.frames import read_table
from shoprelay.llm.html_extraction import (
    decode,
    extract_main_text,
    fit_extractor,
    extract_article_texts,
)
from shoprelay.llm.layouts import LayoutGenerator
from tests.helpers import rows
from tests.llm.corpora import prose, with_extra_columns
from tests.llm.templates import HELD_OUT_TEMPLATES, filled

FIRST = prose(1, 60)
SECOND = prose(2, 35)
OTHER = prose(3, 45)
ARTICLE_HTML = (
    f"<h1>A title</h1><p>{FIRST}</p><h2>Part two</h2><p>{SECOND}</p><p>Yes.</p>"
)
ARTICLE_TEXT = f"A title {FIRST} Part two {SECOND} Yes."
MENU_HTML = "<ul>" + "<li><a href='/'>Section</a>" * 5 + "</ul>"

TEMPLATES = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <aside><p>{OTHER}</p></aside></main><footer><p>{OTHER}</p></footer>""",
    "classes": f"""<div id="masthead">Site</div><div class="cookieBanner"><p>{OTHER}</p></div>
        <div class="entry-content">{ARTICLE_HTML}</div><div class="sidebar"><p>{OTHER}</p></div>""",
    "bare": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><a href='/'>Imprint</a></div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td class=footer>All rights reserved.</table>",
    "comments": f"""<article>{ARTICLE_HTML}<section id="comments"><h3>Comments</h3>
        {f"<article><b>Reader</b><p>{OTHER}</p></article>" * 8}</section></article>""",
    "inserts": f"""<article>{ARTICLE_HTML.replace("<h2>", f'<div class="ad"><p>{OTHER}</p></div><h2>')}
        <form><p>{OTHER}</p><input></form><div class="share-tools">Share this</div></article>""",
    "misleading": f'<body class="has-sidebar"><form><nav>{MENU_HTML}</nav><main>{ARTICLE_HTML}</main></form>',
    "alone": ARTICLE_HTML,
    "body state": f'<body class="single comments-open"><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article>',
    "article state": f'<nav>{MENU_HTML}</nav><article class="post has-comments">{ARTICLE_HTML}</article>',
    **{
        anchor: f"""<nav>{MENU_HTML}</nav>
        <article>{ARTICLE_HTML.replace("<h2>", f'<section id="{anchor}"><h2>')}</section></article>"""
        for anchor in ("side-effects", "legal-background")
    },
    "linked title": f"""<nav>{MENU_HTML}</nav>
        <article>{ARTICLE_HTML.replace("A title", "<a href='/'>A title</a>")}</article>""",
    "linked list": f"""<nav>{MENU_HTML}</nav><article><h1>A title</h1><p>{FIRST}</p>
        <ul><li><a href="/">Part</a><li><a href="/">two</a></ul><p>{SECOND}<p>Yes.</article>""",
    "foreign": f"""<main><article>{ARTICLE_HTML}</article>
        <div class="kommentare"><h3>Kommentare</h3><p>{OTHER}</p></div></main>""",
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_extractor(read_table(spark, str(data_dir / "sf0.001"), "pages"))


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_article_from_unseen_templates(model, template):
    assert extract_article_texts([TEMPLATES[template]], model) == [ARTICLE_TEXT]


def test_strips_markup_unescapes_entities_and_normalizes_whitespace(model):
    page = f"""<!DOCTYPE html><title>No</title><style>p {{}}</style><script>a = "</p>no"</script>
        <article><p>{FIRST}<p><b>Un<i>broken</i>, <a href="#">linked</a>
        \t&amp;amp; &#{"0" * 5000}233;&lt;p&gt;
        <!-- no --><span hidden>no</span>one<br>two<button>No</button><p>{SECOND}"""
    assert extract_article_texts([page], model) == [
        f"{FIRST} Unbroken, linked &amp; é<p> one two {SECOND}"
    ]


def test_extracts_held_out_corpus_pages_exactly(spark, data_dir, model):
    pages_df = read_table(spark, str(data_dir / "sf0.1"), "pages")
    for html, text in (
        extract_main_text(pages_df, model).select("html", "text").collect()
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        assert text == " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())


def test_exact_match_rate_on_held_out_layouts(model):
    generator = LayoutGenerator(prose(4, 2000).split(), seed=99)
    pages = [generator.page() for _ in range(300)]
    n_exact = 0
    for page, text in zip(pages, extract_article_texts(pages, model)):
        tree = DomForest.parse([page])
        labels = (inherited & sum(KNOWN.values()) for inherited in tree.inherited)
        expected = "".join(
            node_text
            for node_text, label in zip(tree.text, labels)
            if label == KNOWN["content"]
        )
        n_exact += "".join(text.split()) == "".join(expected.split())
    assert n_exact >= 0.9 * len(pages)


def test_exact_match_rate_on_handwritten_templates(model):
    pages, articles = zip(*map(filled, HELD_OUT_TEMPLATES))
    assert np.mean(np.array(extract_article_texts(pages, model)) == articles) >= 0.85


def test_decode_returns_highest_scoring_valid_selection():
    rng = random.Random(0)
    for _ in range(100):
        parents = [rng.randrange(-1, node) for node in range(8)]
        scores = [rng.uniform(-1, 1) for _ in parents]
        valid_masks = (
            mask
            for mask in product([False, True], repeat=8)
            if all(parent < 0 or mask[parent] for parent in compress(parents, mask))
        )
        assert tuple(decode(parents, scores)) == max(
            valid_masks, key=lambda mask: np.dot(mask, scores)
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4, 6000))
    labels = (features[0] > 0.3) ^ (features[1] > features[2])
    trees = BoostedTrees.fit(features[:, :5000], labels[:5000])
    assert np.mean((trees.log_odds(features[:, 5000:]) > 0) == labels[5000:]) > 0.95


def test_handles_edge_case_pages(spark, model):
    long_page = f"<article>{f'<p>{FIRST}</p>' * 12_000}</article>"
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav></p></div></b><![x[ <", ""),
        (ARTICLE_HTML, ARTICLE_TEXT),
        (ARTICLE_HTML, ARTICLE_TEXT),
        ("<div>" * 20_000 + f"<article>{ARTICLE_HTML}", ARTICLE_TEXT),
        (long_page, " ".join([FIRST] * 12_000)),
    ]
    pages_df = with_extra_columns(
        spark.createDataFrame(cases, "html string, wanted string"), "text"
    )
    extracted_df = extract_main_text(pages_df, model)
    assert rows(extracted_df.selectExpr("text = wanted", "_result")) == [
        (True, "mine")
    ] * len(cases)


def test_fits_usable_model_on_empty_input(spark):
    empty_df = spark.createDataFrame([], "html string")
    model = fit_extractor(empty_df)
    assert extract_main_text(empty_df, model).isEmpty()
    assert extract_article_texts([TEMPLATES["semantic"]], model) == [ARTICLE_TEXT]
