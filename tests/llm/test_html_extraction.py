"""Test main text extraction on hand-written synthetic pages, including malformed HTML."""

import random
from itertools import product

import pytest

from barograph.llm.html import extraction
from barograph.llm.html.dom import parse
from barograph.llm.html.extraction import decode, extract_main_text, fit_extractor
from barograph.llm.html.layouts import labelled_page
from tests.builders import table
from tests.llm.builders import prose, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, html string"
TITLE = "Harbour wall to be mended"
BODY = [prose(45, 1), "It held.", prose(70, 2), prose(30, 3)]
PARAGRAPHS = "".join(f"<p>{paragraph}</p>" for paragraph in BODY)
ARTICLE = f"<h1>{TITLE}</h1>{PARAGRAPHS}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
READER_COMMENTS = "".join(
    f"<div><b>reader{n}</b><p>{prose(60, 10 + n)}</p></div>" for n in range(4)
)
LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1><nav>{LINKS}</nav></header><main><article>
        <header><h1>{TITLE}</h1></header>{PARAGRAPHS}<footer>Filed under news</footer></article>
        <section id=comments>{READER_COMMENTS}</section></main><aside><p>{prose(50, 4)}</aside>
        <footer><p>{prose(20, 5)}</footer>""",
    "class names": f"""<div class="cookieBar">{prose(25, 6)}<button>OK</button></div>
        <div id="menu">{LINKS}</div><div class="page has-sidebar"><div class="entry-content">
        <h1>{TITLE}</h1><div class="ad-slot">{prose(15, 7)}</div>{PARAGRAPHS}</div>
        <div class="comment-list">{READER_COMMENTS}</div>
        <div class="sidebar"><p>{prose(60, 8)}</div></div>""",
    "no names": f"""<div>{LINKS}</div><div><div>{ARTICLE}</div><div><h3>Replies</h3>{READER_COMMENTS}</div>
        </div><div><h3>More</h3>{LINKS}</div><div>{prose(12, 9)}</div>""",
    "table": f"""<table><tr><td colspan=2>The Gazette<tr><td>{LINKS}<td><h1>{TITLE}</h1>
        {"<br><br>".join(BODY)}<tr><td><form>Search <input></form>{prose(9, 9)}</table>""",
    "bare": ARTICLE,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(table(spark, PAGE_SCHEMA, []))


def extract_texts(spark, model, pages):
    pages_df = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, ((None, page) for page in pages)), "text record"
    )
    return [row.text for row in extract_main_text(pages_df, model).collect()]


def blocks(page):
    return [node.text for node in parse(page) if node.text]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(spark, model, layout):
    assert extract_texts(spark, model, [LAYOUTS[layout]]) == ["\n".join([TITLE, *BODY])]


def test_accuracy_on_held_out_synthetic_pages(spark, model):
    pages = [labelled_page(seed) for seed in range(10**6, 10**6 + 300)]
    expected = [
        "\n".join(node.text for node in parse(page) if node.text and node.labelled_main)
        for page in pages
    ]
    unlabelled = [page.replace("data-main", "data-other") for page in pages]
    exact_matches = sum(
        map(str.__eq__, extract_texts(spark, model, unlabelled), expected)
    )
    assert exact_matches >= 0.85 * len(pages)


def test_edge_case_pages_are_not_truncated_or_dropped(spark, model):
    long_page = (
        f"<nav>{LINKS}</nav><article><h1>{TITLE}</h1>{PARAGRAPHS * 1_500}</article>"
    )
    empty_pages = [
        None,
        None,
        "",
        "<",
        "<p> </p>",
        "<script>never closed",
        "<a " * 50_000,
    ]
    nested_page = "<div>" * 5_000 + ARTICLE
    *empty_texts, long_text, nested_text = extract_texts(
        spark, model, [*empty_pages, long_page, nested_page]
    )
    assert {text.strip("<") for text in empty_texts} == {""}
    assert long_text == "\n".join([TITLE, *BODY * 1_500])
    assert BODY[0] in nested_text
    assert extract_texts(spark, model, []) == []


@pytest.mark.parametrize("page_id", [None, 7])
def test_respects_sample_size_with_null_or_duplicate_ids(spark, monkeypatch, page_id):
    pages = [f"<article><p>{prose(30, seed)}</p></article>" for seed in range(500)]
    monkeypatch.setattr(extraction, "fit_forest", lambda features, *_: len(features))
    pages_df = table(spark, PAGE_SCHEMA, [(page_id, page) for page in pages])
    node_count = fit_extractor(pages_df, sample_pages=30, composed_pages=0)
    assert 15 <= node_count / len(parse(pages[0])) <= 50


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p> a \n\t b<b>c</b> <i>d<p>e", ["a bc d", "e"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp;x", ["<b> &amp; ééé x"]),
        ('a<script>s = "</p><p>no"</SCRIPT >b<style>p{}</style><!-- <p>no -->', ["ab"]),
        ('<p title="a > b">1 < 2<![odd]></span></div>', ["1 < 2"]),
        ("<div>a<p>b</p>c<br>d</div>", ["a", "b", "c", "d"]),
        (
            '<title>no</title><p hidden>no<p>a<span style="display: none">no</span>',
            ["a"],
        ),
        ("<svg/>a<button>never closed", ["anever closed"]),
        ("&#" + "9" * 5_000 + ";", ["�"]),
    ],
    ids=range(8),
)
def test_parses_html_into_text_blocks(page, expected):
    assert blocks(page) == expected


@pytest.mark.parametrize("seed", range(20))
def test_decode_finds_highest_scoring_valid_labelling(seed):
    rng = random.Random(seed)
    parents = [0, *(rng.randrange(node) for node in range(1, 9))]
    log_odds = [rng.gauss(0, 1) for _ in parents]
    valid_masks = [
        list(mask)
        for mask in product([False, True], repeat=9)
        if all(mask[parent] for parent, keep in zip(parents, mask) if keep)
    ]
    best_mask = max(
        valid_masks,
        key=lambda mask: sum(odds * keep for odds, keep in zip(log_odds, mask)),
    )
    assert decode(parents, log_odds) == best_mask
