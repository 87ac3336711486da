"""Test main text extraction on synthetic pages, with and without semantic markup."""

import html
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinfold.llm import queries
from kinfold.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    compute_element_stats,
)
from kinfold.llm.html_tree import parse_page
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import frame, collect_sorted_rows

FIRST, SECOND, OTHER = (random_text(seed, 60) for seed in range(3))
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND} <a href='/x'>a link</a>.</p>"
)
ARTICLE_TEXT = f"Title\n\n{FIRST}\n\nShort.\n\n{SECOND} a link."
LINKS = "".join(f"<li><a href='/{number}'>Section {number}</a>" for number in range(8))


def test_text_density_matches_formula():
    elements = parse_page("<div><p>123456</p><p>78<a href=x>90</a></p></div>")
    body, container, plain_paragraph, linked_paragraph, link = compute_element_stats(
        elements, set()
    )
    log_base = math.log(10 / 8 * 2 + 2 / 10 * 10 + math.e)
    assert container.density == pytest.approx(
        10 / 3 * math.log(10 / 2 * 3 / 1, log_base)
    )
    assert container.density_sum == plain_paragraph.density + linked_paragraph.density
    assert (body.density_sum, link.density) == (container.density, 0)


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINKS}</ul></div><div><div>{ARTICLE_HTML}</div><div><ul>{LINKS}</ul></div></div>"
        "<div><a href=/>Home</a> (c) Nobody</div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td><a href=/>Home</a></table>",
        f"<header>{OTHER}</header><div class='cookie-notice'>{OTHER}</div><div>{ARTICLE_HTML}</div>"
        f"<aside>{OTHER}</aside><div id=readerComments>{f'<p>{OTHER}' * 9}</div>",
        f"<div class='has-sidebar'>{ARTICLE_HTML}<form>{OTHER}<input></form><p hidden>{OTHER}</div>",
        f"<form><div class='sidebar-layout'><main>{ARTICLE_HTML}</main></div></form>",
        f"<div class='nav-open'><div class=nav><p>{OTHER}</div><div>{ARTICLE_HTML}</div></div>",
        f"<article>{ARTICLE_HTML}<div class=ad>{OTHER}</div><ul>{LINKS}</ul></article><div>Notice</div>",
        f"<title>T</title><script>var a = '</p>{OTHER}';</script><![if x]><!-- y --><div>{ARTICLE_HTML}",
    ],
    ids=[
        "unlabelled",
        "table",
        "labelled",
        "form",
        "wrapped",
        "misnamed",
        "inside",
        "broken",
    ],
)
def test_extracts_full_article_without_boilerplate(page):
    assert extract_page_text(page) == ARTICLE_TEXT


COMMENT_WITH_BYLINE = (
    f"<div><div><a href=/u>reader</a> 2 days ago</div><p>{OTHER}</p></div>"
)
PLAIN_COMMENT = f"<li><b>reader</b><p>{OTHER}</p><p>{OTHER}</p>"
BOILERPLATE_CASES = {
    "thread": f"<div><div>{ARTICLE_HTML}</div><div>{COMMENT_WITH_BYLINE * 9}</div></div>",
    "thread inside": f"<article>{ARTICLE_HTML}<div><h3>Your say</h3>{COMMENT_WITH_BYLINE * 2}</div></article>",
    "thread without links": f"<div>{ARTICLE_HTML}</div><ol>{PLAIN_COMMENT * 9}</ol>",
    "caption": f"<main><div>{ARTICLE_HTML}</div><section><h3>Comments (1)</h3><p>{OTHER}</section></main>",
    "nested article": f"<article>{ARTICLE_HTML}<article><p>{OTHER}</article></article>",
    "inline advert": f"<article>{ARTICLE_HTML}<span class=ad>{OTHER}</span></article>",
    "notices": f"<div><p>{OTHER}</div><div>{ARTICLE_HTML}</div><div><p>{OTHER}</div>",
}


@pytest.mark.parametrize("page", BOILERPLATE_CASES.values(), ids=BOILERPLATE_CASES)
def test_removes_boilerplate_with_high_text_density(page):
    assert extract_page_text(page) == ARTICLE_TEXT


FALSE_POSITIVE_CASES = {
    "anchor": ("<h2 id=related-work>Related work</h2>", ["Related work"]),
    "code": ("<pre>x <span class=comment># y</span></pre>", ["x # y"]),
    "glossary": ("<div><b>Term</b><p>Meaning</p></div>" * 2, ["Term", "Meaning"] * 2),
    "ranking": (
        f"<div><h2><a href=/x>It</a></h2><p>{OTHER}</p></div>" * 2,
        ["It", OTHER] * 2,
    ),
    "cited": (
        f"<div><p>See <a href=/x>it</a>.<p>{OTHER}</div>" * 2,
        ["See it.", OTHER] * 2,
    ),
}


@pytest.mark.parametrize(
    ("ending", "blocks"), FALSE_POSITIVE_CASES.values(), ids=FALSE_POSITIVE_CASES
)
def test_preserves_content_resembling_boilerplate(ending, blocks):
    assert extract_page_text(
        f"<article>{ARTICLE_HTML}{ending}</article>"
    ) == "\n\n".join([ARTICLE_TEXT, *blocks])


def test_preserves_posts_when_page_has_no_other_content():
    assert (
        extract_page_text(f"<div><h1>Topic</h1>{COMMENT_WITH_BYLINE * 3}</div>").count(
            OTHER
        )
        == 3
    )


def test_prefers_short_article_element_over_longer_sibling():
    page = f"<article><h1>T</h1><p>Hi.</article><div><p>{FIRST}<p>{SECOND}</div>"
    assert extract_page_text(page) == "T\n\nHi."


def test_extracts_article_split_across_two_containers():
    page = f"<div>{ARTICLE_HTML}</div><div><ul>{LINKS}</ul></div><div><p>{OTHER}</p><p>End.</p></div>"
    assert extract_page_text(page) == f"{ARTICLE_TEXT}\n\n{OTHER}\n\nEnd."


@pytest.mark.parametrize(
    "page",
    [
        f"<ul>{LINKS}</ul><div><h2>T</h2><div>{FIRST}</div><div>{SECOND}</div></div>"
        "<div>We use cookies. <a href=/>OK</a></div>",
        f"<ul>{LINKS}</ul><div><h1>T</h1><div><p>{FIRST}<p>{SECOND}</div></div>",
        f"<main><h2>T</h2><div><p>{FIRST}<p>{SECOND}</div></main><div>A notice</div>",
        f"<table><tr><td>{'<a href=/>Home</a>' * 5}<td>T<br><br>{FIRST}<br> <br>{SECOND}</table>",
        f"<div><div class=post-header><h1>T</h1></div><div><p>{FIRST}<p>{SECOND}</div></div>",
    ],
    ids=["bare notice", "title beside the text", "main", "line breaks", "boxed title"],
)
def test_extracts_title_and_paragraphs_from_alternative_layouts(page):
    assert extract_page_text(page) == f"T\n\n{FIRST}\n\n{SECOND}"


def test_decodes_html_entities_and_normalizes_whitespace():
    page = (
        "<p> a&amp;b\n\t&#233;&lt;p&gt;<b>x</b>y<br>z<p> <p>next<ul><li>one<li>two</ul>"
    )
    assert extract_page_text(page) == "a&b é<p>xy z\n\nnext\n\none\n\ntwo"


SOUP_TAGS = "a article b br div h1 h3 li main nav p section table td time".split()
SOUP_FRAGMENTS = [f"<{slash}{tag}>" for tag in SOUP_TAGS for slash in ("", "/")] + [
    " word ",
    " Comments ",
]


@settings(max_examples=500, database=None, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(SOUP_FRAGMENTS), min_size=10, max_size=60))
def test_malformed_html_never_produces_extra_words(fragments):
    words = extract_page_text("".join(fragments)).split()
    assert all(words.count(word) <= fragments.count(f" {word} ") for word in words)


def test_handles_edge_case_rows(spark):
    long_text = random_text(4, 100_000)
    pages = [
        (1, None),
        (2, ""),
        (3, "<nav>x</nav>"),
        (None, "bare"),
        *[(4, "<p>twice")] * 2,
    ]
    pages += [(5, "<div>" * 20_000 + "deep"), (6, f"<p>{long_text}")]
    pages_df = with_conflicting_columns(
        frame(spark, "page_id bigint, html string", pages)
    )
    result = extract_main_text(pages_df.selectExpr("*", "1 AS text"))
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        *[(4, "twice")] * 2,
        (5, "deep"),
        (6, long_text),
        (None, "bare"),
    ]
    assert collect_sorted_rows(result, "page_id", "text") == expected
    assert extract_main_text(pages_df.where("false")).collect() == []


def test_corpus_results_match_article_element_text(spark, corpus_dir):
    def extract_article_text(page):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    result = queries.html_extraction(spark, corpus_dir).collect()
    expected = {page["page_id"]: extract_article_text(page["html"]) for page in pages}
    assert {row.page_id: row.text for row in result} == expected
    assert all(row.n_chars == len(row.text) for row in result)
