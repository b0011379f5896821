"""Test main text extraction on synthetic pages built from known articles."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelmart.llm.main_text import (
    LineBlockConfig,
    extract_page_text,
    find_dense_ranges,
)
from parcelmart.llm.queries import read_corpus_table, page_texts
from tests.llm.corpus import generate_text
from tests.records import create_df, values

BLOCKS = [
    "A title",
    generate_text(60, 1),
    "No.",
    "Why?",
    "So.",
    generate_text(45, 2),
    "The end.",
]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>\n" for block in BLOCKS[1:])
LINKS = "<ul>" + "<li><a href='/x'>A link with quite a long label</a>" * 6 + "</ul>"
OTHER_PARAGRAPH = f"<p>{generate_text(200, 3)}</p>"
HTML_FRAGMENTS = (
    "< > </ <p <td <li <div <article <a <script <!-- --> = ' \" / x &".split()
)

LAYOUTS = {
    "bare": ARTICLE,
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE}<footer>Tags</footer>
        </article><section id="comments"><article>{OTHER_PARAGRAPH}</article></section></main><aside>{OTHER_PARAGRAPH}</aside>""",
    "named": f"""<div class="cookie-notice">{OTHER_PARAGRAPH}</div><div class="page has-sidebar"><div>{ARTICLE}</div>
        <div id="rightSidebar">{OTHER_PARAGRAPH}</div></div><div class="comment">{OTHER_PARAGRAPH}</div><form>{OTHER_PARAGRAPH}</form>""",
    "unnamed": f"""<div>{LINKS}</div><div>{ARTICLE}</div><div><h3>About</h3><p>{generate_text(20, 4)}</p></div>
        <div>{LINKS}</div><div>All rights reserved.</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>Cheap flights<tr><td>Imprint</table>",
    "one div each": LINKS + "".join(f"<div>{block}</div>" for block in BLOCKS) + LINKS,
    "wrapped in a form": f"<form>{LINKS}<div>{ARTICLE}</div><button>Send</button></form>",
    "advert within": f"<article>{ARTICLE.replace('<p>No.', f'<div class=ad>{OTHER_PARAGRAPH * 4}</div><p>No.')}{LINKS}</article>",
    "advert within a div": f"<div>{ARTICLE.replace('<p>The end', f'<div class=ad>{OTHER_PARAGRAPH * 4}</div><p>The end')}</div>",
    "beside the article": f"<main><article>{ARTICLE}</article><div><h2>Readers say</h2>{OTHER_PARAGRAPH}</div></main>",
    "teasers": f"<div>{ARTICLE}</div><div>{'<article><h2>Elsewhere</h2><p>Read on.</p></article>' * 2}</div>",
    "chapters": f"<div><section>{ARTICLE.replace('<p>No.', '</section><section><p>No.')}</section></div>".replace(
        "So.</p>", "So.</p></section><section>"
    ),
    "box within": f"<div>{ARTICLE.replace('<p>No.', '<div><p>No.').replace('So.</p>', 'So.</p></div>')}</div>{LINKS}",
    "own header": f"<div><header class=entry-header>{ARTICLE.replace('</h1>', '</h1></header>')}</div>",
    "title above": f"{ARTICLE.replace('</h1>', '</h1><article>')}</article>{OTHER_PARAGRAPH * 4}",
    "hidden": f"""<title>Tab</title><style>p{{}}</style><script>x = "</p><p>{OTHER_PARAGRAPH}"</script><!-- {OTHER_PARAGRAPH} -->
        <div style="display: none">{OTHER_PARAGRAPH}</div><div hidden>{OTHER_PARAGRAPH}</div><div>{ARTICLE}</div><svg><text>Logo</text>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}").split("\n")
        == BLOCKS
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p> a \n\t<b>b</b>c&nbsp;&amp;lt; &#x1F600;&eacute; <a href=x>d</a> 1 < 2",
            "a bc &lt; 😀é d 1 < 2",
        ),
        ("<P title='>'><b>one<br><p>two</i></p>three", "one\ntwo\nthree"),
        (
            "<article><header><h1><a href=x>Title</a></h1>By someone</header><p>Hi.</article>",
            "Title\nHi.",
        ),
        ("<p class=ad>Buy<p>Stays<span class=share>Share</span>.", "Stays."),
        (f"<nav>Home</nav><footer>{OTHER_PARAGRAPH}</footer>", ""),
        ("<p>Cut off <a href='x", "Cut off"),
        (f"<p>&#{'9' * 5_000};&#{'0' * 5_000}65;", "\ufffdA"),
    ],
    ids=range(7),
)
def test_extracts_text_from_small_pages(source, text):
    assert extract_page_text(source) == text


def test_dense_ranges_span_from_density_rise_to_drop():
    line_lengths = [9, 0, 0, 0, 5, 0, 0, 70, 10, 2, 0, 0, 0, 79, 0, 0, 0, 200]
    assert list(find_dense_ranges(line_lengths, LineBlockConfig())) == [
        (4, 10),
        (17, 18),
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(source):
    assert all(
        line == line.strip() != "" for line in extract_page_text(source).splitlines()
    )


@pytest.mark.parametrize(
    "unit", ["<", "<div>", "<b>x</i>", "<a x='", "<!--", "<script ", "<p>x"]
)
def test_pathological_markup_parses_in_linear_time(unit):
    assert extract_page_text("<p>Start</p>" + unit * 50_000).startswith("Start")


def test_extracts_articles_from_sample_pages(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    for row in (
        page_texts(spark, source_dir)
        .join(read_corpus_table(spark, source_dir, "pages"), "page_id")
        .collect()
    ):
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))


def test_page_texts_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (None, None, None),
        (1, "a", ""),
        (2, "b", "<p>😀"),
        (2, "b", "<p>😀"),
        (3, "c", OTHER_PARAGRAPH * 1_000),
    ]
    pages = create_df(spark, "page_id long, url string, html string", rows).selectExpr(
        "*", "1 AS text", "'' AS n_chars"
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    long_text = "\n".join([generate_text(200, 3)] * 1_000)
    assert values(page_texts(spark, str(tmp_path))) == [
        (None, None, "", 0),
        (1, "a", "", 0),
        (2, "b", "😀", 1),
        (2, "b", "😀", 1),
        (3, "c", long_text, len(long_text)),
    ]
