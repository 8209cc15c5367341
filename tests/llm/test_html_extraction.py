"""Tests for main text extraction, using synthetic HTML pages that wrap known articles in various layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paylens.llm import jobs
from paylens.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    main_text,
    gaussian_smooth,
)
from paylens.sources.tables import create_small_dataframe
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.tables import load

BLOCKS = [
    generate_text(60, 1),
    "Short.",
    generate_text(90, 2),
    generate_text(25, 3),
    "The end.",
]
TITLE = "<h1>A title</h1>"
ARTICLE = " ".join(["A title", *BLOCKS])
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS)
FIRST, REST = BODY.split("<p>Short.</p>")
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>' for word in generate_text(8, 4).split()
    )
    + "</ul>"
)
BLURB = f"<p>{generate_text(30, 5)}</p>"
LEGAL = f"&copy; {generate_text(12, 6)}"
COMMENTS = "".join(
    f'<div><a href="/u">reader</a><p>{generate_text(70, seed)}</p></div>'
    for seed in range(10, 16)
)

PAGES = {
    "semantic tags": f"""<header><h1>Site</h1>{BLURB}</header><nav>{MENU}</nav><main><article>{TITLE}{BODY}</article>
        <section id="comments">{COMMENTS}</section></main><aside>{BLURB}</aside><footer>{LEGAL}</footer>""",
    "class names": f"""<div class="cookie-notice">{BLURB}</div><div id="mainMenu">{MENU}</div><div class="page">
        <div class="post">{TITLE}{BODY}</div><div class="comment-list">{COMMENTS}</div></div>
        <div class="site_footer">{LEGAL}</div>""",
    "meaningless names": f"""<div class="a">{MENU}</div><div class="b">{BLURB}</div><div class="c">{TITLE}{BODY}</div>
        <div class="d">{COMMENTS}</div><div class="e">{LEGAL}</div>""",
    "no names": f"<div>{MENU}</div><div>{TITLE}{BODY}</div><div>{BLURB}{MENU}</div><div>{LEGAL}</div>",
    "table": f"""<table><tr><td colspan=3>{MENU}<tr><td>{MENU}<td>{TITLE}{"<br><br>".join(BLOCKS)}<td>{BLURB}
        <tr><td colspan=3>{LEGAL}</table>""",
    "no container": f"{MENU}{TITLE}{BODY}{MENU}<div>{LEGAL}</div>",
    "title outside": f'<nav>{MENU}</nav><div>{TITLE}<div class="byline">By me</div><div class="x">{BODY}</div></div>',
    "header inside": f"<article><header>{TITLE}<p>By me</p></header>{BODY}<footer>{MENU}</footer></article>",
    "furniture inside": f"""<article>{TITLE}{FIRST}<div class="ad">{BLURB}</div><p>Short.</p><script>"</p>"</script>
        <form><label>Mail</label><button>Go</button></form><p style="display: none">{LEGAL}</p>
        {MENU}{REST}</article>""",
    "split article": f"""<div>{MENU}</div><div><div class="t">{TITLE}{FIRST}</div><div class="promo">{BLURB}</div>
        <div class="t"><p>Short.</p>{REST}</div></div><div>{LEGAL}</div>""",
    "a container per block": f"<div>{MENU}</div><div>{TITLE}{BODY.replace('p>', 'div>')}</div><div>{LEGAL}</div>",
    "misleading wrappers": f"""<form><div class="sidebar-layout"><div class="has-ads">{TITLE}{BODY}</div>
        <div class="sidebar">{BLURB}</div></div></form>""",
    "unclosed tags": f"<nav>{MENU}</nav><article>{TITLE}{BODY.replace('</p>', '<b>')}</article><footer>{LEGAL}",
    "comments under a heading": f"<main>{TITLE}{BODY}<div><h3>6 Comments</h3>{COMMENTS}</div></main>",
    "introduction and section": f"<div>{TITLE}{FIRST}<section><p>Short.</p>{REST}</section></div><div>{BLURB}</div>",
    "named title block": f'<div><div class="post-header">{TITLE}<p>By me</p></div><div class="b">{BODY}</div></div>',
    "different ids": f'<div><div id="x">{TITLE}{BODY}</div><div id="y">{BLURB * 4}</div></div>',
    "longer text elsewhere": f'<div class="a">{TITLE}{BODY}</div><div class="b">{BLURB * 12}</div>',
    "comments as articles": f"<article>{TITLE}{BODY}</article><div>{COMMENTS.replace('div>', 'article>')}</div>",
    "sections in the body": f"{TITLE}<section>{FIRST}</section><section><p>Short.</p>{REST}</section>{MENU}{LEGAL}",
    "title in a section": f'<section class="a">{TITLE}{FIRST}</section><section><p>Short.</p>{REST}</section>',
    "different classes": f"""<div class="w">{BLURB}</div><div>{TITLE}<div class="x">{FIRST}</div><div>Short.</div>
        <div class="ad">{BLURB}</div><div class="y">{REST}</div><div>{COMMENTS}</div></div><div>{BLURB}</div>""",
    "title in the lead": f'<div><div class="lead">{TITLE}{FIRST}</div><div class="text">Short.{REST}</div></div>',
    "parts at different depths": f"""{TITLE}<div class="x"><div>{FIRST}</div></div>{MENU}<h2>Short.</h2>
        <div class="y"><div><div>{REST}</div></div></div><div>{LEGAL}</div>""",
    "loose text and a section": f"{MENU}{TITLE}{FIRST}<section><p>Short.</p>{REST}</section><div>{LEGAL}</div>",
    "lead before the article": f"{TITLE}<div>{FIRST}</div><article><p>Short.</p>{REST}</article><div>{BLURB}</div>",
    "two article tags": f"<article>{TITLE}{FIRST}</article><article><p>Short.</p>{REST}</article><div>{BLURB}</div>",
}
ALL_MARKUP = sorted(set(re.findall(r"<[^>]*>|&\w+;", "".join(PAGES.values()))))


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    head = "<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style></head>"
    assert main_text(f"{head}<body>{PAGES[layout]}</body></html>") == ARTICLE


@pytest.mark.parametrize("sizes", [(30, 200), (200, 30)])
def test_keeps_all_sections_when_title_is_missing(sizes):
    lead, text = (generate_text(size, size) for size in sizes)
    assert (
        main_text(
            f"<div><div class='lead'>{lead}</div><div class='text'>{text}</div></div>"
        )
        == f"{lead} {text}"
    )
    assert (
        main_text(
            f"<body><h1/><section>{lead}</section><section>{text}</section></body>"
        )
        == f"{lead} {text}"
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a&amp;b &lt;i&gt;&#233;&#x1F600;\n\t c<b>d</b>e <a href=x>link</a>.</p>",
            "a&b <i>é\U0001f600 cde link.",
        ),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<p>cut off</p><a href='", "cut off"),
        ("<![if x]><![odd]><p>text<!-- <p>no</p> --></p>", "text"),
        ("<p>&#" + "9" * 5000 + ";</p>", "�"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<nav>{MENU}</nav><footer>{LEGAL}</footer>", ""),
        (MENU, ""),
    ],
    ids=range(8),
)
def test_handles_entities_whitespace_and_malformed_markup(page, text):
    assert main_text(page) == text


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(ALL_MARKUP)
        | st.sampled_from(["word", BLOCKS[0], "<", "<!", "<h1>x", "<body>"])
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_smoothing_retains_short_line_between_long_lines():
    ratios = np.log1p(
        gaussian_smooth(np.array([1.0, 2, 1, 1, 1, 0, 0, 200, 2, 300, 0, 0, 0, 1]), 1.0)
    )
    assert np.flatnonzero(ratios > cluster_threshold(ratios)).tolist() == list(
        range(5, 12)
    )


def test_preserves_edge_case_rows(spark):
    long_text = " ".join(BLOCKS * 3000)
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>x</p>"),
        (None, "<p>x</p>"),
        (3, f"<article>{BODY * 3000}</article>"),
    ]
    pages_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, html string"), ["text"]
    )
    assert [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ] == ["x", "x", "", "", long_text]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_job_extracts_all_articles(spark, source):
    for page in (
        jobs.page_texts(spark, source)
        .toPandas()
        .merge(load(source, "pages"), how="right")
        .itertuples()
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        assert (page.text, page.n_chars) == (
            " ".join(html.unescape(article).split()),
            len(page.text),
        )
