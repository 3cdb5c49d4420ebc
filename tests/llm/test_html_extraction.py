"""Test that article text is extracted exactly from synthetic pages with various layouts."""

from __future__ import annotations

import time

import pytest

from cartpulse.llm.html_extraction import extract_main_text, with_main_text
from tests.llm.samples import assert_extra_columns_preserved, documents, generate_text

PARAGRAPHS = [
    "A title",
    generate_text(1),
    "Short.",
    generate_text(2, 16),
    generate_text(3),
]
ARTICLE = "<h1>{}</h1><p>{}<p>{}</p><p><b>{}<br><p>{}</p>".format(*PARAGRAPHS)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
KEYWORDS = " ".join(f"keyword{n}" for n in range(40))
LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>{generate_text(4)}</title><style>p{{margin:0}}</style>
        <script>var end = "</p><p>{generate_text(5)}";</script><body class="sidebar-left">
        <header>{generate_text(6)}</header><nav>{MENU}</nav><!-- <p>{generate_text(7)} -->
        <main><article>{ARTICLE}<div class="inlineAd">{generate_text(8)}</div>{MENU}</article>
        <section id="comments"><article>{generate_text(9, 900)}</article></section></main>
        <aside>{generate_text(10)}</aside><form><label>{generate_text(11)}</label></form><footer>{generate_text(12)}""",
    "named": f"""<div class="page has-sidebar"><div class='cookie-notice'>{generate_text(4)}</div>
        <div class=post-body>{ARTICLE}<p hidden>{generate_text(5)}</div><div>{generate_text(6, 20)}</div>
        <div id="sidebar">{generate_text(7)}</div></div>""",
    "bare": f"""<div>Welcome</div>{MENU}<div>{ARTICLE}</div><div>Print this</div>{MENU}
        <div>{KEYWORDS}</div><div>{generate_text(4, 20)}</div><div>&copy; {generate_text(5)}</div>""",
    "opaque": f"""<div class="a1"><p>{generate_text(4, 20)}</p></div><div class="a2">{ARTICLE}</div>
        <div class="a3"><p>{generate_text(5, 25)}</div><div><h3>3 Comments</h3><p>{generate_text(6, 300)}</div>""",
    "in a form": f"<form><p>{generate_text(4)}</p><article>{ARTICLE}<form>{generate_text(5)}</form></article>",
    "wrapped": f"""<div class="content-sidebar-wrap"><h1>Site</h1><article>{ARTICLE}
        <p class="ad">{generate_text(4)}</p><article class="comment">{generate_text(5)}</article></article>
        <article>{generate_text(6)}</article><p>{generate_text(7)}</p></div>""",
    "oddly named": f"{MENU}<article class='post comments-open'>{ARTICLE}</article>",
    "titled teaser": f"""<div class="related"><article><h1>Next</h1>{generate_text(4)}</article></div>
        <article>{ARTICLE}</article>""",
    "teaser after the title": f"""<div>{ARTICLE}</div>
        <div class="related"><article><h1>Next</h1>{generate_text(4, 300)}</article></div>""",
    "table": f"<TABLE><TR><TD>{MENU}<TD>{ARTICLE}<TR><TD><A HREF=/>{generate_text(4)}</A></TABLE>",
    "teaser": f"<article><a href='/next'>Next story</a> soon</article><div>{ARTICLE}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_main_text(LAYOUTS[layout]) == " ".join(PARAGRAPHS)


@pytest.mark.parametrize(
    ("inside", "expected"),
    [
        (
            "<p>&amp;lt; &lt;b&gt; &#233;&#x1F600; &bogus; 1 < 2",
            "&lt; <b> é😀 &bogus; 1 < 2",
        ),
        ("<p> a\n\tb&nbsp; <i>c</i>d<br/>e </p>", "a b cd e"),
        ('<p title="a > b">see <a href="/x">this</a> page</span></p>', "see this page"),
        (
            '<p class="ad">buy<p>text <span class="sponsored">buy</span> more',
            "text more",
        ),
        (f"<p>{KEYWORDS}</p>", KEYWORDS),
        (f"<p>start</p>{MENU}<p>Tags:</p>{MENU}<p>end</p>", "start end"),
        (f"<p>&#{'9' * 5000}; cut off <a href='", "� cut off"),
        ("<p>text<script>never closed", "text"),
    ],
    ids=[
        "references",
        "spaces",
        "inline",
        "adverts",
        "no stop words",
        "lists",
        "cut",
        "script",
    ],
)
def test_converts_article_markup_to_text(inside, expected):
    assert extract_main_text(f"<article>{inside}") == expected


@pytest.mark.parametrize(
    "paragraphs",
    [
        ["Hello.", generate_text(1), "Bye."],
        [generate_text(1, 9), generate_text(2, 9)],
        [KEYWORDS],
    ],
)
def test_keeps_short_and_atypical_paragraphs_in_main_content(paragraphs):
    article = "".join(f"<p>{text}</p>" for text in paragraphs)
    page = f"{MENU}<div>Buy now</div><div>{article}</div><div>Print this</div>"
    assert extract_main_text(page) == " ".join(paragraphs)


def test_empty_article_does_not_fall_back_to_comments():
    page = f"<article></article><div id='comments'><article><h4>Me</h4>{generate_text(1)}</article></div>"
    assert extract_main_text(page) == ""


def test_classifies_long_blocks_by_stop_words():
    page = (
        f"<div>{ARTICLE}</div><div><p>{generate_text(4)}</div><div><p>{KEYWORDS}</div>"
    )
    assert extract_main_text(page) == " ".join([*PARAGRAPHS, generate_text(4)])


@pytest.mark.parametrize(
    "unit", ["<div>", "</b><i>", "<a x='", "<!--", "<", "<p a=b ", "&"]
)
def test_parses_malformed_html_in_linear_time(unit):
    start = time.process_time()
    extract_main_text(unit * 50_000)
    assert time.process_time() - start < 5


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 100_000)
    pages = [
        (1, None),
        (2, ""),
        (None, MENU),
        (3, ARTICLE),
        (3, ARTICLE),
        (4, f"<p>{long_text}"),
    ]
    df = documents(spark, pages, ("page_id", "html"))
    rows = with_main_text(df).collect()
    assert [row.text for row in rows] == [
        "",
        "",
        "",
        *[" ".join(PARAGRAPHS)] * 2,
        long_text,
    ]
    assert all(row.n_chars == len(row.text) for row in rows)
    assert_extra_columns_preserved(rows, "n_chars")
    assert with_main_text(df.limit(0)).collect() == []
