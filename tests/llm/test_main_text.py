"""Tests for main text extraction on synthetic pages with various layouts and on the stored pages."""

from __future__ import annotations

import html
import re

import pytest

from feedmirror.llm import jobs
from feedmirror.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpus import with_clashing_columns
from tests.support.compare import assert_rows, assert_schema
from tests.support.frames import get_final_plan

TITLE = "The river rises"
PARAGRAPHS = [
    "After three days of rain, the river left its bed, flooded the meadows, and reached the first houses.",
    "Nobody was hurt.",
    "The mayor, who had warned of this for years, asked for patience. Pumps, sandbags and boats are on their way.",
    "By Friday, the water should fall again, though the bridge will stay closed until it has been checked.",
]
ARTICLE = " ".join([TITLE, *PARAGRAPHS])
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{n}">Another story, number {n}.</a></li>' for n in range(8)
    )
    + "</ul>"
)
COOKIE_NOTICE = "We use cookies, as everyone does. Read on to accept them."
COMMENT_TEXT = "I live there, and I must say, this report leaves out a lot. Where was the council? Nobody knows, as usual."
COMMENTS_HTML = f"<p>{COMMENT_TEXT}</p>" * 9


def _make_comment_section(outer_attrs: str, inner_attrs: str) -> str:
    return (
        f"<div{outer_attrs}><h3>Your say</h3>"
        + f"<div{inner_attrs}><b>Kim</b><p>{COMMENT_TEXT}</p></div>" * 9
        + "</div>"
    )


LAYOUTS = {
    "semantic": f"<header><h1>Daily</h1><nav>{LINKS}</nav></header><main><article><header><h1>{TITLE}</h1></header>"
    f"{BODY}<footer>Filed today.</footer></article>{_make_comment_section(' id=comments', '')}</main><aside>{COMMENT_TEXT}</aside>",
    "named boxes": f'<div class="cookieNotice">{COOKIE_NOTICE}</div><div class="page has-sidebar"><div class="post tag-ads">'
    f'<h1>{TITLE}</h1><div class="text">{BODY}<div class="ad">Buy boats, now.</div></div></div>'
    f'<div class="sidebar"><p>{COMMENT_TEXT}</p></div></div>',
    "opaque classes": f'<div class="c1">{LINKS}</div><div class="c2"><p>{COOKIE_NOTICE}</p></div><div class="c3"><h1>{TITLE}'
    f'</h1>{BODY}<div class="c4">Buy boats, now.</div>{LINKS}</div>{_make_comment_section(" class=c5", " class=c6")}',
    "no classes": f"<div>{LINKS}</div><div><p>{COOKIE_NOTICE}</p></div><div><h1>{TITLE}</h1>{BODY}</div>{_make_comment_section('', '')}"
    "<div><p>All rights reserved.</p></div>",
    "headline apart": f"<div>{LINKS}</div><div><div><h1>{TITLE}</h1></div><div>{BODY}</div></div><div>{COOKIE_NOTICE}</div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{'<br><br>'.join(PARAGRAPHS)}<tr><td>All rights reserved.",
    "box per paragraph": f"<div>{LINKS}</div><div class=story><h1>{TITLE}</h1>"
    + "".join(f"<div class=part><p>{paragraph}</p></div>" for paragraph in PARAGRAPHS)
    + f"</div><div>{COOKIE_NOTICE}</div>",
    "page in a form": f"<form><div class=menu>{LINKS}</div><div><h1>{TITLE}</h1>{BODY}</div></form>"
    f"<form><label>{COOKIE_NOTICE}</label><input><button>Send</button></form>",
    "article in parts": f"<article><h1>{TITLE}</h1><div class=a><p>{PARAGRAPHS[0]}<ins class=ad>Buy</ins></div>"
    f"<div class=b>{PARAGRAPHS[1]}</div><div class=c><p>{'<p>'.join(PARAGRAPHS[2:])}</div>"
    f"<section><h2>2 comments</h2><p>{COMMENT_TEXT}</section><article><p>{COMMENT_TEXT}</article></article>",
    "unclosed controls": f"<ul class=menu><li><a href=/>Home<li><button>More</ul><div><h1>{TITLE}</h1>{BODY}</div>",
    "unclosed tags": f"<nav>{LINKS}</nav><article><h1>{TITLE}<p><b>{'<p>'.join(PARAGRAPHS)}</article><footer>{COOKIE_NOTICE}",
    "header of a post": f"<div class=post><div class=post-header><h1>{TITLE}</h1></div><div>{BODY}</div></div>",
    "named after its sidebar": f"<div class=sidebar-right><div><h2>{TITLE}</h2>{BODY}</div><div class=sidebar>{COMMENT_TEXT}",
    "article as a widget": f"<div class=widget><article><h2>{TITLE}</h2>{BODY}</article></div><footer>{COOKIE_NOTICE}",
    "article in an article": f"<article><nav>{LINKS}</nav><article><h2>{TITLE}</h2>{BODY}</article></article>",
    "comments open": f"<article class=comments-open><h1>{TITLE}</h1>{BODY}</article><div id=comments>{COMMENTS_HTML}",
    "layout with long comments": f"<div class=sidebar-layout><article><h1>{TITLE}</h1>{BODY}</article></div>"
    f"<div id=comments>{COMMENTS_HTML}",
    "boxes in boxes": f"<article><h1>{TITLE}</h1><p>{PARAGRAPHS[0]}<div><div><p>{PARAGRAPHS[1]}</div></div>"
    f"<p>{'<p>'.join(PARAGRAPHS[2:])}</article>",
    "unmarked comments": f"<main><article><h1>{TITLE}</h1>{BODY}</article><section>{COMMENTS_HTML}</section></main>",
    "site name above": f"<div><h1>Daily</h1><p>{COOKIE_NOTICE}</div><div><article><h2>{TITLE}</h2>{BODY}</article></div>",
    "responses": f"<section><h1>{TITLE}</h1>{BODY}</section><section><h2>Responses</h2>{COMMENTS_HTML}</section>",
    "comments without a box": f"<div><h2>{TITLE}</h2>{BODY}<h2>Comments</h2><h3>Kim</h3>{COMMENTS_HTML}</div>",
    "list of comments": f"<div><h1>{TITLE}</h1>{BODY}<ol class=commentlist><li>{COMMENTS_HTML}</ol></div>",
    "labelled advert": f"<article><h1>{TITLE}</h1>{BODY}<div aria-label=Advertisement>Buy boats, now.</div></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<!DOCTYPE html><html><head><title>Daily</title><style>p{}</style><script>t="<p>x</p>"</script></head>'
    assert extract_page_text(f"{head}<body>{LAYOUTS[layout]}") == ARTICLE


@pytest.mark.parametrize(
    "box", ["aside", "div class=sidebar", "div id=comments", "div hidden"]
)
def test_boilerplate_only_page_yields_empty_text(box):
    assert extract_page_text(f"<nav>{LINKS}</nav><{box}><h2>About us</h2>{BODY}") == ""


def test_extraction_resumes_after_comment_section():
    page = f"<div><h1>{TITLE}</h1>{BODY}<h2>Comments</h2>{COMMENTS_HTML}<h2>Update</h2><p>It fell.</p></div>"
    assert extract_page_text(page) == f"{ARTICLE} Update It fell."


def test_headline_is_not_mistaken_for_comment_heading():
    assert extract_page_text(f"<article><h1>Replies</h1>{BODY}</article>") == " ".join(
        ["Replies", *PARAGRAPHS]
    )


def test_page_title_identifies_short_article_among_long_comments():
    header = f"<title>Daily | {TITLE}</title><div><h1>Daily</h1><p>News, fresh each day.</p></div>"
    page = f"{header}<div><h2>{TITLE}</h2><p>{PARAGRAPHS[0]}</p></div>{_make_comment_section('', '')}"
    assert extract_page_text(page) == f"{TITLE} {PARAGRAPHS[0]}"


@pytest.mark.parametrize("tag", ["div", "article"])
def test_extracts_body_when_lead_paragraph_shares_headline_container(tag):
    page = f"<{tag}><div><h1>{TITLE}</h1><p>{COMMENT_TEXT}</p></div><div>{BODY}</div></{tag}><div>{COOKIE_NOTICE}</div>"
    assert extract_page_text(page) == " ".join([TITLE, COMMENT_TEXT, *PARAGRAPHS])


def test_ratios_identify_article_without_semantic_markup():
    page = f"<div><div>{COOKIE_NOTICE}</div></div><div>{BODY}</div><div>{LINKS}</div><div><div>Imprint.</div></div>"
    assert extract_page_text(page) == " ".join(PARAGRAPHS)


def test_smoothing_keeps_headings_lists_quotes_and_tables():
    extra = "<h2>Next</h2><ul><li>one<li>two</ul><blockquote><p>Wet</blockquote><table><tr><td>3<td>m</table>"
    assert extract_page_text(f"<div>{BODY}{extra}</div><div>Imprint</div>") == " ".join(
        [*PARAGRAPHS, "Next one two Wet 3 m"]
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> A&amp;B &#x1F600;\n\t caf&eacute;&nbsp;&lt;b&gt; </p>",
            "A&B 😀 café <b>",
        ),
        (
            "<p>un<b>bro</b>ken<br>next <a href=x>link</a>.<!-- <p>no</p> -->",
            "unbroken next link.",
        ),
        (
            "<p>shown<span hidden>no</span><svg><title>no</title></svg><p style='display: none'>no",
            "shown",
        ),
        ("<p>cut off <a hre", "cut off"),
        ("<p>one</div></p></span><![bogus]><p>two &am", "one two &am"),
        pytest.param(
            f"&#{'9' * 5000}; &#{'0' * 5000}65;", "\ufffd A", id="endless numbers"
        ),
        ("no markup at all", "no markup at all"),
        (f"<nav>{LINKS}</nav><article></article><footer>{COOKIE_NOTICE}</footer>", ""),
    ],
)
def test_strips_markup_and_normalises_whitespace(page, text):
    assert extract_page_text(page) == text


def test_stored_page_text_matches_article_element(spark, corpus):
    def extract_article_text(page: str | None) -> str:
        match = re.search(r"(?s)<article>(.*?)</article>", page or "")
        return (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", match[1])).split())
            if match
            else ""
        )

    result = jobs.page_texts(spark, corpus.path)
    expected = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in corpus.rows("pages")
    ]
    assert_schema(result, "page_id bigint, url string, text string, n_chars bigint")
    assert_rows(result, [(*row, len(row[-1])) for row in expected])
    assert "Exchange" not in get_final_plan(result)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_html = "<p>Word, word.</p>" * 20_000
    nested_html = "<div>" * 5_000 + "deep"
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>é😀"),
        (None, "<p>é😀"),
        (3, long_html),
        (4, nested_html),
    ]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "page_id bigint, html string")
    ).selectExpr("*", "1 text")
    result = extract_main_text(pages).select("page_id", "n_chars", "key")
    expected_lengths = [
        (1, 0),
        (2, 0),
        (None, 2),
        (None, 2),
        (3, 20_000 * 12 - 1),
        (4, 4),
    ]
    assert_rows(result, [(*row, "key") for row in expected_lengths])
    assert extract_main_text(pages.limit(0)).count() == 0
