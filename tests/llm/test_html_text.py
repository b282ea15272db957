"""Tests for HTML article extraction. All pages are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchform.llm import queries
from matchform.llm.html_text import article_text
from tests.llm.support import read_table_rows
from tests.support import to_sorted_tuples

FIRST_PARAGRAPH = "The river rose at night, and by morning the fields, the road and the mill were flooded."
SECOND_PARAGRAPH = "Farmers moved their herds uphill, where they waited, cold and hungry, for three days."
COMMENT_TEXT = (
    "I think, honestly, that this, like all floods, could have been foreseen, sadly. "
    * 6
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
STORY = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
LINKS = "<li><a href='/x'>Another story, with a long title, and commas</a>" * 9
HTML_FRAGMENTS = "< > </ <p> </p> <a <li> <td> </div> <b> = ' \" <!-- &# x".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><main>{BODY}</main><aside>{COMMENT_TEXT}</aside>",
    "unnamed": f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>(c) Someone</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Imprint</table>",
    "comments": f"<div>{BODY}</div><div id=comments><article><p>{COMMENT_TEXT}</article></div>",
    "advert within": f"<article><p>{FIRST_PARAGRAPH}<div class='ad-slot'>Buy</div><p>{SECOND_PARAGRAPH}</article>",
    "links within": f"<article><p>{FIRST_PARAGRAPH}<ul>{LINKS}</ul><p>{SECOND_PARAGRAPH}</article>",
    "split": f"<div class=part><p>{FIRST_PARAGRAPH}</div><div>Imprint</div><div class=part><p>{SECOND_PARAGRAPH}</div>",
    "lead beside": f"<p>{FIRST_PARAGRAPH}</p><div class=story><p>{SECOND_PARAGRAPH}</p></div><ul>{LINKS}</ul>",
    "sections": f"<article><section><p>{FIRST_PARAGRAPH}</section><section><p>{SECOND_PARAGRAPH}</section></article>",
    "form around": f"<form><main>{BODY}</main></form><form><p>Sign up, please</p></form>",
    "described": f"<div class='has-sidebar'>{BODY}<div class=sidebar>{COMMENT_TEXT}</div></div>",
    "hidden": f"<div>{BODY}<p hidden>a<p style='display: none'>b<p class=cookie-notice>c</div>",
    "code": f"<title>T</title><script>x='<p>'</script><!-- <p>a --><STYLE>p{{}}</style>{BODY}",
    "bare": f"{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert article_text(LAYOUTS[layout]) == STORY


def test_decodes_entities_and_normalizes_whitespace():
    page = """<article><header><h1> Head\tline </h1></header>
        <p title="a > b">Caf&eacute; &#x1F600;&nbsp;<b>bo</b>ld
        <a href=x>link</a> &amp;lt; 1 < 2<p>x<ul><li>one<li>two</ul><pre>a\n  b</pre></article>"""
    expected = ["Head line", "Café 😀 bold link &lt; 1 < 2", "x", "one", "two", "a b"]
    assert article_text(page).split("\n") == expected


def test_boilerplate_only_page_returns_empty_text():
    assert (
        article_text(f"<nav>Home</nav><div><ul>{LINKS}</ul></div><footer>Bye</footer>")
        == ""
    )


def test_selects_first_article_on_tie():
    assert article_text("<article><p>one</article><article><p>two</article>") == "one"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        line == line.strip() for line in article_text(" ".join(fragments)).split("\n")
    )


@pytest.mark.parametrize(
    "part",
    [
        "<",
        "<a ",
        "<a b='",
        "<!--",
        "<script ",
        "<b>x",
        "<div>x",
        "</p>",
        "<ul><li>x",
        "9",
    ],
)
def test_parses_pathological_html_in_linear_time(part):
    start_time = time.process_time()
    article_text("&#" + part * 30_000)
    assert time.process_time() - start_time < 5


def test_extracts_exact_article_text_from_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = []
    for page_id, url, page in read_table_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        segments = re.split("<[^>]*>", re.search("(?s)<article>.*</article>", page)[0])
        text = "\n".join(
            " ".join(html.unescape(segment).split())
            for segment in segments
            if segment.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_tuples(queries.page_texts(spark, data_dir)) == to_sorted_tuples(
        expected
    )


def test_returns_one_row_per_edge_case_page(spark, odd_corpus):
    special_cases = {None: "", 50: "", 51: "deep"}
    ids = [page_id for (page_id,) in read_table_rows(odd_corpus, "pages", "page_id")]
    expected = [
        (n, text := special_cases.get(n, "One & two, 😀"), len(text)) for n in ids
    ]
    assert to_sorted_tuples(
        queries.page_texts(spark, odd_corpus).drop("url")
    ) == to_sorted_tuples(expected)
