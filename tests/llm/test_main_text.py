"""Tests for main text extraction. All HTML pages here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keymood.llm import jobs
from keymood.llm.main_text import extract_main_text, extract_article_text
from tests.brute_force import read_rows
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows_equal, get_query_plan, table

TITLE = "Rain returns to the valley"
FIRST_PARAGRAPH = "After a long, dry summer, the rain came back on Monday. Farmers, who had feared the worst, were relieved."
SECOND_PARAGRAPH = "The river rose by a metre, and the mill turned again. Nobody, it seems, had expected it so soon."
ARTICLE = f"{TITLE}\n{FIRST_PARAGRAPH}\nShort.\n{SECOND_PARAGRAPH}"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
STORY = f"<h1>{TITLE}</h1>{BODY}"
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a></li>'
        for name in ("Home", "World news", "Sport")
    )
    + "</ul>"
)
ASIDE = "<p>Our shop, open daily, sells maps.</p>"
REPLY = "<p>I disagree, and here is why: first, it never stopped; second, the mill is a museum. Check, please!</p>"

LAYOUTS = {
    "semantic": f"<header><h1>The Daily Valley Chronicle Online</h1>{MENU}</header><main><article>{STORY}</article>"
    f"<aside>{ASIDE * 9}</aside></main><footer>{ASIDE}</footer>",
    "named": f'<div id="topNav">{MENU}</div><div class="cookie-notice">{ASIDE}</div><div class="post">{STORY}'
    f'<div class="ad-slot">{ASIDE}</div></div><div id="comments">{REPLY * 30}</div>',
    "unnamed": f'<div class="a"><div class="b">{MENU}</div><div class="c">{STORY}</div><div class="d">{ASIDE * 2}</div>'
    f'<div class="e">{f"<div class=f>{REPLY}</div>" * 6}</div></div><div class="g">All rights reserved.</div>',
    "without classes": f"<div><div>{MENU}</div><div>{STORY}</div><div><h3>Shop</h3>{ASIDE}</div></div>"
    f"<div>{ASIDE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<td>{ASIDE}</table><div>Printed on Monday.</div>",
    "article header": f"<article><header><h1>{TITLE}</h1><p>By a reporter</p></header><div>{BODY}</div>"
    f"<footer>{MENU}</footer><section><article>{REPLY}</article></section></article>",
    "titled": f'<title>{TITLE} | Daily</title><div class="a"><h1>Daily</h1></div><div class="b"><h2>{TITLE}</h2>{BODY}'
    f'</div><div class="c">{f"<div class=d>{REPLY}</div>" * 60}</div>',
    "named header": f'<title>{TITLE}</title><div><div class="post-header"><h1>{TITLE}</h1>Monday</div>{BODY}</div>',
    "sections": f"<div><h1>{TITLE}</h1><section><p>{FIRST_PARAGRAPH}</p></section><section><p>Short.</p></section>"
    f"<section><p>{SECOND_PARAGRAPH}</p></section></div><div>{ASIDE}</div>",
    "inserts": f'<div><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><div class="x">Buy now, pay later!</div>{MENU}<p>Short.</p>'
    f"<form><p>Your address, please.</p><input></form><p hidden>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>",
    "wrapped": f'<form><div class="page sidebar-left"><nav>{MENU}</nav><div>{STORY}</div></div></form>',
    "divisions as paragraphs": f"<div>{MENU}</div><div><h1>{TITLE}</h1>{BODY.replace('p>', 'div>')}</div>",
    "line breaks": f"<div>{MENU}</div><div><h1>{TITLE}</h1>{FIRST_PARAGRAPH}<br><br>Short.<br/>{SECOND_PARAGRAPH}</div><p>Imprint</p>",
    "unclosed": f'<HTML><title>x</title><script>w("</p><p>no")</script><![oops]><nav>{MENU}</nav></span><!-- <p>no -->'
    f"<article><H1>{TITLE}</h1><p><b>{FIRST_PARAGRAPH}<br><P title='a>b'>Short.<p>{SECOND_PARAGRAPH}",
}
FRAGMENTS = [
    *re.findall("<[^>]*>?|[^<]+", "".join(LAYOUTS.values())),
    "<svg>",
    "</svg>",
    "<",
    "&#",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_article_text(LAYOUTS[layout]) == ARTICLE


def test_extracts_article_without_headline_using_ratios():
    labels = "".join(f"<p>Label number {n} of a long list</p>" for n in range(12))
    assert extract_article_text(
        f'<div class="a">{labels}</div><div class="b">{BODY}</div><div class="c">{ASIDE}</div>'
    ) == (ARTICLE.removeprefix(f"{TITLE}\n"))


def test_preserves_article_elements_and_decodes_html_entities():
    elements = (
        "<h2>Why</h2><ul><li>one<li>two</ul><blockquote><p> fish\n&amp;amp;\t chips&#33; </p></blockquote>"
        '<p>Caf&eacute; <a href="/x">li<i>nk</i></a>s &lt;b&gt; 1 < 2</p><table><tr><td>3<td>4</table><pre>a\n b</pre>'
    )
    expected = [
        "Why",
        "one",
        "two",
        "fish &amp; chips!",
        "Café links <b> 1 < 2",
        "3",
        "4",
        "a b",
    ]
    assert (
        extract_article_text(f"<div>{STORY}{elements}</div>").split("\n")[4:]
        == expected
    )


def test_extracts_headline_only_article():
    assert (
        extract_article_text(f"<nav>{MENU}</nav><article><h1>{TITLE}</h1></article>")
        == TITLE
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert (
        extract_article_text(f"<article>{BODY * 5000}</article>").count("\n") == 14_999
    )
    assert extract_article_text("<div><b>" * 20_000 + STORY) == ARTICLE


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_produces_trimmed_blocks(parts):
    text = extract_article_text("".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{ASIDE}</nav>"),
        (None, "plain 😀"),
        (5, STORY),
        (5, STORY),
    ]
    pages = with_clashing_columns(
        table(spark, "page_id BIGINT, html STRING", rows)
    ).selectExpr("*", "7 AS text")
    expected = [
        (1, "", 0),
        (2, "", 0),
        (3, "", 0),
        (None, "plain 😀", 7),
        *[(5, ARTICLE, len(ARTICLE))] * 2,
    ]
    assert_rows_equal(
        extract_main_text(pages).select("page_id", "text", "n_chars"), expected
    )
    assert_rows_equal(extract_main_text(pages.limit(0)), [])


def test_job_extracts_all_articles_without_shuffle(spark, medium_tables):
    def get_expected_text(page):
        blocks = re.split(
            "<p>|</h1>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = [
        (row["page_id"], row["url"], get_expected_text(row["html"]))
        for row in read_rows(medium_tables, "pages")
    ]
    extracted = jobs.page_texts(spark, medium_tables)
    assert_rows_equal(extracted, [(*row, len(row[-1])) for row in expected])
    assert "Exchange" not in get_query_plan(extracted)
