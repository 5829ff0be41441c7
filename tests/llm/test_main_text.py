"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatterscope.llm.main_text import extract_main_text, main_text, find_dense_regions
from chatterscope.llm.queries import page_texts
from tests.llm.support import (
    sort_tuples,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples

FIRST = random_text(1, 60)
SECOND = random_text(2, 40)
ASIDE = random_text(3, 25)
BODY = f"<h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}</p>"
TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}"
MENU = "<ul>" + f"<li><a href='/'>{random_text(4, 6)}</a>" * 40 + "</ul>"


def extract_article_text(page):
    blocks = re.split(
        r"</?(?:p|h1|br)>",
        re.search("<article>(.*)</article>", page, re.S)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_finds_dense_region_boundaries():
    lengths = [5, 0, 0, 0, 8, 90, 0, 0, 2, 0, 0, 0, 50, 50]
    assert list(find_dense_regions(lengths, window=3, threshold=80)) == [
        range(4, 9),
        range(12, 14),
    ]
    assert list(find_dense_regions([0, 4, 0, 0, 0, 7], window=3, threshold=80)) == [
        range(5, 6)
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{MENU}</div><div>{ASIDE}</div><div>{BODY}</div><div><p>{ASIDE}</p></div><div>All rights reserved</div>",
        f"<table><tr><td>{MENU}<td>{BODY}<td><p>{ASIDE}</table>",
        f"<div class=a><div>Title</div><div>{FIRST}</div><div>Short.</div><div>{SECOND}</div></div><div>{ASIDE}</div>",
        f"<div class=a><h1>Title</h1><p>{FIRST}</div><div class=ad>{ASIDE}</div><div class=a><p>Short.<p>{SECOND}",
        f"<body class=has-sidebar><header>{ASIDE}</header>{BODY}<div id=comments><p>{random_text(5, 900)}</div>",
        f"<form><nav>{MENU}<main>{BODY}<aside>{ASIDE}</aside><p hidden>no<form>Name</form></main></form>",
        f"<article>{BODY.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}</article>{random_text(6, 900)}",
        f"<div class=sidebar-left><main><div class=post-with-comments>{BODY}</div></main><div>{ASIDE}</div></div>",
        f"<title>x</title><style>p{{}}</style><script>'</p>'</script><!-- <p>no -->{BODY}<![odd]>",
    ],
)
def test_extracts_main_text_across_layouts(page):
    assert main_text(page) == TEXT


def test_decodes_html_entities_and_normalizes_whitespace():
    assert (
        main_text("<p> a&amp;b \n\t&lt;i&gt; <b>bo</b>ld&#33;&nbsp; <br>next</p>")
        == "a&b <i> bold!\nnext"
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ -- & # ; = ' p div article a nav br x".split() + [" "]
        )
    ).map("".join)
)
def test_malformed_html_yields_trimmed_lines(page):
    assert all(line == " ".join(line.split()) for line in main_text(page).split("\n"))


def test_edge_case_rows(spark):
    long_text = random_text(0, 100_000)
    cases = [
        (None, ""),
        (None, ""),
        ("", ""),
        ("<nav>menu</nav>", ""),
        ("bare", "bare"),
        ("<div>" * 5000 + long_text, long_text),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([(page, 7) for page, _ in cases], "html string, text int")
    )
    assert collect_sorted_tuples(
        extract_main_text(pages), "html", "text"
    ) == sort_tuples(cases)
    assert records(extract_main_text(pages.limit(0))) == []


def test_query_extracts_every_article(spark, medium_dir):
    articles = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in read_parquet_rows(medium_dir, "pages")
    ]
    assert collect_sorted_tuples(page_texts(spark, medium_dir)) == sort_tuples(
        (*row, len(row[2])) for row in articles
    )


def test_text_density_finds_articles_without_semantic_markup(medium_dir):
    pages = [page["html"] for page in read_parquet_rows(medium_dir, "pages")]
    stripped_pages = [
        re.sub(r"<(/?)(nav|article|footer|div class=\S+?)>", r"<\1div>", page)
        for page in pages
    ]
    assert sum(
        main_text(stripped) == extract_article_text(page)
        for stripped, page in zip(stripped_pages, pages)
    ) >= 0.97 * len(pages)
