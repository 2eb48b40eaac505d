"""Main text of pages made up for the tests: what stays, what goes, and what the tag paths decide."""

from __future__ import annotations

import time

import pytest

from waitlens.llm.html_text import extract_main_text, main_text

FIRST = "A first long paragraph of the article, with some words in it."
SECOND = "The second one; it has a few more words, too, and ends here."
ARTICLE = f"<p>{FIRST}</p><p>{SECOND}</p>"
WHOLE = f"{FIRST}\n\n{SECOND}"


def test_an_advert_longer_than_the_article_goes():
    page = "<body><nav><a href=/>Home</a></nav><div class='ad'>Buy two lamps, get a third one free, today only!</div><article><h1>Éaux.</h1><p><b>Éaux.<br></article></body>"
    assert main_text(page) == "Éaux.\n\nÉaux."


def test_tag_paths_decide_where_nothing_is_named():
    """The boxes around this article have neither telling elements nor names."""
    links = "<div><div><span>Older</span> <a href=/1>One</a> <a href=/2>Two</a></div></div>"
    page = f"<body>{links}<div><div>Share</div></div><div><section>{ARTICLE}</section></div><div><div>Top</div></div></body>"
    assert main_text(page) == WHOLE
    assert main_text(page, share=0) == f"Older One Two\n\nShare\n\n{WHOLE}\n\nTop"


def test_the_title_in_an_articles_own_header_stays():
    page = f"<header><h1>Site</h1></header><article><header><h1>Title</h1><p>By A. Writer</p></header>{ARTICLE}<footer>Tags</footer></article>"
    assert main_text(page) == f"Title\n\n{WHOLE}"


@pytest.mark.parametrize("aside", ["<div class=sidebar>", "<ul id='related-posts'>", "<article class=comment-body>", "<div role=banner>", "<form>", "<aside>", "<p class='cookie notice'>"])
def test_surroundings_go_however_long_they_are(aside):
    closing = f"</{aside[1:].split()[0].rstrip('>')}>"
    assert main_text(f"<main>{ARTICLE}</main>{aside}{'Many words, once more. ' * 40}{closing}") == WHOLE


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p title='a > b'>x &lt; y</p>", "x < y"),
        ("<p title=\"a>x</p><p>y", "x\n\ny"),
        ("a<!-- b -->c<![CDATA[<d>]]>", "ac<d>"),
        ("<p>1 < 2 & 3", "1 < 2 & 3"),
        ("<p>a<table><tr><td>b<td>c</table>", "a\n\nb\n\nc"),
    ],
)
def test_odd_markup(page, expected):
    assert main_text(page, share=0) == expected


@pytest.mark.parametrize("page", ["<p>x<" + "a" * 10**6, "<a" * 500_000, "<div>" * 16_000 + "x", '<a "' * 250_000 + ">", "<!--" * 250_000, "<script>" + "</script " * 100_000])
def test_broken_pages_of_a_megabyte_take_no_time(page):
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 2


def test_pages_of_a_table(spark):
    rows = [(1, "u", f"<body>{ARTICLE}</body>", "t"), (1, "u", f"<body>{ARTICLE}</body>", "t"), (2, None, None, None), (None, "v", "", "t"), (3, "w", "<nav>x</nav>", "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, "u", WHOLE, len(WHOLE))] * 2 + [(2, None, "", 0), (None, "v", "", 0), (3, "w", "", 0)], key=str)
    assert extract_main_text(pages.limit(0)).isEmpty()
