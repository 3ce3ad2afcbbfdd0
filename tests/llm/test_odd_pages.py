"""Main text of pages with odd markup, and of articles whose parts have telling names."""

import time

import pytest

from bindery.llm.main_text import extract_main_text, main_text

# All pages here are made up for the tests.
PROSE = "Long prose of the article. " * 10
TEXT = PROSE.strip()


@pytest.mark.parametrize("inside, expected", [
    ('<h1 class="entry-header">The title</h1>', "The title"),
    ('<h2 class="section-header">Ingredients</h2>', "Ingredients"),
    ('<div class="social-history"><p>Old times</p></div>', "Old times"),
    ('<header class="entry-header"><h1>The title</h1><p>by me</p></header>', "The title"),
    ('<![x[ y ]]><p>After</p>', "After"),
    ('<![CDATA[ x>', None), ('<!ELEMENT p>', None), ('<!-->', None),
    ('<div class="share-buttons">Tell all</div>', None), ('<div class="comments-area"><p>Nice!</p></div>', None)])
def test_parts_of_an_article(inside, expected):
    page = f"<body><header><h1>Site</h1></header><article>{inside}<p>{PROSE}</p></article><div class=site-footer>End</div>"
    assert main_text(page, None) == (f"{expected}\n\n{TEXT}" if expected else TEXT)


@pytest.mark.parametrize("end", ["<!-- x <p>b", "<!doctype", "<![x[ y", "<p", "</", "<", "&#", "&am"])
def test_markup_without_an_end(end):
    assert main_text(f"<article><p>{PROSE}</p>{end}", None).startswith(TEXT)
    assert "<!" not in main_text(f"<article><p>{PROSE}</p>{end}", None)


def test_odd_pages_do_not_end_the_job(spark):
    rows = [(i, "http://h.example/", f"<article><p>{PROSE}</p></article>{odd}") for i, odd in enumerate(["<![x[ y ]]>", "<!", "\x00<b"])]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert len(found) == 3 and all(row["text"].startswith(TEXT) for row in found)


@pytest.mark.parametrize("part", ["<b>x", "<b></i>", "<div>x", "<a>x", "<p><b class=ad>x", "<div class=ad>x", "<!-- "])
def test_time_grows_with_the_page(part):
    start = time.monotonic()
    main_text("<article><i><div>" + part * 100_000, None)
    assert time.monotonic() - start < 30
