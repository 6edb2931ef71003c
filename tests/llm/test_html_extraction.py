"""Tests for main text extraction from HTML. All pages defined here are synthetic."""

import html
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedflow.llm import queries
from feedflow.llm.decision_tree import Split, fit_tree
from feedflow.llm.html_blocks import extract_text_blocks
from feedflow.llm.html_extraction import MainTextExtractor, labelled_pages
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    run_corpus_sql,
    get_query_plan,
    make_text,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, html string"
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>All the news</a><li><a href=/b>Shop</a></ul>"


@pytest.fixture(scope="module")
def extractor(spark):
    return MainTextExtractor.train(labelled_pages(spark))


def extract_lines(spark, extractor, page):
    return (
        extractor.extract(frame(spark, PAGES_SCHEMA, [(1, page)]))
        .first()
        .text.split("\n")
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p> a\n\t<b>b</b>c&nbsp;&amp;lt; &#233;&copy; </p>", ["a bc &lt; é©"]),
        ("<p><b>one<br><p>two<div>three</div>four", ["one", "two", "three", "four"]),
        ("a<br>b<br/> <br />c<hr>d", ["a b", "c", "d"]),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ('<p>a<span hidden><p>b</p></span><i style="display: none">c</i> d', ["a d"]),
        ('<p title="1 > 0">1 < 2 & 3</p></div></b><![if x]><![>', ["1 < 2 & 3"]),
        ('<p>cut <a href="/sho', ["cut"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_extracts_text_blocks(page, expected):
    assert [block.text for block in extract_text_blocks(page)] == expected


def test_computes_block_features_despite_unclosed_elements():
    first, second, third = extract_text_blocks(
        "<main><p class=ad>Buy<p>abc <a href=/>d</a></main><div class='has-sidebar'>x</div>"
    )
    assert first.in_margin and not second.in_margin and not third.in_margin
    assert (second.words, second.link_density, second.in_article) == (2, 0.25, True)


def test_fit_tree_finds_splits_that_separate_labels():
    x, y = np.mgrid[:10, :10].reshape(2, -1).astype(float)
    tree = fit_tree({"noise": (x + y) % 2, "x": x, "y": y}, (x > 6) & (y < 5), 5, 1)
    assert tree == Split("x", 6.5, False, Split("y", 4.5, True, False))


def test_removes_boilerplate_around_article_element(spark, extractor):
    main_lines = [
        "A headline",
        make_text(1, 60),
        "Yes.",
        make_text(2, 9),
        make_text(1, 60),
    ]
    page = f"""
        <div class="cookie-banner">{make_text(3, 40)}</div><header><h1>Site</h1>{MENU_HTML}</header>
        <article><header><h1>{main_lines[0]}</h1></header><p>{main_lines[1]}<p>{main_lines[2]}</p>
        <div class="ad">{make_text(4, 50)}</div><p>{main_lines[3]}</p><p>{main_lines[4]}</p>
        <form><label>{make_text(5, 30)}</label></form>
        <section id="comments"><article><p>{make_text(6, 80)}</p></article></section></article>
        <aside><p>{make_text(7, 70)}</p></aside><div>Follow us</div><footer>{make_text(8, 45)}</footer>
    """
    assert extract_lines(spark, extractor, page) == main_lines


def test_uses_neighbouring_block_features_without_semantic_markup(spark, extractor):
    main_lines = [
        make_text(1, 45),
        "A short line in between.",
        make_text(2, 70),
        make_text(3, 38),
    ]
    divs = "".join(f"<div>{text}</div>" for text in main_lines)
    page = f"<div>Site</div>{MENU_HTML}{divs}{MENU_HTML}<div>All rights reserved.</div>"
    assert extract_lines(spark, extractor, page) == main_lines


def test_handles_edge_case_rows(spark, extractor, capsys):
    paragraph = make_text(1, 30)
    long_page = "<article>" + f"<p><b>{paragraph}" * 20_000
    rows = [
        (None, f"<main>{paragraph}"),
        (1, None),
        (2, ""),
        (3, MENU_HTML),
        (3, MENU_HTML),
        (4, long_page),
    ]
    pages = with_conflicting_columns(frame(spark, PAGES_SCHEMA, rows)).withColumn(
        "text", F.lit(7)
    )
    result = extractor.extract(pages)
    expected = [paragraph, "", "", "", "", "\n".join([paragraph] * 20_000)]
    assert [
        text for _, text in collect_sorted_rows(result, "page_id", "text")
    ] == expected
    assert_conflicting_columns_preserved(result)
    assert "Exchange" not in get_query_plan(result, capsys)
    assert extractor.extract(frame(spark, PAGES_SCHEMA, [])).collect() == []
    assert MainTextExtractor.train(labelled_pages(spark).limit(0)).tree is False


def test_generalizes_to_unseen_pages_in_supplied_corpus(spark, corpus_folder):
    def extract_article(page):
        blocks = re.split(
            "</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = collect_sorted_rows(
        run_corpus_sql(corpus_folder, "SELECT page_id, url, html FROM pages")
    )
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(queries.main_texts(spark, corpus_folder)) == expected
