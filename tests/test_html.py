"""Tests for HTML text, link and item extraction. Markup is synthetic, often deliberately malformed."""

import time

import pytest
from pyspark.sql import functions as F

from forumscope.functions.html import first_external_link, page_text
from forumscope.operators.html_items import FieldRule, ItemSchema, extract_items
from forumscope.queries import pages
from tests import plain
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    evaluate,
    read_rows,
    collect_rows,
    generate_fuzz_strings,
)

PAGE_URL = "https://stats.example/c/moss"
COMPLETE_TAGS = [
    '<div class="item">',
    "<DIV CLASS='wide  item'>",
    "<div class=item>",
    '<div class="items item-2">',
    f'<div class="{plain.PERCENTAGE_CLASSES}">',
    f'<p class="x {plain.DESCRIPTION_CLASSES}">',
    '<a href="/c/moss">',
    "<A title='a > b' HREF = ' https://forum.example/?a=1&amp;b=2\n'>",
    '<a data-href="http://decoy.example" href=HTTP://Stats.Example:80/x>',
    "<a href=http://sub.stats.example/ href=/second>",
    '<a href="&#104;ttps://coded.example"/>',
    "<b title=\"<a href='http://inside.example'>\">",
    '<abbr href="http://abbr.example">',
    "<a name=top>",
    "<!-- <div class=item><a href='http://comment.example'> -->",
    "<script>'<a href=\"http://script.example\"></div>'</SCRIPT>",
    *[
        "</div>",
        "</a>",
        "</p>",
        "</b>",
        "<br>",
        " moss\n",
        "&amp;lt;",
        "&nbsp;",
        "1 < 2",
    ],
]


def external_link(html):
    return first_external_link(html, F.lit(PAGE_URL))


def test_page_text_matches_reference_on_fuzzed_html(spark):
    fragments = [
        *[
            "<",
            ">",
            "</",
            "<!",
            "<!--",
            "-->",
            "<script>",
            "</script >",
            "<STYLE a>",
            "</style>",
        ],
        *["<p>", "<p ", "<pre>", "<BR/>", "</h6>", "<h7>", "<b ", "<scripts>", "<p-x>"],
        *[
            "&",
            "amp;",
            "&lt;",
            "&nbsp;",
            "&copy;",
            "&#10;",
            "&#x1F33f;",
            "&#xD800;",
            "&#1114112;",
        ],
        *[
            "&#65279;",
            "&#0000000065;",
            "&#;",
            "&#0;",
            "p",
            "é",
            " ",
            "\n",
            "\r",
            "\u2003",
        ],
    ]
    assert_matches_reference(
        spark,
        page_text,
        plain.page_text,
        [None, *generate_fuzz_strings(fragments, 5_000, 10)],
    )


def test_first_external_link_matches_reference_on_fuzzed_html(spark):
    texts = [None, *generate_fuzz_strings(COMPLETE_TAGS, longest=8)]
    assert_matches_reference(
        spark,
        external_link,
        lambda html: plain.find_first_external_link(html, PAGE_URL),
        texts,
    )


def test_extract_items_matches_reference_on_fuzzed_html(spark):
    assert_matches_reference(
        spark,
        extract_items,
        plain.listing_items,
        generate_fuzz_strings(COMPLETE_TAGS, longest=25),
    )


@pytest.mark.parametrize("opening", ["<!--", "<script>", "<style media=all>"])
def test_ignores_content_after_unclosed_comment_script_or_style(spark, opening):
    html = (
        f"seen{opening}<div class=item><a href='http://forum.example'>hidden</a></div>"
    )
    actual = evaluate(
        spark,
        lambda c: F.struct(page_text(c), external_link(c), extract_items(c)),
        [html],
    )
    assert list(actual[0].values()) == ["seen", "", []]


def test_pathological_html_parses_in_linear_time(spark):
    pathological_pages = [
        fragment * 100_000
        for fragment in ("<p ", "<a b", " ", "&#", "<!--", "</b>", "<b>")
    ]
    pathological_pages.append("<script>" + "</script " * 100_000)
    start = time.monotonic()
    evaluate(
        spark,
        lambda c: F.struct(page_text(c), external_link(c), extract_items(c)),
        pathological_pages,
    )
    assert time.monotonic() - start < 20


def test_extract_items_supports_custom_selectors(spark):
    rules = (
        FieldRule("picture", "img", attribute="SRC"),
        FieldRule("price", r".md\:price"),
    )
    html = "<ul><li><img src=a.png><i class='md:price'> 3 </i></li><li>none</ul>"
    assert evaluate(
        spark, lambda c: extract_items(c, ItemSchema("li", rules)), [html, None]
    ) == [
        [{"picture": "a.png", "price": "3"}, {"picture": None, "price": None}],
        None,
    ]


@pytest.mark.parametrize("selector", ["", "div > a", "#id", "a[href]", "a:hover"])
def test_rejects_unsupported_selector_syntax(spark, selector):
    with pytest.raises(ValueError, match="selector"):
        extract_items("html", ItemSchema(selector, ()))


def test_page_queries_match_reference(spark, data_dir):
    successful_pages = [
        page for page in read_rows(data_dir, "fetched_pages") if page["success"]
    ]
    assert_same_rows(
        collect_rows(pages.page_text(spark, data_dir)),
        [
            (page["fetch_id"], plain.page_text(page["html"]))
            for page in successful_pages
        ],
    )
    assert_same_rows(
        collect_rows(pages.first_external_link(spark, data_dir)),
        [
            (p["fetch_id"], plain.find_first_external_link(p["html"], p["url"]))
            for p in successful_pages
        ],
    )
    assert_same_rows(
        collect_rows(pages.listing_items(spark, data_dir)),
        [
            (page["fetch_id"], position, *item.values())
            for page in successful_pages
            for position, item in enumerate(plain.listing_items(page["html"] or ""))
        ],
    )


def test_named_entities_in_links_are_decoded_once(spark):
    cases = {
        "https://x.example/caf&eacute;?a&equals;1": "https://x.example/café?a=1",
        "https://x.example/?a&amp;eacute;&nosuchname;&copy=1": (
            "https://x.example/?a&eacute;&nosuchname;&copy=1"
        ),
        "https://stats&period;example/a": "",
    }
    anchors = [f'<a href="{link}">' for link in cases]
    page_url = F.lit("https://stats.example/")
    actual = evaluate(spark, lambda html: first_external_link(html, page_url), anchors)
    assert actual == list(cases.values())
