"""Tests for lenient HTML parsing. The malformed markup is synthetic test data."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlframe.functions.html import Attribute, Each, Exists, Text
from crawlframe.functions.markup import DOCUMENT_ROOT, Element, Page
from crawlframe.operators.pages import extract_records
from crawlframe.plans.crawl import selector_extraction
from tests.scraper import parse
from tests.support import assert_same_rows, write_tables

A, P = Element("a"), Element("p")


def read(html, field):
    return field.read(Page(html), DOCUMENT_ROOT)


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a<p>b", ["ab", "b"]),
        ("<div><p>a</div>b</p>", ["a"]),
        ("<p>a</i>b</p>c", ["ab"]),
        ("<P>a<br>b</br>c</p >d", ["abc"]),
        (
            "<p>a<!-- </p><p>x -->b<script>'</p><p>'</script>c<STYLE>p{}</STYLE>d</p>",
            ["abcd"],
        ),
        (
            "<p>1 < 2 &amp;&amp;lt; &#233;&#x1F989;&nbsp;&copy &nope; &</p>",
            ["1 < 2 &&lt; é🦉\xa0© &nope; &"],
        ),
        ("<p>&am<b></b>p;</p>", ["&amp;"]),
        ("<p class='x'/>a<p id=b/>c", ["", "c"]),
        ("<p>a<scripted>b</scripted></p>", ["ab"]),
        ('<p>a<a href="cut > short', ["a"]),
        ("<p>a<!-- never closed <p>", ["a"]),
        ("<!DOCTYPE html><?pi?><p>a<script>never closed <p>", ["a"]),
    ],
)
def test_nesting_and_text_extraction(html, texts):
    assert read(html, Each(P, Text())) == texts


@pytest.mark.parametrize(
    ("tag", "href"),
    [
        ('<a href="x > y">', "x > y"),
        ("<A title=it's HREF = 'X\"'>", 'X"'),
        ("<a href=../../>", "../../"),
        ("<a href=?a=1&amp;b=2>", "?a=1&b=2"),
        ('<a href="?a=1&copy=2&region=3&#38;x">', "?a=1&copy=2&region=3&x"),
        ('<a data-href="no" title="href=no">', None),
        ("<a href>", ""),
        ('<a id="a"href="1" href="2">', "2"),
    ],
)
def test_attribute_parsing(tag, href):
    assert read(tag, Attribute("href", A)) == href


@pytest.mark.parametrize(
    ("element", "found"),
    [
        (Element("p", "title"), "135"),
        (Element("p", classes="title big"), "1"),
        (Element("p", attribute=("lang", "fr")), "2"),
        (Element("p", text="Apply"), "4"),
        (Element("p", inside=Element("li", inside=Element("ul"))), "34"),
        (Element("p", "absent"), ""),
    ],
)
def test_selectors_match_expected_elements(element, found):
    html = (
        '<p id=1 class=" title  big"> Apply</p><p id=2 class="subtitle Title" lang=fr>apply</p>'
        '<ul><li><ul><li><p id=3 class="big title" lang=FR></p></ul><p id=4><b>Ap</b>ply</p></ul>'
        '<li><p id=5 class="t&#105;tle"></p>'
    )
    assert "".join(read(html, Each(element, Attribute("id")))) == found


def test_selector_path_searches_only_within_first_match():
    html = '<li class="next"></li><li class="next"><a href="2"></a></li>'
    assert read(html, Attribute("href", Element("li", "next"), A)) is None
    assert read(html, Exists(Element("li", "next")))
    assert read(html, Each(A, Text(), within=Element("li"))) == []
    assert read(html, Each(A, Text(), within=Element("ul"))) is None


@settings(max_examples=500, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "<P class='k'>",
                "</p>",
                "<li>",
                "</li>",
                "<b>",
                "</b>",
                "<br>",
                "<p/>",
                "x",
                " y",
                "&lt;",
            ]
            + ["<!--<p>-->", "<script></p></script>"]
        ),
        max_size=25,
    )
)
def test_extraction_matches_stdlib_parser(fragments):
    html = "".join(fragments)
    paragraphs = parse(html).all("p")
    assert read(html, Each(P, {"text": Text(), "bold": Text(Element("b"))})) == [
        (p.text, p.first("b").text) for p in paragraphs
    ]
    assert read(html, Each(Element("p", "k", inside=Element("li")), Text())) == [
        p.text for p in paragraphs if p.classes and p.is_under(("li", None))
    ]


@pytest.mark.parametrize(
    "piece", ["<b>", "<b></i>", "<a ", '<a x="', "<", "<!--", "<script>", "&", "9"]
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.perf_counter()
    assert read("<p>x &#" + piece * 200_000, Text(P)).startswith("x")
    assert time.perf_counter() - start_time < 5


def test_invalid_utf8_does_not_fail_the_job(spark):
    html = F.concat(F.lit("<p>a"), F.unhex(F.lit("FF")).cast("string"))
    records_df = extract_records(
        spark.range(1).select(html.alias("html")), P, {"text": Text()}
    )
    assert_same_rows(records_df, [(1, "a\N{REPLACEMENT CHARACTER}")])


def test_selector_extraction_accepts_custom_container_and_fields(spark, tmp_path):
    long_text = "word " * 100_000
    table_html = f"<tr><td class=k> a </td><td>{long_text}<tr><td>c"
    data_dir = write_tables(tmp_path, pages=[(1, "u", table_html), (2, "u", None)])
    fields = {"key": Text(Element("td", "k")), "cells": Each(Element("td"), Text())}
    records_df = selector_extraction(spark, data_dir, Element("tr"), fields)
    assert_same_rows(
        records_df, [(1, 1, "a", ["a", long_text + "c", "c"]), (1, 2, None, ["c"])]
    )


def test_selector_tag_and_attribute_names_are_case_insensitive():
    page = Page('<h1><a REL="next" href="x">Go</a></h1>')
    assert (
        Attribute("HREF", Element("H1"), Element("A", attribute=("Rel", "next"))).read(
            page, DOCUMENT_ROOT
        )
        == "x"
    )
