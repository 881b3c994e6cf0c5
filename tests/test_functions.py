"""Tests for column expressions, using hand-picked cases and Python's standard library as a reference."""

import itertools
from datetime import UTC, date, datetime
from urllib.parse import urljoin

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlframe.functions import aggregates, numbers, postings, text, times, urls, xml

# Examples from RFC 3986, section 5.4, with the base URL http://a/b/c/d;p?q.
RFC_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "g?y": "http://a/b/c/g?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g?y#s": "http://a/b/c/g?y#s",
    ";x": "http://a/b/c/;x",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "./": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../g": "http://a/g",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http:g",
}


def evaluate(spark, function, values, value_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return [row[0] for row in df.select(function("value")).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.strip,
            {"\n\N{NO-BREAK SPACE}a  b\N{EM SPACE}": "a  b", " ": "", None: None},
        ),
        (text.words, {"Tea & Café, 2x": ["tea", "café", "2x"], "": [], None: None}),
        (
            numbers.parse_price,
            {"£12.50": 12.5, "Â£12.50": 12.5, " +£.5 ": 0.5, "7.": 7.0, "-0": 0.0},
        ),
        (
            numbers.parse_price,
            dict.fromkeys(["£1,234.50", "1d", "nan", "1e3", ".", "", "1 2", None]),
        ),
        (
            numbers.parse_rating,
            {"star-rating Four": 4, " a\tOne b": 1, "a four": 0, "Four a": 0},
        ),
        (numbers.parse_rating, dict.fromkeys(["star-rating", "", None])),
        (
            numbers.first_number,
            {"3 of 12": 3, "In stock": 0, "9" * 19: None, None: None},
        ),
        (
            numbers.joined_digits,
            {"3 of 12": 312, "": 0, "0" * 30 + "1": 1, "9 " * 19: None, None: None},
        ),
        (
            urls.valid_url_or_null,
            {"ftp://h": "ftp://h", "http://h/a b": "http://h/a b"},
        ),
        (
            urls.valid_url_or_null,
            dict.fromkeys(
                ["/x", "//h/x", "mailto:a@h", "http:///x", "x\nhttp://h", "", None]
            ),
        ),
        (
            urls.site_root,
            {"https://u@h:1/a/b?c": "https://u@h:1/", "http://h?q=/": "http://h/"},
        ),
        (
            postings.iso_date_text,
            {
                "on 2020-02-03T10:00": "2020-02-03",
                "2021-13-45": "2021-13-45",
                "3/2/20": None,
            },
        ),
        (
            postings.contract_type,
            {"part-time or FULL-TIME": "Full-Time", "subcontractor": "Contract"},
        ),
        (postings.contract_type, {"full time": "Unknown", None: "Unknown"}),
        (
            lambda value: text.contains_keyword(value, "c++ (x)"),
            {"C++ (X) job": True, "c (x)": False, None: False},
        ),
        (
            lambda value: text.contains_keyword(value, "café"),
            {"CAFÉS": True, "cafe": False},
        ),
        (
            lambda value: text.matches_pattern(value, "haven|^rém"),
            {"NewHAVEN": True, "RÉMI": True, "a rém": False},
        ),
        (lambda value: text.matches_pattern(value, ""), {"x": True, None: True}),
        (
            xml.fits_xml,
            {
                "a\t\n\r🦉": True,
                None: True,
                "\x00": False,
                "\x0b": False,
                chr(0xFFFF): False,
            },
        ),
    ],
)
def test_string_functions_return_expected_values(spark, function, cases):
    assert evaluate(spark, function, cases) == list(cases.values())


def test_item_or_empty_distinguishes_short_array_from_null(spark):
    arrays = [["a", "b"], ["a"], [], None]
    assert evaluate(
        spark, lambda value: text.item_or_empty(value, 1), arrays, "array<string>"
    ) == ["b", "", "", None]


def test_formats_two_decimals_and_nulls_non_finite_values(spark):
    values = [-1.005001, 0.0, float("nan"), float("inf"), float("-inf"), None]
    formatted = evaluate(
        spark,
        lambda value: numbers.format_two_decimals(numbers.finite_or_null(value)),
        values,
        "double",
    )
    assert formatted == ["-1.01", "0.00", None, None, None, None]


MOSTLY_INVISIBLE = st.characters(
    max_codepoint=0x3100, categories=["Z", "Cc", "Cf", "Nd"]
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(MOSTLY_INVISIBLE, max_size=4), min_size=40))
def test_strip_matches_python(spark, texts):
    assert evaluate(spark, text.strip, texts) == [value.strip() for value in texts]


def test_lower_case_matches_python(spark):
    texts = ["TITLE İI", "ÉLÈVE", "ΟΔΟΣ ΣΑΣ", "Straße ẞ", "ЖУРНАЛ 苔"]
    assert evaluate(spark, text.lower_case, texts) == [value.lower() for value in texts]


def test_resolve_url_follows_rfc_3986(spark):
    resolved = evaluate(
        spark,
        lambda href: urls.resolve_url(F.lit("http://a/b/c/d;p?q"), href),
        RFC_EXAMPLES,
    )
    assert dict(zip(RFC_EXAMPLES, resolved)) == RFC_EXAMPLES


def test_resolve_url_normalizes_only_dot_segments(spark):
    cases = {
        "a//b/../c d/é?": "http://h/x/a//c d/é?",
        "//o/a/../b": "http://o/b",
        "HTTPS://O/a/./b#": "HTTPS://O/a/b#",
        "mailto:a/../b": "mailto:a/../b",
        None: None,
    }
    assert evaluate(
        spark, lambda href: urls.resolve_url(F.lit("http://h/x/y"), href), cases
    ) == list(cases.values())


def test_resolve_url_matches_urljoin(spark):
    bases = [
        "http://h",
        "http://h/",
        "https://h/a/b.html",
        "http://h/a/b/?q=/x/y",
        "http://h?q=/",
        "http://h/a/b/c/d",
    ]
    paths = [
        "/".join(segments)
        for n in (1, 2, 3)
        for segments in itertools.product(["..", ".", "g", ".h"], repeat=n)
    ]
    hrefs = [
        prefix + path + suffix
        for prefix in ("", "/")
        for path in paths
        for suffix in ("", "/", "?a=../b", "#f/./g")
    ]
    pairs = list(itertools.product(bases, hrefs))
    resolved_df = spark.createDataFrame(pairs, "base string, href string").select(
        urls.resolve_url("base", "href")
    )
    assert [row[0] for row in resolved_df.collect()] == [
        urljoin(*pair) for pair in pairs
    ]


def test_date_and_hour_truncation_use_utc(spark):
    timestamps = [
        datetime(2026, 3, 2, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
    ]
    assert evaluate(spark, times.utc_date, timestamps, "timestamp") == [
        date(2026, 3, 2),
        date(1969, 12, 31),
    ]
    hours = [
        hour.astimezone(UTC)
        for hour in evaluate(spark, times.utc_hour, timestamps, "timestamp")
    ]
    assert hours == [
        timestamp.replace(minute=0, second=0, microsecond=0) for timestamp in timestamps
    ]


@pytest.mark.parametrize(
    ("pairs", "weighted", "r"),
    [
        ([(10.0, 1), (20.0, 3), (None, 5), (99.0, None)], 17.5, 1.0),
        ([(10.0, 0), (20.0, 0)], 0.0, None),
        ([(0.1, 1), (0.1, 2), (0.1, 4)], 0.1, None),
        ([(0.1, 1), (0.7, 2), (0.1, 3)], 0.3, 0.0),
        ([(5.0, 2)], 5.0, None),
        ([], 0.0, None),
    ],
)
def test_aggregates_handle_nulls_and_degenerate_inputs(spark, pairs, weighted, r):
    df = spark.createDataFrame(pairs, "price double, rating int")
    result = df.agg(
        aggregates.weighted_mean("price", "rating"),
        aggregates.correlation("rating", "price"),
    ).first()
    assert tuple(result) == pytest.approx((weighted, r))
