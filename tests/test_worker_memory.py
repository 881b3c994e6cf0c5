"""Tests that Python worker memory does not grow with the number of pages per task. All pages are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crawlframe.functions import html
from crawlframe.functions.markup import Page
from crawlframe.operators.chains import walk_chains
from crawlframe.operators.joins import BROADCAST_ROWS
from crawlframe.plans.crawl import base_url_crawl
from crawlframe.plans.quotes import quote_blocks, quote_graph
from crawlframe.session import session_settings
from crawlframe.sources import tables
from crawlframe.streaming import stream_pagination_chains
from tests.support import assert_same_rows, at, write_tables

PAGES = range(1, 2001)
MAX_BYTES = 128 * 2**20


def make_page_url(page_number):
    return f"http://q/{page_number}"


@pytest.fixture(scope="module")
def bulky_site(spark, tmp_path_factory):
    """Write one pagination chain with a quote per page. The emoji makes Python use 4 bytes per character (240 MB total)."""

    def make_body(page_number):
        quote_html = f'<span class="text">Quote {page_number}</span><small class="author">Ann</small><a href="/ann">about</a>'
        return (
            f'<div class="quote">{quote_html}</div><li class="next"><a href="/{page_number + 1}">🦉</a></li>'
            + "x" * 30_000
        )

    fetches = [(n, "q", make_page_url(n), at(0), 200, make_body(n)) for n in PAGES]
    return write_tables(
        tmp_path_factory.mktemp("bulky"),
        quote_pages=fetches,
        crawl_starts=[(1, "quotes", make_page_url(1))],
    )


@pytest.fixture
def scarce_memory(spark, monkeypatch):
    """Keep a file's pages in one task, as in a large scan, and fail the task if worker memory reaches ``MAX_BYTES``."""

    def make_page_with_memory_check(body):
        traced_bytes, _ = tracemalloc.get_traced_memory()
        if not 0 < traced_bytes < MAX_BYTES:
            raise MemoryError(f"The worker holds {traced_bytes} traced bytes.")
        return Page(body)

    monkeypatch.setitem(spark.sparkContext.environment, "PYTHONTRACEMALLOC", "1")
    monkeypatch.setattr(html, "Page", make_page_with_memory_check)
    monkeypatch.setattr(tables, "has_few_splits", lambda scan: False)


def test_stream_pagination_chains_uses_bounded_memory(spark, bulky_site, scarce_memory):
    assert_same_rows(
        stream_pagination_chains(spark, bulky_site),
        [(1, n, "quotes", make_page_url(n), n) for n in PAGES],
    )


def test_base_url_crawl_uses_bounded_memory(spark, bulky_site, scarce_memory):
    expected = [
        (1, n, 1, "quotes", make_page_url(n), "Ann", "http://q/ann", False)
        for n in PAGES
    ]
    assert_same_rows(base_url_crawl(spark, bulky_site), expected)


def test_walk_chains_uses_bounded_memory_per_broadcast_link(spark, monkeypatch):
    starts_df = spark.createDataFrame([(7, 10)], "start_id long, page long")
    links_df = spark.range(0, 2 * BROADCAST_ROWS, 2).select(
        F.col("id").alias("page"), (F.col("id") + 1).alias("target")
    )
    # Run the mapInArrow function in this process so its memory can be traced.
    monkeypatch.setattr(
        type(starts_df),
        "mapInArrow",
        lambda df, func, schema: func(df.toArrow().to_batches()),
    )
    batches = walk_chains(starts_df, links_df)
    tracemalloc.start()
    try:
        visits, (_, peak_bytes) = (
            pa.Table.from_batches(batches),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert_same_rows(visits.to_pylist(), [(7, 10, 1), (7, 11, 2)])
    assert peak_bytes < 32 * BROADCAST_ROWS


def test_quote_graph_uses_bounded_memory(spark, bulky_site, scarce_memory):
    expected = [("Ann", f"Quote {n}", "wrote", "author", "quote") for n in PAGES]
    assert_same_rows(quote_graph(spark, bulky_site), expected)


@pytest.mark.parametrize("prefers_arrow", ["false", "true"])
def test_quote_blocks_uses_bounded_memory(
    spark, bulky_site, scarce_memory, prefers_arrow
):
    expected = [
        (make_page_url(n), 1, f"Quote {n}", "Ann", "http://q/ann", []) for n in PAGES
    ]
    with session_settings(
        spark, {"spark.sql.execution.pythonUDF.arrow.enabled": prefers_arrow}
    ):
        assert_same_rows(quote_blocks(spark, bulky_site), expected)
