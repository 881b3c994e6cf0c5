"""Quotes and authors extracted from the stored pages of quotation sites."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.urls import resolve_base_url
from crawlframe.operators.joins import lookup
from crawlframe.operators.pages import (
    any_status,
    parse_current_pages,
    parse_latest_fetches,
)
from crawlframe.operators.pagination import (
    CRAWL_ORDER,
    follow_chains,
    parse_linked_pages,
)
from crawlframe.operators.quote_graph import (
    build_full_and_exportable_graphs,
    is_exportable,
)
from crawlframe.operators.quotes import (
    AUTHOR_PAGE,
    QUOTE_BLOCKS,
    QUOTE_COLUMNS,
    rank_most_quoted_authors,
    extract_authors,
    page_quotes,
    with_authors_by_name,
    with_authors_by_url,
)
from crawlframe.operators.validation import validate_starts, require_passed
from crawlframe.reporting import preview, report
from crawlframe.session import run_concurrently
from crawlframe.sources.checkpoints import checkpoint
from crawlframe.sources.files import write_json
from crawlframe.sources.folders import resolve_output_folder, format_run_stamp
from crawlframe.sources.graph_files import write_gexf, write_graphml
from crawlframe.sources.tables import read_fetches, read_starts


def quote_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each quote's text, author, author URL and tags from the current pages, regardless of HTTP status."""
    return page_quotes(
        parse_current_pages(
            read_fetches(spark, data_dir, "quotes"), QUOTE_BLOCKS, any_status()
        )
    )


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract biography, birth and death details from each author page; all empty if its latest fetch failed."""
    fetches = read_fetches(spark, data_dir, "quotes").filter(
        F.col("url").contains("/author/")
    )
    return extract_authors(parse_latest_fetches(fetches, AUTHOR_PAGE)).select(
        "author_url", "details.*"
    )


def quote_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime | None = None,
    base_url: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Crawl the quotation sites and save every quote as nested JSON, with author details looked up once per name.

    Links are resolved against ``base_url``, falling back to the page URL. In strict mode a quote with missing text
    fails the job before anything is written.
    """
    quotes, authors = _crawl_and_validate(spark, data_dir, base_url, strict)
    corpus = with_authors_by_name(quotes, authors, CRAWL_ORDER)
    saved_count = write_json(
        corpus,
        resolve_output_folder(spark, output_dir, "quote_corpus"),
        f"quotes_{format_run_stamp(run_time)}",
    )
    report(f"{saved_count} quotes saved.")
    return corpus


def quote_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime | None = None,
    base_url: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Crawl the quotation sites, build the author-quote-tag graph and return its edges with their vertex types.

    Saves the graph as GraphML and GEXF, and the quotes as nested JSON with author details looked up by URL. All outputs
    share one run timestamp. The two XML documents exclude quotes that contain invalid XML characters. See
    ``quote_corpus`` for ``base_url`` and ``strict``.
    """
    output_path = resolve_output_folder(spark, output_dir, "quote_graph")
    run_stamp = format_run_stamp(run_time)
    quotes, authors = _crawl_and_validate(spark, data_dir, base_url, strict)
    (vertices, edges), exportable_graph = build_full_and_exportable_graphs(
        quotes, CRAWL_ORDER
    )
    excluded_count, saved_count, *_ = run_concurrently(
        spark,
        quotes.filter(~is_exportable()).count,
        lambda: write_json(
            with_authors_by_url(quotes, authors).drop("lookup"),
            output_path,
            f"quotes_full_{run_stamp}",
        ),
        lambda: write_graphml(
            *exportable_graph, output_path, f"quotes_graphml_{run_stamp}"
        ),
        lambda: write_gexf(*exportable_graph, output_path, f"quotes_gexf_{run_stamp}"),
    )
    report(
        f"{saved_count} quotes saved; {excluded_count} of them left out of the XML documents."
    )
    preview(
        "Most quoted authors",
        rank_most_quoted_authors(quotes, CRAWL_ORDER, 10).orderBy("place"),
    )
    typed_edges = edges.select("src", "dst", "relation")
    for endpoint in ("src", "dst"):
        typed_edges = lookup(
            typed_edges,
            vertices.select("id", "node_type").toDF(endpoint, f"{endpoint}_type"),
            [endpoint],
        )
    return typed_edges


def validate_quote_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each start URL would pass ``quote_corpus`` in strict mode."""
    return _validate_quotes(spark, data_dir, _crawl(spark, data_dir, None)[0])


def _crawl(
    spark: SparkSession, data_dir: str, base_url: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the quotes in each start URL's pagination chain, and the author details extracted from every page.

    Each page is parsed once for both results.
    """
    fetches = read_fetches(spark, data_dir, "quotes")
    pages = checkpoint(
        parse_linked_pages(fetches, QUOTE_BLOCKS | AUTHOR_PAGE, any_status(), base_url)
    )
    crawled_pages = follow_chains(
        pages.select("url", "next_url", *QUOTE_BLOCKS),
        read_starts(spark, data_dir, "quotes"),
    )
    quotes = page_quotes(crawled_pages, resolve_base_url(base_url, "page_url"))
    return quotes.select(*CRAWL_ORDER, "page_url", *QUOTE_COLUMNS), extract_authors(
        pages
    )


def _crawl_and_validate(
    spark: SparkSession, data_dir: str, base_url: str | None, strict: bool
) -> tuple[DataFrame, DataFrame]:
    quotes, authors = _crawl(spark, data_dir, base_url)
    quotes = checkpoint(quotes)
    if strict:
        require_passed(_validate_quotes(spark, data_dir, quotes))
    return quotes.drop("page_url"), authors


def _validate_quotes(
    spark: SparkSession, data_dir: str, quotes: DataFrame
) -> DataFrame:
    return validate_starts(
        read_starts(spark, data_dir, "quotes"), quotes, ["text"], CRAWL_ORDER
    )
