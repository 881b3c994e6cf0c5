"""Author enrichment and statistics for quote records, and the persistent cache of author details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.text import is_non_empty, null_to_empty
from crawlframe.functions.urls import extract_site_section
from crawlframe.operators.identities import (
    assign_author_ids,
    build_author_directory,
    resolve_authors,
)
from crawlframe.operators.joins import lookup
from crawlframe.operators.pages import any_status, parse_latest_fetches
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
from crawlframe.operators.statistics import frequent_values, value_counts
from crawlframe.reporting import report
from crawlframe.session import run_concurrently
from crawlframe.sources.checkpoints import checkpoint, checkpoint_measuring
from crawlframe.sources.files import read_json, write_json, write_parquet
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.keyed_table import KeyedTable
from crawlframe.sources.tables import QUOTE_ORDER, SCHEMAS, read_fetches, read_table

_NESTED_COLUMNS = ("quote_id", *QUOTE_COLUMNS, "author_details")


def quotes_with_authors_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each quote with the cached details of the first URL seen for its author name."""
    nested = with_authors_by_name(
        _read_quotes(spark, data_dir),
        read_table(spark, data_dir, "author_cache"),
        QUOTE_ORDER,
    )
    return nested.select(*_NESTED_COLUMNS)


def quotes_with_authors_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each quote with the cached details for its author URL, or blank details on a cache miss."""
    nested = with_authors_by_url(
        _read_quotes(spark, data_dir), read_table(spark, data_dir, "author_cache")
    )
    return nested.select(*_NESTED_COLUMNS)


def ambiguous_author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find author names that map to multiple URLs, where lookups by name and by URL can disagree."""
    quotes_with_url = _read_quotes(spark, data_dir).filter(is_non_empty("author_url"))
    url_counts = value_counts(
        quotes_with_url, ["author_name", "author_url"], QUOTE_ORDER
    )
    name_stats = url_counts.groupBy("author_name").agg(
        F.count("*").alias("urls"),
        F.min_by("author_url", "first_seen").alias("first_url"),
        F.sum("count").alias("quotes"),
        (F.sum("count") - F.min_by("count", "first_seen")).alias("quotes_elsewhere"),
    )
    return name_stats.filter(F.col("urls") > 1)


def author_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each author's names and URLs to a single directory entry, and assign author IDs to the quotes.

    Entries are saved to the JSON folder ``directory``, and the quote-to-author mapping to the ``quote_authors`` table.
    """
    output_path = resolve_output_folder(spark, output_dir, "author_directory")
    quotes = read_table(spark, data_dir, "quote_records")
    resolved_authors = resolve_authors(quotes)
    entries = build_author_directory(
        resolved_authors, read_table(spark, data_dir, "author_cache")
    )
    directory, attributed_count = checkpoint_measuring(
        entries, F.zeroifnull(F.sum("quotes"))
    )
    author_count, quote_count = run_concurrently(
        spark,
        lambda: write_json(directory, output_path, "directory"),
        lambda: write_parquet(
            assign_author_ids(quotes, resolved_authors), output_path, "quote_authors"
        ),
    )
    report(
        f"{attributed_count} quotes have {author_count} authors; {quote_count - attributed_count} quotes set aside."
    )
    return directory


def pending_author_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author URLs that are referenced by quotes but not yet cached, each with its first quote."""
    author_urls = (
        read_table(spark, data_dir, "quote_records")
        .filter(is_non_empty("author_url"))
        .groupBy("author_url")
        .agg(
            F.count("*").alias("quotes"),
            F.min(F.struct(*QUOTE_ORDER, "author_name")).alias("first"),
        )
    )
    # An anti-join would be pushed below the aggregation, where frequently quoted authors skew the join key.
    joined = author_urls.join(
        read_table(spark, data_dir, "author_cache"), "author_url", "left"
    )
    return joined.filter(F.col("cached_at").isNull()).select(
        "author_url",
        "quotes",
        F.col("first.quote_id").alias("first_quote_id"),
        "first.author_name",
    )


def author_cache(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the persistent table of author details, partitioned by site."""
    schema = SCHEMAS["author_cache"]
    return KeyedTable(
        spark,
        f"{output_dir}/author_cache",
        schema,
        ["author_url"],
        [extract_site_section("author_url")],
    )


def author_cache_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new authors quoted on the stored pages into a persistent copy of the cache, and return it.

    Existing authors are not updated. An author whose page returned an error is cached with blank details; one whose
    page returned no response is skipped so that a later run can retry.
    """
    cache = author_cache(
        spark, resolve_output_folder(spark, output_dir, "author_cache_merge")
    )
    cache.insert_missing(read_table(spark, data_dir, "author_cache"))
    fetches = read_fetches(spark, data_dir, "quotes")
    pages = checkpoint(
        parse_latest_fetches(fetches, QUOTE_BLOCKS | AUTHOR_PAGE, any_status())
    )
    linked_urls = page_quotes(pages).select("author_url").distinct()
    fetched_authors = extract_authors(
        pages.filter(F.col("status").isNotNull() & is_non_empty("url"))
    )
    cache.insert_missing(fetched_authors.join(linked_urls, "author_url", "left_semi"))
    return cache.read()


def top_authors(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Return the most quoted authors, breaking ties by first occurrence."""
    return rank_most_quoted_authors(_read_quotes(spark, data_dir), QUOTE_ORDER, top)


def approx_frequent_authors(
    spark: SparkSession, data_dir: str, *, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find authors with at least ``share`` of all quotes in bounded memory; counts are off by at most ``error``."""
    return frequent_values(
        _read_quotes(spark, data_dir), "author_name", share, error
    ).withColumnRenamed("count", "quotes")


def quotes_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the quotes with their cached author details to the JSON folder ``quotes``, and read them back."""
    output_path = resolve_output_folder(spark, output_dir, "quotes_json_export")
    authors = read_table(spark, data_dir, "author_cache").withColumnRenamed(
        "details", "author_details"
    )
    nested = lookup(
        read_table(spark, data_dir, "quote_records"), authors, ["author_url"]
    ).select(*_NESTED_COLUMNS)
    write_json(nested, output_path, "quotes")
    return read_json(spark, f"{output_path}/quotes", nested.schema)


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quote records, replacing null author names and URLs with empty strings."""
    quotes = read_table(spark, data_dir, "quote_records")
    return quotes.withColumns(
        {name: null_to_empty(name) for name in ("author_name", "author_url")}
    )
