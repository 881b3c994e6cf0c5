"""Extract links from stored pages and trace their pagination chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.urls import resolve_url, site_root
from crawlframe.operators import pagination
from crawlframe.operators.pages import is_ok, parse_latest_fetches, links
from crawlframe.sources.checkpoints import checkpoint
from crawlframe.sources.tables import read_all_fetches, read_table, spread


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link on the current pages, resolved to an absolute URL and checked for a scheme and authority."""
    return links(spread(read_all_fetches(spark, data_dir)))


def next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-page URL of each current page with status 200, or null if it has none."""
    pages = pagination.parse_linked_pages(spread(read_all_fetches(spark, data_dir)))
    return pages.filter(is_ok()).select("kind", "url", "next_url")


def pagination_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages reachable from each start URL through next links, numbered in crawl order."""
    starts = read_table(spark, data_dir, "crawl_starts")
    chains = pagination.crawl(spread(read_all_fetches(spark, data_dir)), starts, {})
    return chains.select(
        "start_id", "page_no", "kind", F.col("url").alias("page_url"), "fetch_id"
    )


def chain_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each crawl reached its last page or terminated early on a dead link, a failed page or a cycle."""
    pages = pagination.parse_linked_pages(spread(read_all_fetches(spark, data_dir)))
    return _find_chain_endings(pages, read_table(spark, data_dir, "crawl_starts"))


def root_based_chain_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each crawl ends when next links are resolved against the site root instead of the page URL.

    This emulates scrapers with a fixed base URL. Compare with ``chain_endings`` to find the pages they miss.
    """
    pages = parse_latest_fetches(
        spread(read_all_fetches(spark, data_dir)), {"next_url": pagination.NEXT_LINK}
    )
    resolved_pages = pages.withColumn(
        "next_url", resolve_url(site_root("url"), "next_url")
    )
    return _find_chain_endings(
        resolved_pages, read_table(spark, data_dir, "crawl_starts")
    )


def _find_chain_endings(pages: DataFrame, starts: DataFrame) -> DataFrame:
    pages = checkpoint(pages)
    return pagination.chain_endings(
        pagination.follow_chains(pages.filter(is_ok()), starts), pages, starts
    )
