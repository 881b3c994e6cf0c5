"""Fetch log maintenance: find pages to refetch and maintain a store of current pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.urls import extract_site_section
from crawlframe.operators.batches import split_into_batches
from crawlframe.operators.pages import is_error, is_ok, summarise_url_statuses
from crawlframe.reporting import report, require_no_violations
from crawlframe.sources.checkpoints import checkpoint
from crawlframe.sources.files import write_parquet
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.keyed_table import KeyedTable
from crawlframe.sources.tables import FETCH_ORDER, read_all_fetches, read_table


def fetch_status_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Count each host's current pages by status, and save those that need refetching as ``refetch``.

    ``recovered`` pages are OK now but have failed before; ``lost`` pages were once OK but now fail. In strict mode a
    current 4xx or 5xx page fails the job, after the list has been saved.
    """
    pages = checkpoint(summarise_url_statuses(read_all_fetches(spark, data_dir)))
    to_refetch = pages.filter(~is_ok()).select("kind", "host", "url", "status")
    refetch_count = write_parquet(
        to_refetch,
        resolve_output_folder(spark, output_dir, "fetch_status_check"),
        "refetch",
    )
    report(f"{refetch_count} pages need fetching again.")
    if strict:
        require_no_violations(
            to_refetch.filter(is_error()), "current pages have an error status"
        )
    return pages.groupBy("kind", "host").agg(
        F.count("*").alias("urls"),
        F.count_if(is_ok()).alias("ok"),
        F.count_if(is_error()).alias("errors"),
        F.count_if(F.col("status").isNull()).alias("unanswered"),
        F.count_if(~is_ok() & ~is_error()).alias("other"),
        F.count_if(is_ok() & F.col("ever_failed")).alias("recovered"),
        F.count_if(~is_ok() & F.col("ever_ok")).alias("lost"),
    )


def open_page_store(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the table holding the latest fetch per URL. A single site's crawl touches only a few partitions."""
    schema = "url string, host string, fetch_id bigint, fetched_at timestamp, status int, html string"
    return KeyedTable(
        spark,
        f"{output_dir}/page_store",
        schema,
        ["url"],
        [extract_site_section("url")],
    )


def upsert_fetches(store: KeyedTable, fetches: DataFrame) -> None:
    """Upsert fetches, keeping the latest one per URL. Only changed partitions are rewritten."""
    store.merge(fetches, FETCH_ORDER, keep_latest=True)


def page_store_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Upsert the shops' fetch log into the table ``page_store`` in batches, and return that table.

    Late and replayed batches are safe: a page is only replaced by a newer fetch, regardless of its status.
    """
    store = open_page_store(
        spark, resolve_output_folder(spark, output_dir, "page_store_upsert")
    )
    for batch in split_into_batches(
        read_table(spark, data_dir, "shop_pages"), "fetch_id", batches
    ):
        upsert_fetches(store, batch)
    return store.read()
