"""Streaming jobs over scraped book listings, job postings and quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.numbers import finite_or_null
from crawlframe.functions.times import utc_date
from crawlframe.functions.urls import extract_site_section
from crawlframe.operators import postings, prices
from crawlframe.operators.quotes import QUOTE_COLUMNS, with_authors_by_url
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.keyed_table import KeyedTable
from crawlframe.sources.tables import (
    LISTING_ORDER,
    POSTING_ORDER,
    read_table,
    stream_table,
)
from crawlframe.streaming.runner import (
    SummarySpec,
    append_to_table,
    for_each_batch,
    upsert_earliest,
    maintain_summary,
)


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = prices.ALERT_THRESHOLD,
) -> DataFrame:
    """Maintain the ``price_alerts`` table with the earliest listing above ``threshold`` per run and book."""
    alert_keys = ["run_id", "detail_url"]
    above_threshold = _stream_listings(spark, data_dir).filter(
        F.col("detail_url").isNotNull() & prices.is_alert(threshold)
    )
    alerts = above_threshold.select(
        *alert_keys, "listing_id", "shop", "scraped_at", "title", "price", "rating"
    )
    output_path = resolve_output_folder(spark, output_dir, "stream_price_alerts")
    return upsert_earliest(
        alerts,
        alert_keys,
        LISTING_ORDER,
        output_path,
        "price_alerts",
        divided_by=["run_id"],
    )


def stream_category_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the ``daily_category_prices`` table. A late listing updates the UTC day on which it was scraped."""
    price, rating = F.col("price"), F.col("rating")
    measures = {
        "nb_livres": price.isNotNull().cast("int"),
        "prix_min": price,
        "prix_max": price,
        "prices": price,
        "weighted_prices": price * rating,
        "ratings": F.when(price.isNotNull(), rating),
    }
    summary = SummarySpec(
        groups=["scrape_day", "category"],
        day=F.col("scrape_day"),
        totals=dict.fromkeys(measures, F.sum) | {"prix_min": F.min, "prix_max": F.max},
        derived={
            "prix_moyen": F.try_divide("prices", "nb_livres"),
            "prix_moyen_pondere": F.when(
                F.col("ratings") > 0, F.try_divide("weighted_prices", "ratings")
            ).otherwise(0),
        },
    )
    listings = _stream_listings(spark, data_dir).filter(F.col("category").isNotNull())
    summary_input = listings.withColumns(
        {"scrape_day": utc_date("scraped_at"), **measures}
    )
    summary_input = summary_input.select("listing_id", *summary.groups, *measures)
    output_path = resolve_output_folder(spark, output_dir, "stream_category_ranking")
    daily_prices = maintain_summary(
        summary_input, "listing_id", summary, output_path, "daily_category_prices"
    )
    return daily_prices.select(
        *summary.groups,
        "nb_livres",
        "prix_moyen",
        "prix_min",
        "prix_max",
        "prix_moyen_pondere",
    )


def stream_job_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    keyword: str = postings.KEYWORD,
) -> DataFrame:
    """Clean the postings that mention ``keyword`` and deduplicate them into ``jobs``, keeping the earliest per job."""
    matching = stream_table(spark, data_dir, "job_postings").filter(
        postings.mentions(keyword)
    )
    cleaned = postings.clean_postings(matching).select(
        *postings.CLEAN_COLUMNS, *POSTING_ORDER
    )
    output_path = resolve_output_folder(spark, output_dir, "stream_job_dedup")
    return upsert_earliest(
        cleaned, postings.JOB_KEY, POSTING_ORDER, output_path, "jobs"
    ).drop("scraped_at")


def open_pending_lookups(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the persisted queue of author URLs that were cache misses in ``stream_quote_enrichment``."""
    partition_by = [extract_site_section("author_url")]
    return KeyedTable(
        spark,
        f"{output_dir}/pending_lookups",
        "author_url string",
        ["author_url"],
        partition_by,
    )


def stream_quote_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the quotes with their cached author details to ``quotes``, and queue uncached authors for fetching."""
    output_path = resolve_output_folder(spark, output_dir, "stream_quote_enrichment")
    quote_stream = stream_table(spark, data_dir, "quote_records").select(
        "quote_id", *QUOTE_COLUMNS
    )
    enriched = with_authors_by_url(
        quote_stream, read_table(spark, data_dir, "author_cache")
    )
    quotes = append_to_table(enriched, output_path, "quotes")

    # Derive the queue from the written table, so the two stay consistent even if the cache changes in between.
    lookup_results = spark.readStream.schema(
        "author_url string, lookup string"
    ).parquet(f"{output_path}/quotes")
    uncached_urls = lookup_results.filter(F.col("lookup") == "miss").select(
        "author_url"
    )
    queue = open_pending_lookups(spark, output_path)
    for_each_batch(
        uncached_urls,
        lambda batch: queue.insert_missing(batch.distinct()),
        output_path,
        "pending_lookups",
    )
    return quotes


def _stream_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "book_listings").withColumn(
        "price", finite_or_null("price")
    )
