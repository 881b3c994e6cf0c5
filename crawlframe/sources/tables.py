"""Readers for the input tables. Each is a Parquet file or directory named ``<table>.parquet`` with an explicit schema."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.numbers import finite_or_null

_FETCH_LOG_SCHEMA = "fetch_id bigint, host string, url string, fetched_at timestamp, status int, html string"

SCHEMAS = {
    "crawl_starts": "start_id bigint, kind string, url string",
    "crawl_runs": "run_id bigint, started_at timestamp",
    "shop_pages": _FETCH_LOG_SCHEMA,
    "board_pages": _FETCH_LOG_SCHEMA,
    "quote_pages": _FETCH_LOG_SCHEMA,
    "pages": "page_id bigint, url string, html string",
    "api_responses": "response_id bigint, search_term string, received_at timestamp, body string",
    "book_listings": (
        "listing_id bigint, run_id bigint, shop string, scraped_at timestamp, title string, price double, "
        "rating int, stock bigint, category string, detail_url string"
    ),
    "job_postings": (
        "posting_id bigint, run_id bigint, board string, scraped_at timestamp, title string, company string, "
        "location string, date_posted string, apply_url string, description string"
    ),
    "quote_records": (
        "quote_id bigint, run_id bigint, site string, scraped_at timestamp, text string, author_name string, "
        "author_url string, tags array<string>"
    ),
    "author_cache": (
        "author_url string, cached_at timestamp, "
        "details struct<bio: string, born_date: string, born_location: string, death_date: string>"
    ),
}

# Maps each crawl kind to its fetch log table.
FETCH_LOGS = {"books": "shop_pages", "jobs": "board_pages", "quotes": "quote_pages"}

# Sort keys for event-time order. IDs reflect arrival order, so they are only used as tiebreakers.
FETCH_ORDER = ("fetched_at", "fetch_id")
LISTING_ORDER = ("scraped_at", "listing_id")
POSTING_ORDER = ("scraped_at", "posting_id")
QUOTE_ORDER = ("scraped_at", "quote_id")

# Maximum files per micro-batch, so that a failure reprocesses one batch rather than the whole backlog.
FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without transforming it."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the book listings, replacing NaN and infinite prices with null."""
    return read_table(spark, data_dir, "book_listings").withColumn(
        "price", finite_or_null("price")
    )


def read_starts(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the start URLs for a crawl kind."""
    return (
        read_table(spark, data_dir, "crawl_starts")
        .filter(F.col("kind") == kind)
        .drop("kind")
    )


def read_fetches(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the fetch log for a crawl kind, repartitioning it for parallel parsing if needed."""
    return spread(read_table(spark, data_dir, FETCH_LOGS[kind]))


def read_all_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of all fetch logs, with a ``kind`` column identifying the source."""
    logs = (
        read_table(spark, data_dir, name).withColumn("kind", F.lit(kind))
        for kind, name in FETCH_LOGS.items()
    )
    return reduce(DataFrame.unionByName, logs)


def has_few_splits(df: DataFrame) -> bool:
    """Return whether ``df`` has fewer partitions than the default parallelism."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` if it has too few partitions to use every core. Otherwise return it without a shuffle.

    Pages compress well and are expensive to parse, so even a few megabytes are worth repartitioning. If ``keys`` are
    given, rows are hash-partitioned on them so that grouping by the same keys avoids a second shuffle.
    """
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
        if has_few_splits(df)
        else df
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    # The streaming file source rejects a plain path to a single file. A glob matches either a file or a directory.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(pattern)
    )


def stream_all_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the union of all fetch logs, with a ``kind`` column identifying the source."""
    logs = (
        stream_table(spark, data_dir, name).withColumn("kind", F.lit(kind))
        for kind, name in FETCH_LOGS.items()
    )
    return reduce(DataFrame.unionByName, logs)
