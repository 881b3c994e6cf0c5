"""Data quality checks on crawl output: records missing a required field, and fields that are entirely unpopulated."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.functions.numbers import finite_or_null
from crawlframe.functions.text import is_non_empty
from crawlframe.operators.pages import is_ok
from crawlframe.operators.pagination import follow_chains
from crawlframe.operators.postings import RAW_COLUMNS
from crawlframe.operators.quotes import QUOTE_COLUMNS
from crawlframe.operators.shop_pages import product_cards
from crawlframe.plans.quotes.sites import validate_quote_sites
from crawlframe.plans.shops.categories import CategoryCrawl
from crawlframe.plans.shops.market import validate_listings
from crawlframe.reporting import preview
from crawlframe.session import run_concurrently
from crawlframe.sources.files import save_and_reload
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.tables import read_table

# Record kind -> (table, ID column, host column, scraped fields).
_SCRAPED_TABLES = {
    "books": (
        "book_listings",
        "listing_id",
        "shop",
        ("title", "price", "rating", "stock", "category", "detail_url"),
    ),
    "jobs": ("job_postings", "posting_id", "board", RAW_COLUMNS),
    "quotes": ("quote_records", "quote_id", "site", QUOTE_COLUMNS),
}


def crawl_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each start URL against each crawl job's strict mode, returning the first violation and its location."""
    category_crawl, quote_results = run_concurrently(
        spark,
        lambda: CategoryCrawl(spark, data_dir),
        lambda: validate_quote_sites(spark, data_dir),
    )
    listings = product_cards(
        follow_chains(category_crawl.pages.filter(is_ok()), category_crawl.starts)
    )
    results = {
        "category_report": category_crawl.judged(category_crawl.books()),
        "market_report": validate_listings(category_crawl.starts, listings),
        "quote_corpus": quote_results,
    }
    return reduce(
        DataFrame.union,
        (df.select(F.lit(job).alias("job"), "*") for job, df in results.items()),
    )


def field_coverage_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count populated values per field, site and run, to detect fields that a scraper no longer extracts.

    ``blank`` flags a field that is unpopulated in every record of a crawl, and ``last_filled_run_id`` is the site's
    most recent earlier run that populated it. Null, ``''``, an empty array, a non-finite price, and a rating or stock
    of 0 count as unpopulated. The audit is saved as the table ``field_coverage``.
    """
    coverage = reduce(
        DataFrame.union,
        (_read_completeness_flags(spark, data_dir, kind) for kind in _SCRAPED_TABLES),
    )
    # Each window partition has only one row per run.
    run_window = Window.partitionBy("kind", "host", "field").orderBy("run_id")
    earlier_runs = run_window.rowsBetween(Window.unboundedPreceding, -1)
    last_filled = F.max(F.when(F.col("filled") > 0, F.col("run_id"))).over(earlier_runs)
    audit = coverage.withColumns(
        {"blank": F.col("filled") == 0, "last_filled_run_id": last_filled}
    )
    audit = save_and_reload(
        audit,
        resolve_output_folder(spark, output_dir, "field_coverage_audit"),
        "field_coverage",
    )
    stats = audit.groupBy("kind", "field").agg(
        F.count_if("blank").alias("blank_crawls"), F.count("*").alias("crawls")
    )
    preview(
        "Blank crawls",
        stats.orderBy("kind", "field"),
        sum(len(fields) for *_, fields in _SCRAPED_TABLES.values()),
    )
    return audit


def _read_completeness_flags(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    """Count populated values per crawl. Fields are reduced to flags before deduplication to avoid shuffling text."""
    table, id_col, host_col, fields = _SCRAPED_TABLES[kind]
    flags = (_has_value(field).alias(field) for field in fields)
    records = read_table(spark, data_dir, table).select(
        id_col, F.col(host_col).alias("host"), "run_id", *flags
    )
    counts = F.map_from_arrays(F.lit(list(fields)), F.array(*map(F.count_if, fields)))
    crawls = (
        records.distinct()
        .groupBy("host", "run_id")
        .agg(F.count("*").alias("records"), counts.alias("counts"))
    )
    by_field = crawls.select("*", F.explode("counts").alias("field", "filled"))
    return by_field.select(
        F.lit(kind).alias("kind"), "host", "run_id", "field", "records", "filled"
    )


def _has_value(field: str) -> Column:
    if field in ("rating", "stock"):
        return F.col(field) != 0
    if field == "tags":
        return F.size(field) > 0
    return (
        finite_or_null(field).isNotNull() if field == "price" else is_non_empty(field)
    )
