"""Extract records from the shops' current pages, whether or not a crawl reaches them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.html import Fields
from crawlframe.operators import shop_pages
from crawlframe.operators.joins import prefilter_by_keys
from crawlframe.operators.pages import parse_current_pages, is_ok
from crawlframe.reporting import report, require_no_violations
from crawlframe.session import run_concurrently
from crawlframe.sources.checkpoints import checkpoint
from crawlframe.sources.files import write_parquet
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.tables import FETCH_ORDER, read_fetches, read_starts, read_table


def product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed book record for every product card. Missing or unparseable fields are null."""
    return _read_cards(spark, data_dir).select(
        "page_url", "pos", *shop_pages.CARD_COLUMNS
    )


def book_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full title and link URL of every heading on the pages."""
    return shop_pages.explode_list_entries(
        _read_pages(spark, data_dir, shop_pages.TITLES), "headings"
    )


def book_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every price on the pages, including those outside product cards."""
    return shop_pages.explode_list_entries(
        _read_pages(spark, data_dir, shop_pages.PRICES), "prices"
    )


def book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every star rating on the pages, including those outside product cards."""
    return shop_pages.explode_list_entries(
        _read_pages(spark, data_dir, shop_pages.RATINGS), "ratings"
    )


def listing_books_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's titles, prices and ratings as three lists and zip them by position."""
    return shop_pages.zip_books_by_position(
        _read_pages(spark, data_dir, shop_pages.LISTS)
    )


def misaligned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages whose title, price and rating lists differ in length and so may not zip correctly."""
    pages = _read_pages(spark, data_dir, shop_pages.LISTS)
    lengths = pages.select("url", *map(F.size, shop_pages.LISTS)).toDF(
        "page_url", "titles", "prices", "ratings"
    )
    title_count = F.col("titles")
    return lengths.filter(
        (title_count > 0)
        & ((F.col("prices") != title_count) | (F.col("ratings") != title_count))
    )


def book_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the categories, description, stock and cover image from every book detail page."""
    fetches = read_fetches(spark, data_dir, "books").filter(shop_pages.is_book_page())
    return shop_pages.book_details(parse_current_pages(fetches, shop_pages.BOOK_PAGE))


def category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each shop's categories, with their URLs and positions, from the menu on its start page."""
    starts = read_starts(spark, data_dir, "books")
    fetches = prefilter_by_keys(read_fetches(spark, data_dir, "books"), starts, "url")
    return shop_pages.extract_start_categories(
        parse_current_pages(fetches, shop_pages.MENU, shop_pages.has_usable_menu()),
        starts,
    )


def card_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write valid product cards to ``sound_cards`` and the rest to ``quarantine``, and return every invalid field.

    In strict mode, any invalid field fails the job after both tables have been written.
    """
    output = resolve_output_folder(spark, output_dir, "card_validation")
    validated = shop_pages.with_parse_errors(_read_cards(spark, data_dir))
    cards = checkpoint(
        validated.select("page_url", "pos", *shop_pages.CARD_COLUMNS, "problems")
    )
    is_valid = F.size("problems") == 0
    valid_count, invalid_count = run_concurrently(
        spark,
        lambda: write_parquet(
            cards.filter(is_valid).drop("problems"), output, "sound_cards"
        ),
        lambda: write_parquet(cards.filter(~is_valid), output, "quarantine"),
    )
    report(f"{valid_count} sound cards; {invalid_count} quarantined.")
    parse_errors = cards.select("page_url", "pos", F.inline("problems"))
    if strict:
        require_no_violations(parse_errors, "card fields are missing or unreadable")
    return parse_errors


def detail_fetch_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail pages linked from cards that haven't been fetched yet or whose latest fetch failed."""
    link_counts = (
        _read_cards(spark, data_dir)
        .groupBy("detail_url")
        .agg(F.count("detail_url").alias("cards"))
    )
    attempts = (
        read_table(spark, data_dir, "shop_pages")
        .select(F.col("url").alias("detail_url"), *FETCH_ORDER, "status")
        .groupBy("detail_url")
        .agg(
            F.count_distinct("fetch_id").alias("attempts"),
            F.max_by("status", F.struct(*FETCH_ORDER)).alias("last_status"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    candidates = link_counts.filter(F.col("cards") > 0).join(
        attempts, "detail_url", "left"
    )
    return candidates.filter(~is_ok("last_status")).fillna({"attempts": 0})


def _read_pages(spark: SparkSession, data_dir: str, fields: Fields) -> DataFrame:
    return parse_current_pages(read_fetches(spark, data_dir, "books"), fields)


def _read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_pages.product_cards(_read_pages(spark, data_dir, shop_pages.CARDS))
