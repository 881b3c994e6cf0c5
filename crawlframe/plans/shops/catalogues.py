"""Book catalogues built by joining listing data with each book's detail page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators import shop_pages
from crawlframe.operators.dedup import keep_first, keep_last
from crawlframe.operators.joins import lookup, prefilter_by_keys
from crawlframe.operators.pages import (
    any_status,
    parse_current_pages,
    is_ok,
    with_fields,
)
from crawlframe.operators.pagination import (
    CRAWL_ORDER,
    follow_chains,
    parse_linked_pages,
)
from crawlframe.reporting import preview, report, require_no_violations
from crawlframe.sources.checkpoints import checkpoint
from crawlframe.sources.files import save_and_reload, write_csv
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.tables import FETCH_ORDER, read_fetches, read_starts

_BOOK_COLUMNS = ("title", "url", "price", "rating", *shop_pages.DETAIL_COLUMNS)


def book_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Build a catalogue from each shop's first listing page, enrich it from the detail pages, and save it as CSV.

    Pages are parsed regardless of HTTP status. Missing or unparseable fields become null and the row is kept; in strict
    mode they fail the job instead, before the existing ``catalogue`` is overwritten.
    """
    starts = read_starts(spark, data_dir, "books")
    fetches = read_fetches(spark, data_dir, "books")
    listings = parse_current_pages(
        prefilter_by_keys(fetches, starts, "url"), shop_pages.LISTS, any_status()
    )
    books = checkpoint(
        shop_pages.zip_books_by_position(lookup(starts, listings, ["url"], "inner"))
    )

    book_fetches = (
        prefilter_by_keys(fetches, books, "url")
        .withColumn("has_body", F.isnotnull("html"))
        .drop("host", "status")
    )
    book_pages = keep_last(
        with_fields(book_fetches, shop_pages.BOOK_PAGE), ["url"], FETCH_ORDER
    ).filter("has_body")
    enriched = lookup(books, shop_pages.book_details(book_pages), ["url"])
    catalogue = checkpoint(enriched.select("start_id", "pos", *_BOOK_COLUMNS))

    if strict:
        has_nulls = F.greatest(*map(F.isnull, _BOOK_COLUMNS))
        require_no_violations(
            catalogue.filter(has_nulls),
            "books lack a required element or a readable price",
        )
    sorted_catalogue = catalogue.orderBy("start_id", "pos")
    saved_count = write_csv(
        sorted_catalogue,
        resolve_output_folder(spark, output_dir, "book_catalogue"),
        "catalogue",
    )
    report(f"{saved_count} books saved.")
    preview("First books", sorted_catalogue, 5)
    return catalogue


def full_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Crawl all shops and save one deduplicated table of books, with category and stock from their detail pages.

    Product cards often show "In stock" without a quantity, which parses as 0, so card stock is only a fallback.
    """
    output_path = resolve_output_folder(spark, output_dir, "full_catalogue")
    return save_and_reload(
        build_catalogue(spark, data_dir), output_path, "full_catalogue"
    )


def build_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``full_catalogue`` DataFrame without saving it."""
    fetches = read_fetches(spark, data_dir, "books")
    pages = checkpoint(
        parse_linked_pages(fetches, shop_pages.CARDS | shop_pages.BOOK_PAGE).filter(
            is_ok()
        )
    )
    crawled_pages = follow_chains(
        pages.select("url", "next_url", "cards"), read_starts(spark, data_dir, "books")
    )
    cards = shop_pages.product_cards(crawled_pages).filter(F.col("href").isNotNull())
    books = keep_first(
        cards.select(*CRAWL_ORDER, *shop_pages.CARD_COLUMNS),
        ["detail_url"],
        CRAWL_ORDER,
    )
    details = shop_pages.book_details(
        pages.filter(shop_pages.is_book_page()).select("url", *shop_pages.BOOK_PAGE)
    )
    return (
        books.withColumnRenamed("stock", "card_stock")
        .join(details, F.col("detail_url") == F.col("url"), "left")
        .select(
            "detail_url",
            "title",
            "price",
            "rating",
            "card_stock",
            F.col("url").isNotNull().alias("has_details"),
            F.nullif("main_category", F.lit("")).alias("category"),
            F.coalesce("stock", "card_stock").alias("stock"),
            "description",
            "img_url",
        )
    )
