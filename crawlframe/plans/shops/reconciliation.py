"""Reconcile each shop's main listing with its category menu."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators import shop_pages
from crawlframe.operators.pages import is_ok
from crawlframe.operators.pagination import (
    CRAWL_ORDER,
    follow_chains,
    parse_linked_pages,
)
from crawlframe.operators.reconciliation import (
    is_discrepancy,
    reconcile_routes,
    route_coverage,
)
from crawlframe.reporting import preview, report
from crawlframe.session import run_concurrently
from crawlframe.sources.checkpoints import checkpoint, checkpoint_measuring
from crawlframe.sources.files import write_csv
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.tables import read_fetches, read_starts


def catalogue_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Crawl each shop via its listing and its menu, and find books that one route misses or whose values conflict.

    Writes those books to the CSV output ``discrepancies``. ``route_coverage`` counts the books found by either route
    or by both, per start URL. Pages are parsed once, and both routes are crawled together.
    """
    fields = shop_pages.CARDS | shop_pages.MENU | shop_pages.BOOK_PAGE
    parsed = parse_linked_pages(
        read_fetches(spark, data_dir, "books"), fields, shop_pages.has_usable_menu()
    )
    page_category = F.nullif("main_category", F.lit("")).alias("page_category")
    columns = "url", "status", "next_url", "cards", "menu", page_category
    pages = checkpoint(shop_pages.book_details(parsed).select(*columns))

    starts = read_starts(spark, data_dir, "books")
    ok_pages = pages.filter(is_ok())
    menus = shop_pages.extract_start_categories(pages, starts).withColumnRenamed(
        "name", "category"
    )
    routes = checkpoint(menus.unionByName(starts, allowMissingColumns=True))
    cards = shop_pages.product_cards(
        follow_chains(ok_pages.select("url", "next_url", "cards"), routes)
    )
    book_pages = ok_pages.filter(shop_pages.is_book_page()).select(
        F.col("url").alias("detail_url"), "page_category"
    )
    reconciled = reconcile_routes(
        cards.select(*CRAWL_ORDER, "place", "category", "detail_url", "price"),
        book_pages,
    )
    books, book_count = checkpoint_measuring(reconciled, F.count("*"))

    output = resolve_output_folder(spark, output_dir, "catalogue_reconciliation")
    coverage = route_coverage(books, starts).orderBy("start_id")
    discrepancy_count, _ = run_concurrently(
        spark,
        lambda: write_csv(
            books.filter(is_discrepancy()).orderBy("start_id", "detail_url"),
            output,
            "discrepancies",
        ),
        lambda: write_csv(coverage, output, "route_coverage"),
    )
    report(
        f"{discrepancy_count} of {book_count} books are missed by a route or have a conflict."
    )
    preview("Books by route, in full under route_coverage", coverage)
    return books
