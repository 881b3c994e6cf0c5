"""Crawl every category of every shop."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.operators import shop_pages
from crawlframe.operators.joins import lookup
from crawlframe.operators.pages import is_ok
from crawlframe.operators.pagination import (
    chain_endings,
    follow_chains,
    parse_linked_pages,
)
from crawlframe.operators.prices import aggregate_category_prices, mean_price_desc
from crawlframe.operators.validation import validate_starts, require_passed
from crawlframe.reporting import preview, report
from crawlframe.session import run_concurrently
from crawlframe.sources.checkpoints import checkpoint, checkpoint_measuring
from crawlframe.sources.files import write_csv
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.tables import read_fetches, read_starts

_BOOK_FIELDS = ("title", "price", "rating")
_BOOK_COLUMNS = ("start_id", "category", "page_no", "pos", *_BOOK_FIELDS)


class CategoryCrawl:
    """A crawl of all shop ``categories``.

    ``pages`` holds the current pages, parsed once for cards and menus. ``chains`` holds each category's pagination
    chain.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        fields = shop_pages.CARDS | shop_pages.MENU
        is_usable = shop_pages.has_usable_menu()
        parsed = checkpoint(
            parse_linked_pages(
                read_fetches(spark, data_dir, "books"), fields, is_usable
            )
        )
        self.starts = read_starts(spark, data_dir, "books")
        self.pages = parsed.select("url", "status", "next_url", "cards")
        menus = shop_pages.extract_start_categories(
            parsed, self.starts
        ).withColumnRenamed("name", "category")
        self.categories, self.category_count = checkpoint_measuring(menus, F.count("*"))
        self.chains = follow_chains(self.pages.filter(is_ok()), self.categories)

    def books(self) -> DataFrame:
        """Return the crawled books with their ``page_url`` and their category's menu position (``place``)."""
        return shop_pages.product_cards(self.chains).select(
            *_BOOK_COLUMNS, "place", "page_url"
        )

    def failed_pages(self) -> DataFrame:
        """Return the failed or missing pages that stopped a crawl. Failed start pages have a null category."""
        failed_chains = (
            chain_endings(self.chains, self.pages, self.categories)
            .filter(F.col("ending").isin("failed", "missing"))
            .select(
                "start_id",
                "category",
                F.col("stop_url").alias("url"),
                F.col("stop_status").alias("status"),
            )
        )
        failed_starts = (
            self._start_pages().filter(F.col("fault").isNotNull()).drop("fault")
        )
        return failed_chains.unionByName(failed_starts, allowMissingColumns=True)

    def judged(self, books: DataFrame) -> DataFrame:
        """Return the strict-mode validation result for each start URL, given the crawled ``books``."""
        return validate_starts(
            self._start_pages(), books, _BOOK_FIELDS, ["place", "page_no", "pos"]
        )

    def _start_pages(self) -> DataFrame:
        fault = F.when(~shop_pages.has_usable_menu(), "status")
        return lookup(self.starts, self.pages, ["url"]).select(
            "start_id", "url", "status", fault.alias("fault")
        )


def category_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books in the pagination chain of every shop's menu categories, labelled by category."""
    return CategoryCrawl(spark, data_dir).books().select(*_BOOK_COLUMNS)


def category_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    top: int = 10,
    strict: bool = False,
) -> DataFrame:
    """Crawl every category and rank each shop's categories by mean price.

    Writes four CSV outputs: ``books_by_category``, ``category_ranking``, ``top_categories`` (the ``top`` ranks per
    shop) and ``failed_pages`` (the pages that stopped a crawl). A failed start page doesn't affect other shops. In
    strict mode, a failed start page or a card with no title, price or rating fails the job before anything is written.
    """
    output = resolve_output_folder(spark, output_dir, "category_report")
    crawl = CategoryCrawl(spark, data_dir)
    books, failed = run_concurrently(
        spark,
        lambda: checkpoint(crawl.books()),
        lambda: checkpoint(crawl.failed_pages()),
    )
    if strict:
        require_passed(crawl.judged(books))
    # Each window partition holds only one menu's categories, so it stays small.
    rank = F.row_number().over(
        Window.partitionBy("start_id").orderBy(*mean_price_desc())
    )
    ranking = checkpoint(
        aggregate_category_prices(books, ["start_id"]).withColumn("place", rank)
    )
    top_categories = ranking.filter(F.col("place") <= top).orderBy("start_id", "place")
    book_count, failure_count, *_ = run_concurrently(
        spark,
        lambda: write_csv(books.select(*_BOOK_COLUMNS), output, "books_by_category"),
        lambda: write_csv(failed, output, "failed_pages"),
        lambda: write_csv(
            ranking.orderBy("start_id", "place"), output, "category_ranking"
        ),
        lambda: write_csv(top_categories, output, "top_categories"),
    )
    report(
        f"{crawl.category_count} categories and {book_count} books found; {failure_count} pages failed."
    )
    preview("Failed pages", failed.orderBy("start_id", "category"))
    preview(
        f"First {top} categories of each shop, in full under top_categories",
        top_categories,
        5 * top,
    )
    return ranking
