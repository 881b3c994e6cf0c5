"""Row-level filters and exports of book listings."""

from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators import prices
from crawlframe.operators.ordering import top_per_group
from crawlframe.reporting import preview, report
from crawlframe.sources.files import read_csv, write_csv
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.tables import LISTING_ORDER, read_table

_ALERT_COLUMNS = ("listing_id", "run_id", "shop", "title", "price", "rating")
_EXPORT_COLUMNS = (
    "listing_id",
    "title",
    "price",
    "rating",
    "stock",
    "category",
    "detail_url",
)


def price_alerts(
    spark: SparkSession, data_dir: str, *, threshold: float = prices.ALERT_THRESHOLD
) -> DataFrame:
    """Return listings priced strictly above the threshold, report their count and preview the first ten crawled."""
    alerts = _read_alerts(spark, data_dir, threshold)
    if count := alerts.count():
        preview(
            f"{count} books cost more than {threshold:g}",
            alerts.orderBy(*LISTING_ORDER).select(*_ALERT_COLUMNS),
        )
    else:
        report(f"No book costs more than {threshold:g}.")
    return alerts.select(*_ALERT_COLUMNS)


def first_alerts_per_crawl(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = prices.ALERT_THRESHOLD,
    top: int = 10,
) -> DataFrame:
    """Return the first ``top`` alerts per run and shop, in crawl order, as a digest for monitoring each shop."""
    alerts = _read_alerts(spark, data_dir, threshold).select(
        *_ALERT_COLUMNS, "scraped_at"
    )
    first_alerts = top_per_group(
        alerts.distinct(), ["run_id", "shop"], LISTING_ORDER, top
    )
    return first_alerts.select(
        "run_id", "shop", "place", "listing_id", "title", "price", "rating"
    )


def out_of_stock_books(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the listings with a stock of 0 and save them as CSV."""
    books = (
        read_table(spark, data_dir, "book_listings")
        .filter(prices.is_out_of_stock())
        .drop("scraped_at")
    )
    count = write_csv(
        books,
        resolve_output_folder(spark, output_dir, "out_of_stock_books"),
        "out_of_stock_books",
    )
    report(f"{count} books are out of stock.")
    return books


def books_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all listings to the CSV folder ``books``, then read back and return the exported rows."""
    output_path = resolve_output_folder(spark, output_dir, "books_csv_export")
    books = read_table(spark, data_dir, "book_listings").select(*_EXPORT_COLUMNS)
    write_csv(books, output_path, "books")
    return read_csv(spark, f"{output_path}/books", books.schema)


def _read_alerts(spark: SparkSession, data_dir: str, threshold: float) -> DataFrame:
    return read_table(spark, data_dir, "book_listings").filter(
        prices.is_alert(threshold)
    )
