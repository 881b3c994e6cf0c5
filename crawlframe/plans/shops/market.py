"""Book market reports built directly from the shops' pages."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.urls import resolve_base_url
from crawlframe.operators import prices, shop_pages
from crawlframe.operators.pagination import CRAWL_ORDER, crawl
from crawlframe.operators.validation import validate_starts, require_passed
from crawlframe.plans.shops.catalogues import build_catalogue
from crawlframe.reporting import preview, report
from crawlframe.session import run_concurrently
from crawlframe.sources.checkpoints import checkpoint, checkpoint_measuring
from crawlframe.sources.files import write_csv
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.tables import read_fetches, read_starts


def market_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = prices.ALERT_THRESHOLD,
    base_url: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Crawl the shops' listings and report on prices, ratings and stock, with alerts for prices above ``threshold``.

    Writes the books, the price aggregates and the histogram and scatter plot data as CSV. Returns the metrics as rows
    of ``section``, ``item`` (a rating or a bin, otherwise 0) and ``figure``. Listing pages have no categories, so the
    two per-category outputs are header-only; use ``catalogue_market_report`` for category metrics.

    Links are resolved against ``base_url``, which defaults to the page URL. In strict mode, a card with any missing
    field fails the job before anything is written.
    """
    output = resolve_output_folder(spark, output_dir, "market_report")
    starts = read_starts(spark, data_dir, "books")
    pages = crawl(
        read_fetches(spark, data_dir, "books"), starts, shop_pages.CARDS, base_url
    )
    cards = shop_pages.product_cards(pages, resolve_base_url(base_url, "page_url"))
    # Compute the totals and the price range in the same pass as the checkpoint.
    metrics = F.struct(
        F.struct(*prices.market_metrics(threshold)),
        F.struct(F.min("price"), F.max("price")),
    )
    crawled, (totals, bounds) = checkpoint_measuring(
        cards.select(*CRAWL_ORDER, "page_url", *shop_pages.CARD_COLUMNS), metrics
    )
    if strict:
        require_passed(validate_listings(starts, crawled))

    null_string = F.lit(None).cast("string")
    books = crawled.select(
        "title", "price", "rating", "stock", null_string.alias("category"), "detail_url"
    )
    rating_aggs = (
        F.count("*").alias("books"),
        F.count("price").alias("priced"),
        F.avg("price").alias("mean_price"),
    )
    ratings, bins = run_concurrently(
        spark,
        lambda: checkpoint(
            books.dropna(subset="rating").groupBy("rating").agg(*rating_aggs)
        ),
        lambda: checkpoint(prices.compute_price_bins(books, bounds=bounds)),
    )

    def create_empty_df(*columns: str) -> DataFrame:
        return books.limit(0).select(*(null_string.alias(name) for name in columns))

    # There are at most six ratings and a fixed number of bins, so sorting in a single partition is safe.
    by_rating = ratings.coalesce(1).sortWithinPartitions("rating")
    exports = {
        "books": books,
        "out_of_stock_books": books.filter(prices.is_out_of_stock()),
        "mean_price_by_rating": by_rating.drop("books"),
        "mean_price_by_category": create_empty_df("category", "priced", "mean_price"),
        "price_stats_by_category": create_empty_df(*prices.SPREAD_COLUMNS),
        "rating_counts": by_rating.select("rating", "books"),
        "price_histogram": bins.coalesce(1).sortWithinPartitions("bin"),
        "rating_price_points": prices.compute_scatter_points(books),
    }
    run_concurrently(
        spark, *(partial(write_csv, df, output, name) for name, df in exports.items())
    )

    correlation = (
        "undefined" if totals.correlation is None else f"{totals.correlation:.2f}"
    )
    report(
        f"{totals.books} books, {totals.out_of_stock} out of stock. Rating and price correlate: {correlation}."
    )
    alerts = (
        crawled.filter(prices.is_alert(threshold))
        .orderBy(*CRAWL_ORDER)
        .select("title", "price", "rating")
    )
    preview(f"{totals.alerts} books cost more than {threshold:g}", alerts)

    totals_map = F.map_from_arrays(
        F.lit(list(totals.asDict())), F.lit(list(totals)).cast("array<double>")
    )
    sections = [
        spark.range(1, numPartitions=1)
        .select(F.explode(totals_map))
        .select("key", F.lit(0), "value"),
        ratings.select(F.lit("rating_count"), "rating", "books"),
        ratings.filter(F.col("priced") > 0).select(
            F.lit("mean_price"), "rating", "mean_price"
        ),
        bins.select(F.lit("histogram"), "bin", "books"),
    ]
    return reduce(DataFrame.union, sections).toDF("section", "item", "figure")


def validate_listings(starts: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the strict-mode validation result of ``market_report`` for each start URL, given its crawled cards."""
    return validate_starts(
        starts, cards, ["title", "detail_url", "price", "rating", "stock"], CRAWL_ORDER
    )


def catalogue_market_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = prices.ALERT_THRESHOLD,
) -> DataFrame:
    """Crawl the shops and report prices, stock and alerts by the category on each book's detail page.

    Books reached more than once are deduplicated. Writes four CSV outputs: ``books``, ``out_of_stock_books``,
    ``category_figures`` and ``rating_price_points`` (the scatter plot data). Books without a category are included in
    the book-level outputs and the totals, but excluded from the category metrics.
    """
    output = resolve_output_folder(spark, output_dir, "catalogue_market_report")
    books, uncategorised = checkpoint_measuring(
        build_catalogue(spark, data_dir), F.count_if(F.isnull("category"))
    )
    counts = prices.aggregate_market_metrics(books, ["category"], threshold)
    columns = "category", "books", *prices.SPREAD_COLUMNS[1:], "out_of_stock", "alerts"
    category_metrics, book_count, out_of_stock_count, _ = run_concurrently(
        spark,
        lambda: checkpoint(
            prices.compute_price_spread(books).join(counts, "category").select(*columns)
        ),
        lambda: write_csv(books, output, "books"),
        lambda: write_csv(
            books.filter(prices.is_out_of_stock()), output, "out_of_stock_books"
        ),
        lambda: write_csv(
            prices.compute_scatter_points(books), output, "rating_price_points"
        ),
    )
    write_csv(category_metrics.orderBy("category"), output, "category_figures")
    report(
        f"{book_count} books, {out_of_stock_count} out of stock, {uncategorised} without a category."
    )
    return category_metrics
