"""Price and rating statistics over the book listings of all runs. Listings are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.functions.aggregates import correlation
from crawlframe.functions.numbers import format_two_decimals
from crawlframe.operators import prices
from crawlframe.operators.joins import lookup
from crawlframe.operators.ordering import top_per_group
from crawlframe.sources.checkpoints import checkpoint
from crawlframe.sources.files import write_csv
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.tables import LISTING_ORDER, read_listings


def category_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each run's categories by mean price across all shops, and save the ranking as CSV."""
    ranking = prices.rank_categories(read_listings(spark, data_dir), ["run_id"])
    return _write_summary(ranking, ["run_id", "place"], output_dir, "category_ranking")


def top_categories_per_shop(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the categories with the highest mean price in each shop's latest run."""
    listings = read_listings(spark, data_dir)
    latest_runs = listings.groupBy("shop").agg(
        F.max_by("run_id", F.struct(*LISTING_ORDER)).alias("run_id")
    )
    categories = prices.aggregate_category_prices(
        listings.filter(F.col("price").isNotNull()), ["shop", "run_id"]
    )
    latest_categories = lookup(categories, latest_runs, ["shop", "run_id"], "inner")
    top_categories = top_per_group(
        latest_categories, ["shop"], prices.mean_price_desc(), top
    )
    return top_categories.select(
        "shop", "place", "run_id", "category", "nb_livres", "prix_moyen"
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of books per rating in each run."""
    counts = prices.count_by_rating(read_listings(spark, data_dir), ["run_id"])
    return counts.withColumn(
        "share", F.col("books") / F.sum("books").over(Window.partitionBy("run_id"))
    )


def mean_price_by_rating(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean price per run and rating, and save it as CSV."""
    mean_prices = prices.compute_mean_prices(
        read_listings(spark, data_dir), "rating", ["run_id"]
    )
    return _write_summary(
        mean_prices, ["run_id", "rating"], output_dir, "mean_price_by_rating"
    )


def mean_price_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean price per shop and category across all runs, and save it as CSV."""
    mean_prices = prices.compute_mean_prices(
        read_listings(spark, data_dir), "category", ["shop"]
    )
    return _write_summary(
        mean_prices, ["shop", "category"], output_dir, "mean_price_by_category"
    )


def category_price_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the min, max, mean and exact median price per category, and save them as CSV."""
    price_stats = prices.compute_price_spread(read_listings(spark, data_dir))
    return _write_summary(price_stats, ["category"], output_dir, "category_price_stats")


def rating_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of rating and price per run and shop; null if either is constant."""
    crawls = read_listings(spark, data_dir).groupBy("run_id", "shop")
    has_rating_and_price = F.col("rating").isNotNull() & F.col("price").isNotNull()
    stats = crawls.agg(
        F.count_if(has_rating_and_price).alias("pairs"),
        correlation("rating", "price").alias("r"),
    )
    return stats.withColumn("label", format_two_decimals("r"))


def run_market_totals(
    spark: SparkSession, data_dir: str, *, threshold: float = prices.ALERT_THRESHOLD
) -> DataFrame:
    """Compute summary metrics per run: book, out-of-stock and alert counts, and the rating-price correlation."""
    return prices.aggregate_market_metrics(
        read_listings(spark, data_dir), ["run_id"], threshold
    )


def price_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = prices.HISTOGRAM_BINS
) -> DataFrame:
    """Count books in equal-width price bins for the price distribution chart."""
    return prices.compute_price_bins(read_listings(spark, data_dir), bins)


def rating_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the scatter plot of price against rating, coloured by category and labelled by title."""
    return prices.compute_scatter_points(read_listings(spark, data_dir))


def _write_summary(
    summary: DataFrame, order_by: list[str], output_dir: str | None, name: str
) -> DataFrame:
    """Write a summary as sorted CSV and return it, checkpointed to avoid rescanning the listings."""
    summary = checkpoint(summary)
    write_csv(
        summary.orderBy(*order_by),
        resolve_output_folder(summary.sparkSession, output_dir, name),
        name,
    )
    return summary
