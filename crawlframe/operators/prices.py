"""Market metrics for book records with ``price``, ``rating``, ``stock``, ``category`` and ``title``.

Aggregations by category or rating exclude books where that column is null. ``group_cols`` lists additional grouping
columns, such as the run or the shop.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.aggregates import correlation, weighted_mean
from crawlframe.operators.ordering import with_row_number
from crawlframe.operators.statistics import describe_by, histogram

# Defaults for the price alert threshold, in pounds, and the number of histogram bins.
ALERT_THRESHOLD = 50.0
HISTOGRAM_BINS = 20

SPREAD_COLUMNS = (
    "category",
    "priced",
    "min_price",
    "max_price",
    "mean_price",
    "median_price",
)


def is_alert(threshold: float = ALERT_THRESHOLD) -> Column:
    """Return whether the price is strictly above the threshold. False for NaN and infinite prices."""
    return (F.col("price") > threshold) & (F.col("price") < float("inf"))


def is_out_of_stock() -> Column:
    """Return whether stock is 0, which is also the value recorded when a shop shows no quantity."""
    return F.col("stock") == 0


def mean_price_desc() -> list[Column]:
    """Return the category sort order. Means are rounded to six decimals so floating-point error doesn't affect rank."""
    return [F.round("prix_moyen", 6).desc_nulls_last(), F.asc("category")]


def aggregate_category_prices(
    books: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, minimum, maximum and rating-weighted mean of prices per category.

    The columns use the French names under which the rankings are published.
    """
    return (
        books.filter(F.col("category").isNotNull())
        .groupBy(*group_cols, "category")
        .agg(
            F.count("price").alias("nb_livres"),
            F.avg("price").alias("prix_moyen"),
            F.min("price").alias("prix_min"),
            F.max("price").alias("prix_max"),
            weighted_mean("price", "rating").alias("prix_moyen_pondere"),
        )
    )


def rank_categories(books: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``aggregate_category_prices`` with each category's rank by unweighted mean price as ``place``."""
    return with_row_number(
        aggregate_category_prices(books, group_cols), group_cols, mean_price_desc()
    )


def compute_price_spread(books: DataFrame) -> DataFrame:
    """Compute the count, minimum, maximum, mean and exact median of prices per category."""
    price_stats = describe_by(
        books.filter(F.col("category").isNotNull()), ["category"], "price"
    )
    return price_stats.toDF(*SPREAD_COLUMNS)


def compute_mean_prices(
    books: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the number of priced books and their mean price for each value of ``key``."""
    grouped = books.filter(F.col(key).isNotNull()).groupBy(*group_cols, key)
    return grouped.agg(
        F.count("price").alias("priced"), F.avg("price").alias("mean_price")
    )


def count_by_rating(books: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``books`` for each rating present in the data."""
    return (
        books.filter(F.col("rating").isNotNull())
        .groupBy(*group_cols, "rating")
        .agg(F.count("*").alias("books"))
    )


def market_metrics(threshold: float = ALERT_THRESHOLD) -> list[Column]:
    """Return aggregate expressions for the book, out-of-stock and alert counts and the rating-price correlation."""
    return [
        F.count("*").alias("books"),
        F.count_if(is_out_of_stock()).alias("out_of_stock"),
        F.count_if(is_alert(threshold)).alias("alerts"),
        correlation("rating", "price").alias("correlation"),
    ]


def aggregate_market_metrics(
    books: DataFrame, group_cols: Sequence[str] = (), threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute ``market_metrics`` for each group."""
    return books.groupBy(*group_cols).agg(*market_metrics(threshold))


def compute_price_bins(
    books: DataFrame, bins: int = HISTOGRAM_BINS, bounds: tuple | None = None
) -> DataFrame:
    """Count ``books`` in equal-width price bins."""
    return histogram(books, "price", bins, bounds).withColumnRenamed("count", "books")


def compute_scatter_points(books: DataFrame) -> DataFrame:
    """Return the distinct points of a price-versus-rating scatter plot, with the number of ``books`` at each."""
    valid_books = books.filter(F.col("rating").isNotNull() & F.col("price").isNotNull())
    return valid_books.groupBy("rating", "price", "category", "title").agg(
        F.count("*").alias("books")
    )
