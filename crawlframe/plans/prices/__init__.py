"""Analyses of the book listings collected by the weekly runs."""

from crawlframe.plans.prices.estimates import (
    approx_price_quantiles,
    category_from_title,
    completed_categories,
    price_model,
    scatter_sample,
)
from crawlframe.plans.prices.figures import (
    category_price_stats,
    category_ranking,
    mean_price_by_category,
    mean_price_by_rating,
    price_histogram,
    rating_distribution,
    rating_price_correlation,
    rating_price_points,
    run_market_totals,
    top_categories_per_shop,
)
from crawlframe.plans.prices.selections import (
    books_csv_export,
    first_alerts_per_crawl,
    out_of_stock_books,
    price_alerts,
)
from crawlframe.plans.prices.trends import (
    catalogue_run_diff,
    category_price_trend,
    cross_shop_prices,
    price_history,
)

__all__ = [
    "approx_price_quantiles",
    "books_csv_export",
    "catalogue_run_diff",
    "category_from_title",
    "category_price_stats",
    "category_price_trend",
    "category_ranking",
    "completed_categories",
    "cross_shop_prices",
    "first_alerts_per_crawl",
    "mean_price_by_category",
    "mean_price_by_rating",
    "out_of_stock_books",
    "price_alerts",
    "price_histogram",
    "price_history",
    "price_model",
    "rating_distribution",
    "rating_price_correlation",
    "rating_price_points",
    "run_market_totals",
    "scatter_sample",
    "top_categories_per_shop",
]
