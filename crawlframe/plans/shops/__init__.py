"""Books extracted from stored shop pages."""

from crawlframe.plans.shops.catalogues import book_catalogue, full_catalogue
from crawlframe.plans.shops.categories import category_books, category_report
from crawlframe.plans.shops.extraction import (
    book_details,
    book_prices,
    book_ratings,
    book_titles,
    card_validation,
    category_links,
    detail_fetch_frontier,
    listing_books_by_position,
    misaligned_listings,
    product_cards,
)
from crawlframe.plans.shops.market import catalogue_market_report, market_report
from crawlframe.plans.shops.reconciliation import catalogue_reconciliation

__all__ = [
    "book_catalogue",
    "book_details",
    "book_prices",
    "book_ratings",
    "book_titles",
    "card_validation",
    "catalogue_market_report",
    "catalogue_reconciliation",
    "category_books",
    "category_links",
    "category_report",
    "detail_fetch_frontier",
    "full_catalogue",
    "listing_books_by_position",
    "market_report",
    "misaligned_listings",
    "product_cards",
]
