"""Reconciliation of a shop's books across two crawl routes: the main listing and the category menu."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.joins import lookup


def reconcile_routes(cards: DataFrame, book_pages: DataFrame) -> DataFrame:
    """Return one row per ``start_id`` and ``detail_url`` with each route's values and conflict flags.

    ``cards`` has ``page_no``, ``pos`` and ``price``. Cards from the menu route also have a ``category`` and its menu
    position ``place``, which is null on the listing route. ``book_pages`` maps ``detail_url`` to ``page_category``.

    Each route takes its price and category from its first card, even if they are null. Prices conflict if they differ
    between any two cards of a book. Categories conflict if the menu doesn't list the book under the category on its
    detail page. Cards without a link are dropped. Uses a single aggregation, so a book that appears on every page
    shuffles only one row per task.
    """
    is_menu = F.col("place").isNotNull()
    is_listing = F.col("place").isNull()

    def first_card_value(route_filter: Column, name: str) -> Column:
        return F.min_by(name, F.when(route_filter, F.struct("place", "page_no", "pos")))

    category_matches = F.bool_or(F.col("category") == F.col("page_category"))
    enriched_cards = lookup(
        cards.filter(F.col("detail_url").isNotNull()), book_pages, ["detail_url"]
    )
    return enriched_cards.groupBy("start_id", "detail_url").agg(
        F.count_if(is_listing).alias("listing_cards"),
        F.count_if(is_menu).alias("menu_cards"),
        first_card_value(is_listing, "price").alias("listing_price"),
        first_card_value(is_menu, "price").alias("menu_price"),
        first_card_value(is_menu, "category").alias("menu_category"),
        F.max("page_category").alias("page_category"),
        F.coalesce(F.min("price") < F.max("price"), F.lit(False)).alias(
            "price_conflict"
        ),
        F.coalesce(~category_matches, F.lit(False)).alias("category_conflict"),
    )


def is_discrepancy() -> Column:
    """Return whether a reconciled book is missing from one route or has a price or category conflict."""
    return (
        (F.least("listing_cards", "menu_cards") == 0)
        | F.col("price_conflict")
        | F.col("category_conflict")
    )


def route_coverage(books: DataFrame, starts: DataFrame) -> DataFrame:
    """Count books per start URL found only in the listing, only in the menu, or in both. Empty starts get zeros."""
    counts = books.groupBy("start_id").agg(
        F.count_if(F.col("menu_cards") == 0).alias("listing_only"),
        F.count_if(F.col("listing_cards") == 0).alias("menu_only"),
        F.count_if(F.least("listing_cards", "menu_cards") > 0).alias("both"),
    )
    return starts.select("start_id").join(counts, "start_id", "left").fillna(0)
