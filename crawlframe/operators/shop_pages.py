"""Extraction of product cards, category menus and book details from book shop pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions.html import Attribute, Each, Exists, Text
from crawlframe.functions.markup import Element
from crawlframe.functions.numbers import (
    first_number,
    joined_digits,
    parse_price,
    parse_rating,
)
from crawlframe.functions.text import item_or_empty, null_to_empty, strip
from crawlframe.functions.urls import resolve_url
from crawlframe.operators.joins import lookup
from crawlframe.operators.pages import is_error, explode_records

# Selectors for the HTML tags and classes used on shop pages.
_HEADING = Element("h3")
_LINK = Element("a")
_PRICE = Element("p", "price_color")
_STOCK = Element("p", classes="instock availability")
_MENU_LINK = Element(
    "a", inside=Element("li", inside=Element("ul", inside=Element("ul", "nav-list")))
)

CARDS = {
    "cards": Each(
        Element("article", "product_pod"),
        {
            "title": Attribute("title", _HEADING, _LINK),
            "href": Attribute("href", _HEADING, _LINK),
            "price_text": Text(_PRICE),
            "rating_classes": Attribute("class", Element("p")),
            "stock_text": Text(_STOCK),
        },
    )
}
CARDS_TYPE = "array<struct<title: string, href: string, price_text: string, rating_classes: string, stock_text: string>>"
CARD_COLUMNS = ("title", "price", "rating", "stock", "detail_url")

TITLES = {
    "headings": Each(
        _HEADING, {"title": Attribute("title", _LINK), "url": Attribute("href", _LINK)}
    )
}
PRICES = {"prices": Each(_PRICE, {"price": Text()})}
RATINGS = {"ratings": Each(Element("p", "star-rating"), {"rating": Attribute("class")})}
LISTS = TITLES | PRICES | RATINGS

MENU = {"menu": Each(_MENU_LINK, {"name": Text(), "href": Attribute("href")})}

BOOK_PAGE = {
    "breadcrumbs": Each(Element("li"), Text(), within=Element("ul", "breadcrumb")),
    "summary": Attribute("content", Element("meta", attribute=("name", "description"))),
    "availability": Text(_STOCK),
    "has_gallery": Exists(Element("div", classes="item active")),
    "cover": Attribute("src", Element("div", classes="item active"), Element("img")),
}
DETAIL_COLUMNS = ("main_category", "sub_category", "description", "stock", "img_url")


def product_cards(pages: DataFrame, base: Column | str = "page_url") -> DataFrame:
    """Return one typed row per card from pages parsed with ``CARDS``, resolving links against ``base``.

    Missing or unparseable fields become null; no rows are dropped.
    """
    cards = explode_records(pages.withColumnRenamed("url", "page_url"), "cards")
    return cards.withColumns(
        {
            "price": parse_price("price_text"),
            "rating": parse_rating("rating_classes"),
            "stock": joined_digits("stock_text"),
            "detail_url": resolve_url(base, "href"),
        }
    )


def with_parse_errors(cards: DataFrame) -> DataFrame:
    """Add a ``problems`` array to ``product_cards`` output, listing each null field, its error type and raw text."""
    source_texts = {"price": strip("price_text"), "stock": strip("stock_text")}

    def build_error(field: str) -> Column:
        source_text = source_texts.get(field, F.lit(None).cast("string"))
        error_type = F.when(source_text.isNull(), "missing").otherwise("unreadable")
        error = F.struct(
            F.lit(field).alias("field"),
            error_type.alias("problem"),
            source_text.alias("found"),
        )
        return F.when(F.col(field).isNull(), error)

    return cards.withColumn(
        "problems", F.array_compact(F.array(*map(build_error, CARD_COLUMNS)))
    )


def explode_list_entries(pages: DataFrame, array_column: str) -> DataFrame:
    """Return one typed row per element of ``array_column``, which is one of the ``LISTS`` or a combination of them."""
    typed_columns = {
        "title": strip("title"),
        "url": resolve_url("page_url", "url"),
        "price": parse_price("price"),
        "rating": parse_rating("rating"),
    }
    entries = explode_records(pages.withColumnRenamed("url", "page_url"), array_column)
    return entries.withColumns(
        {
            name: column
            for name, column in typed_columns.items()
            if name in entries.columns
        }
    )


def zip_books_by_position(pages: DataFrame) -> DataFrame:
    """Zip the headings, prices and ratings of pages parsed with ``LISTS`` by position, without a shuffle.

    Card boundaries are ignored, so a missing element misaligns later rows. Lists shorter than the headings are padded
    with nulls, and longer ones are truncated.
    """

    def build_book(heading: Column, index: Column) -> Column:
        price = F.get("prices", index)["price"]
        rating = F.get("ratings", index)["rating"]
        return heading.withField("price", price).withField("rating", rating)

    return explode_list_entries(
        pages.withColumn("books", F.transform("headings", build_book)).drop(*LISTS),
        "books",
    )


def is_book_page() -> Column:
    """Return whether ``url`` points to a book detail page."""
    return F.col("url").endswith("/index.html")


def book_details(pages: DataFrame) -> DataFrame:
    """Replace the raw fields of pages parsed with ``BOOK_PAGE`` with ``DETAIL_COLUMNS``."""
    details = {
        "main_category": strip(item_or_empty("breadcrumbs", 2)),
        "sub_category": strip(item_or_empty("breadcrumbs", 3)),
        "description": null_to_empty(strip("summary")),
        "stock": first_number("availability"),
        "img_url": F.when(
            F.col("has_gallery"), null_to_empty(resolve_url("url", "cover"))
        ),
    }
    return pages.withColumns(details).drop(*BOOK_PAGE)


def has_usable_menu() -> Column:
    """Return whether a start page's menu can be used, which requires a response with a non-error status."""
    return F.coalesce(~is_error(), F.lit(False))


def extract_start_categories(pages: DataFrame, starts: DataFrame) -> DataFrame:
    """Return each start URL's categories (``name``, ``url``, menu position ``place``) from pages parsed with ``MENU``.

    Categories are deduplicated by name, keeping the first position and the last link.
    """
    menus = lookup(starts, pages.select("url", "menu"), ["url"], "inner")
    # The aggregation and the window share one shuffle on start_id; each key holds only one page's links.
    links = explode_records(menus.repartition("start_id"), "menu").filter(
        F.col("href").isNotNull()
    )
    categories = links.groupBy("start_id", "url", strip("name").alias("name")).agg(
        F.max_by("href", "pos").alias("href"), F.min("pos").alias("first_pos")
    )
    position = F.row_number().over(Window.partitionBy("start_id").orderBy("first_pos"))
    return categories.select(
        "start_id",
        "name",
        resolve_url("url", "href").alias("url"),
        position.alias("place"),
    )
