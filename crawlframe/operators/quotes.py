"""Extract quotes and authors from pages, and enrich quotes with nested author details."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.html import Attribute, Each, Record, Text
from crawlframe.functions.markup import Element
from crawlframe.functions.text import is_non_empty, null_to_empty, strip, strip_each
from crawlframe.functions.urls import resolve_url
from crawlframe.operators.dedup import keep_first
from crawlframe.operators.joins import lookup
from crawlframe.operators.ordering import top_per_group
from crawlframe.operators.pages import is_ok, explode_records
from crawlframe.operators.statistics import frequency_desc, value_counts

# HTML selectors for quote blocks and, below, author pages on quotation sites.
QUOTE_BLOCKS = {
    "quotes": Each(
        Element("div", "quote"),
        {
            "text": Text(Element("span", "text")),
            "author_name": Text(Element("small", "author")),
            "author_url": Attribute("href", Element("a")),
            "tags": Each(Element("a", "tag"), Text()),
        },
    )
}
QUOTE_COLUMNS = ("text", "author_name", "author_url", "tags")

_AUTHOR_DETAIL_FIELDS = {
    "bio": Text(Element("div", "author-description")),
    "born_date": Text(Element("span", "author-born-date")),
    "born_location": Text(Element("span", "author-born-location")),
    "death_date": Text(Element("span", "author-death-date")),
}
AUTHOR_PAGE = {"details": Record(_AUTHOR_DETAIL_FIELDS)}


def page_quotes(pages: DataFrame, base: Column | str = "page_url") -> DataFrame:
    """Return one row per quote from pages parsed with ``QUOTE_BLOCKS``.

    ``author_url`` is the block's first link, resolved against ``base``.
    """
    return explode_records(
        pages.withColumnRenamed("url", "page_url"), "quotes"
    ).withColumns(
        {
            "text": strip("text"),
            "author_name": null_to_empty(strip("author_name")),
            "author_url": null_to_empty(resolve_url(base, "author_url")),
            "tags": strip_each("tags"),
        }
    )


def extract_authors(pages: DataFrame) -> DataFrame:
    """Convert pages parsed with ``AUTHOR_PAGE`` to author cache rows. Failed fetches get empty detail fields."""
    details = F.struct(
        *(
            null_to_empty(F.when(is_ok(), strip(f"details.{name}"))).alias(name)
            for name in _AUTHOR_DETAIL_FIELDS
        )
    )
    return pages.select("url", "fetched_at", details).toDF(
        "author_url", "cached_at", "details"
    )


def details_or_blank(details_col: str = "details") -> Column:
    """Return the author details struct with null fields replaced by ``''``."""
    return F.struct(
        *(
            null_to_empty(f"{details_col}.{name}").alias(name)
            for name in _AUTHOR_DETAIL_FIELDS
        )
    )


def with_authors_by_url(quotes: DataFrame, authors: DataFrame) -> DataFrame:
    """Add ``author_details`` and a ``lookup`` status by joining on each quote's ``author_url``.

    The status is ``hit``, ``miss`` or ``no_url``. The details are blank unless it is a hit.
    """
    cached_authors = authors.filter(is_non_empty("author_url")).select(
        "author_url", "details", F.lit("hit").alias("lookup")
    )
    lookup_status = F.coalesce(
        "lookup", F.when(is_non_empty("author_url"), "miss").otherwise("no_url")
    )
    joined = lookup(quotes, cached_authors, ["author_url"])
    return joined.withColumns(
        {"lookup": lookup_status, "author_details": details_or_blank()}
    ).drop("details")


def with_authors_by_name(
    quotes: DataFrame, authors: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add ``author_details`` from the first URL seen for each name, like a crawler that caches authors by name.

    Details are null for quotes that precede that URL in ``order_by``, and for names that never have a URL.
    """
    quotes_with_url = quotes.filter(is_non_empty("author_url")).select(
        "author_name", "author_url", *order_by
    )
    first_lookups = with_authors_by_url(
        keep_first(quotes_with_url, ["author_name"], order_by), authors
    )
    details_by_name = first_lookups.select(
        "author_name", F.struct(*order_by).alias("known_since"), "author_details"
    )
    details = F.when(
        F.struct(*order_by) >= F.col("known_since"), F.col("author_details")
    )
    return (
        lookup(quotes, details_by_name, ["author_name"])
        .withColumn("author_details", details)
        .drop("known_since")
    )


def rank_most_quoted_authors(
    quotes: DataFrame, order_by: Sequence[str], count: int
) -> DataFrame:
    """Return ``place``, ``author_name`` and ``quotes`` for the most quoted authors. First occurrence breaks ties."""
    top_authors = top_per_group(
        value_counts(quotes, ["author_name"], order_by), [], frequency_desc(), count
    )
    return top_authors.select("place", "author_name", F.col("count").alias("quotes"))
