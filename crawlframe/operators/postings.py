"""Extract, filter, clean and count job postings from job board pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.html import Attribute, Each, Text
from crawlframe.functions.markup import Element
from crawlframe.functions.postings import UNKNOWN, contract_type, iso_date_text
from crawlframe.functions.text import (
    contains_keyword,
    matches_pattern,
    null_to_empty,
    strip,
)
from crawlframe.functions.urls import resolve_url, valid_url_or_null
from crawlframe.operators.ordering import with_row_number
from crawlframe.operators.pages import explode_records
from crawlframe.operators.statistics import frequency_desc, value_counts

# Default keyword for filtering postings.
KEYWORD = "python"

# Composite key that identifies a job posting.
JOB_KEY = ("title", "company", "location")
RAW_COLUMNS = (*JOB_KEY, "date_posted", "apply_url", "description")
CLEAN_COLUMNS = (*RAW_COLUMNS, "contract_type")
PREVIEW_COLUMNS = (*JOB_KEY, "contract_type", "date_posted")

# HTML selectors for a posting on a job board.
JOB_CARDS = {
    "cards": Each(
        Element("div", "card-content"),
        {
            "title": Text(Element("h2", "title")),
            "company": Text(Element("h3", "company")),
            "location": Text(Element("p", "location")),
            "date_posted": Text(Element("time")),
            "apply_url": Attribute("href", Element("a", text="Apply")),
            "description": Text(Element("p", "description")),
        },
    )
}


def raw_postings(pages: DataFrame, base: Column | str = "page_url") -> DataFrame:
    """Return one row per card from pages parsed with ``JOB_CARDS``, resolving ``apply_url`` against ``base``.

    Missing fields default to ``''``.
    """
    fields = {name: strip(name) for name in RAW_COLUMNS} | {
        "apply_url": resolve_url(base, "apply_url")
    }
    cards = explode_records(pages.withColumnRenamed("url", "page_url"), "cards")
    return cards.withColumns(
        {name: null_to_empty(field) for name, field in fields.items()}
    )


def mentions(keyword: str) -> Column:
    """Return whether a posting's title or description contains the keyword, ignoring case."""
    return contains_keyword("title", keyword) | contains_keyword("description", keyword)


def matches_search(
    location_pattern: str | None, contract_pattern: str | None
) -> Column:
    """Return whether a cleaned posting matches both patterns. An omitted pattern matches everything."""
    return matches_pattern("location", location_pattern) & matches_pattern(
        "contract_type", contract_pattern
    )


def clean_postings(postings: DataFrame) -> DataFrame:
    """Fill null fields, keep only ISO-formatted dates and valid URLs, and add ``contract_type``."""
    return postings.withColumns(
        {
            "title": null_to_empty("title"),
            "company": null_to_empty("company"),
            "location": location_or_unknown(),
            "date_posted": iso_date_text("date_posted"),
            "apply_url": valid_url_or_null("apply_url"),
            "description": null_to_empty("description"),
            "contract_type": contract_type("description"),
        }
    )


def location_or_unknown() -> Column:
    """Return the location, or ``Unknown`` if it is null. Empty strings are preserved."""
    return F.coalesce("location", F.lit(UNKNOWN))


def count_jobs(jobs: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Count ``jobs`` per ``label`` in the location and contract type dimensions, with each rank as ``place``."""
    labels = jobs.unpivot(
        list(order_by), ["location", "contract_type"], "dimension", "label"
    )
    ranked = with_row_number(
        value_counts(labels, ["dimension", "label"], order_by),
        ["dimension"],
        frequency_desc(),
    )
    return ranked.select("dimension", "label", F.col("count").alias("jobs"), "place")
