"""Extract structured page data from a fetch log.

A URL may have been fetched many times. Its *current page* is its latest fetch, even if that fetch failed. Pages are
parsed map-side and deduplicated after field extraction, so the raw HTML isn't shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.html import Attribute, Each, Fields, extract_html_fields
from crawlframe.functions.markup import Element
from crawlframe.functions.urls import is_valid_url, resolve_url, site_root
from crawlframe.operators.dedup import keep_last
from crawlframe.sources.tables import FETCH_ORDER


def is_ok(status: str = "status") -> Column:
    """Return whether a fetch has HTTP status 200. Never null."""
    return F.col(status).eqNullSafe(200)


def is_error(status: str = "status") -> Column:
    """Return whether a fetch has a 4xx or 5xx status. Null if there was no response."""
    return F.col(status).between(400, 599)


def any_status() -> Column:
    """Match every fetch, for sites that serve complete pages with an error status."""
    return F.lit(True)


def page_key(pages: DataFrame) -> list[str]:
    """Return a page's key columns: ``url``, plus ``kind`` when several fetch logs are combined."""
    return ["kind", "url"] if "kind" in pages.columns else ["url"]


def with_fields(pages: DataFrame, fields: Fields) -> DataFrame:
    """Replace ``html`` with one column per extracted field."""
    other_cols = [name for name in pages.columns if name != "html"]
    return pages.select(
        *other_cols, extract_html_fields("html", fields).alias("_fields")
    ).select(*other_cols, "_fields.*")


def explode_records(pages: DataFrame, records: str) -> DataFrame:
    """Explode the struct array ``records`` into rows with a 1-based ``pos`` and one column per field."""
    other_cols = [name for name in pages.columns if name != records]
    exploded = pages.select(
        *other_cols, F.posexplode(records).alias("_index", "_record")
    )
    return exploded.select(*other_cols, (F.col("_index") + 1).alias("pos"), "_record.*")


def extract_records(pages: DataFrame, container: Element, fields: Fields) -> DataFrame:
    """Return one row per ``container`` element on each page, with ``fields`` extracted from it. Needs no shuffle."""
    return explode_records(
        with_fields(pages, {"_records": Each(container, fields)}), "_records"
    )


def parse_latest_fetches(
    fetches: DataFrame, fields: Fields, should_parse: Column | None = None
) -> DataFrame:
    """Return the latest fetch of each URL, with its HTML replaced by the extracted ``fields``.

    Pages that don't match ``should_parse`` (status 200 by default) are kept and treated as empty.
    """
    masked = fetches.withColumn(
        "html", F.when(is_ok() if should_parse is None else should_parse, F.col("html"))
    )
    parsed = with_fields(
        masked.select(*page_key(fetches), *FETCH_ORDER, "status", "html"), fields
    )
    return keep_last(parsed, page_key(fetches), FETCH_ORDER)


def parse_current_pages(
    fetches: DataFrame, fields: Fields, should_parse: Column | None = None
) -> DataFrame:
    """Return the page key and ``fields`` of each current page matching ``should_parse`` (status 200 by default)."""
    should_parse = is_ok() if should_parse is None else should_parse
    return (
        parse_latest_fetches(fetches, fields, should_parse)
        .filter(should_parse)
        .select(*page_key(fetches), *fields)
    )


def links(fetches: DataFrame) -> DataFrame:
    """Extract links from current pages, resolved against the page (``url``) and the site root (``root_url``)."""
    pages = parse_current_pages(
        fetches, {"links": Each(Element("a"), {"href": Attribute("href")})}
    )
    with_hrefs = pages.withColumn(
        "links", F.filter("links", lambda link: link["href"].isNotNull())
    )
    return (
        explode_records(with_hrefs.withColumnRenamed("url", "page_url"), "links")
        .withColumn("url", resolve_url("page_url", "href"))
        .withColumn("root_url", resolve_url(site_root("page_url"), "href"))
        .withColumn("is_valid", is_valid_url("url"))
    )


def summarise_url_statuses(fetches: DataFrame) -> DataFrame:
    """Return each URL's latest host and status, and whether it has ever succeeded or failed."""
    history = fetches.groupBy(*page_key(fetches)).agg(
        F.max_by(F.struct("host", "status"), F.struct(*FETCH_ORDER)).alias("current"),
        F.bool_or(is_ok()).alias("ever_ok"),
        F.bool_or(~is_ok()).alias("ever_failed"),
    )
    return history.select(*page_key(fetches), "current.*", "ever_ok", "ever_failed")
