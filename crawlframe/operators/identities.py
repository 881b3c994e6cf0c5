"""Entity resolution for authors by name and URL.

Quotes have the same author if they share a name (ignoring case and surrounding whitespace) or a URL, directly or
transitively. Quotes are first aggregated into *bylines*, distinct (name, URL) pairs, so the graph doesn't need a row
per quote and frequently quoted authors don't become hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.text import is_non_empty, lower_case, strip
from crawlframe.operators.graph import connected_components, build_undirected_graph
from crawlframe.operators.joins import lookup
from crawlframe.operators.statistics import value_counts
from crawlframe.sources.checkpoints import checkpoint, release_checkpoints
from crawlframe.sources.tables import QUOTE_ORDER

_BYLINE_COLUMNS = ["author_name", "author_url"]


def resolve_authors(quotes: DataFrame) -> DataFrame:
    """Return each byline with its quote ``count``, ``first_seen`` position and ``author_id``.

    The ID is the ``quote_id`` of the author's first quote in crawl order. Bylines with neither a name nor a URL are
    dropped.
    """
    name_key = F.concat(F.lit("name "), _normalised_name())
    url_key = F.when(is_non_empty("author_url"), F.concat(F.lit("url "), "author_url"))
    edge_cols = {
        "src": F.coalesce(name_key, url_key),
        "dst": F.coalesce(url_key, name_key),
    }
    bylines = checkpoint(
        value_counts(quotes, _BYLINE_COLUMNS, QUOTE_ORDER)
        .withColumns(edge_cols)
        .dropna(subset="src")
    )
    components = connected_components(
        build_undirected_graph(bylines.select(*edge_cols))
    ).select(F.col("id").alias("src"), "component")
    with_components = checkpoint(lookup(bylines, components, ["src"]).drop(*edge_cols))
    author_ids = with_components.groupBy("component").agg(
        F.min("first_seen")["quote_id"].alias("author_id")
    )
    resolved = checkpoint(
        lookup(with_components, author_ids, ["component"]).drop("component")
    )
    release_checkpoints(bylines, with_components)
    return resolved


def assign_author_ids(quotes: DataFrame, bylines: DataFrame) -> DataFrame:
    """Map each ``quote_id`` to its ``author_id``, or to null if the quote has neither an author name nor a URL."""
    attributed = lookup(
        quotes.select("quote_id", *_BYLINE_COLUMNS),
        bylines.select(*_BYLINE_COLUMNS, "author_id"),
        _BYLINE_COLUMNS,
    )
    return attributed.select("quote_id", "author_id")


def build_author_directory(bylines: DataFrame, cache: DataFrame) -> DataFrame:
    """Return each author's canonical name, details and counts of ``spellings``, ``urls`` and ``quotes``.

    The canonical ``author_name`` is the most frequent spelling, with ties broken by first occurrence. ``details``
    comes from ``details_url``, the author's first URL with at least one non-empty field in the cache.
    """

    def count_variants(name: str, value: Column) -> DataFrame:
        aggregates = F.sum("count").alias("count"), F.min("first_seen").alias(
            "first_seen"
        )
        return bylines.groupBy("author_id", value.alias(name)).agg(*aggregates)

    spellings = count_variants(
        "author_name", F.when(_normalised_name().isNotNull(), F.col("author_name"))
    )
    spelling_order = F.struct(F.isnull("author_name"), -F.col("count"), "first_seen")
    name_summary = spellings.groupBy("author_id").agg(
        F.min_by("author_name", spelling_order).alias("author_name"),
        F.count("author_name").alias("spellings"),
        F.sum("count").alias("quotes"),
    )
    author_urls = count_variants("author_url", F.col("author_url")).filter(
        is_non_empty("author_url")
    )
    fields = (F.col("details")[name] for name in cache.schema["details"].dataType.names)
    first_seen_with_details = F.when(
        F.concat_ws("", *fields) != "", F.col("first_seen")
    )
    url_summary = (
        lookup(author_urls, cache.select("author_url", "details"), ["author_url"])
        .groupBy("author_id")
        .agg(
            F.count("*").alias("urls"),
            F.min_by(F.struct("author_url", "details"), first_seen_with_details).alias(
                "best"
            ),
        )
    )
    return name_summary.join(url_summary, "author_id", "left").select(
        "author_id",
        "author_name",
        "spellings",
        F.zeroifnull("urls").alias("urls"),
        "quotes",
        F.col("best.author_url").alias("details_url"),
        "best.details",
    )


def _normalised_name() -> Column:
    return F.nullif(lower_case(strip("author_name")), F.lit(""))
