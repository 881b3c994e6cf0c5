"""Follow next-page links through a table of stored pages.

Unlike a crawler, which visits one page at a time, this traverses all chains at once using an edge list of page IDs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.html import Attribute, Fields
from crawlframe.functions.markup import Element
from crawlframe.functions.urls import resolve_base_url, resolve_url
from crawlframe.operators.chains import walk_chains
from crawlframe.operators.dedup import keep_last
from crawlframe.operators.joins import lookup
from crawlframe.operators.numbering import HASH_BITS, SurrogateKeyMapper
from crawlframe.operators.pages import is_ok, parse_latest_fetches, page_key
from crawlframe.sources.checkpoints import checkpoint, release_checkpoints

NEXT_LINK = Attribute("href", Element("li", "next"), Element("a"))

# The order in which a crawler encounters records on paginated sites.
CRAWL_ORDER = ("start_id", "page_no", "pos")


def parse_linked_pages(
    fetches: DataFrame,
    fields: Fields | None = None,
    should_parse: Column | None = None,
    base_url: str | None = None,
) -> DataFrame:
    """Run ``parse_latest_fetches`` and add ``next_url``, resolved against ``base_url`` or else the page URL."""
    pages = parse_latest_fetches(
        fetches, {**(fields or {}), "next_url": NEXT_LINK}, should_parse
    )
    return pages.withColumn(
        "next_url", resolve_url(resolve_base_url(base_url, "url"), "next_url")
    )


def crawl(
    fetches: DataFrame, seeds: DataFrame, fields: Fields, base_url: str | None = None
) -> DataFrame:
    """Return the pages reachable from each seed, extracting ``fields`` in the same pass as the links.

    A chain stops before any page whose status isn't 200.
    """
    return follow_chains(
        checkpoint(
            parse_linked_pages(fetches, fields, base_url=base_url).filter(is_ok())
        ),
        seeds,
    )


def follow_chains(
    pages: DataFrame, seeds: DataFrame, hash_bits: int = HASH_BITS
) -> DataFrame:
    """Return one row per seed and page in its chain, with the columns of both and a 1-based ``page_no``.

    ``pages`` has one row per ``url`` with its ``next_url``, and is read several times. ``seeds`` has the ``url`` of
    each first page, plus columns that identify the seed. A chain ends after a page with no next link, or before a
    URL that is missing from ``pages`` or was already visited from the same seed.
    """
    site_cols = page_key(pages)[:-1]

    def natural_key(url_col: str) -> Column:
        return F.concat_ws(" ", *site_cols, url_col)

    linked = pages.filter(F.col("next_url").isNotNull())
    key_dfs = (
        df.select(natural_key(url_col))
        for df, url_col in ((pages, "url"), (linked, "next_url"), (seeds, "url"))
    )
    key_mapper = SurrogateKeyMapper(reduce(DataFrame.union, key_dfs), hash_bits)

    def with_page_id(df: DataFrame) -> DataFrame:
        return key_mapper.add(df, "page", natural_key("url"))

    links = key_mapper.add(
        with_page_id(linked), "target", natural_key("next_url")
    ).select("page", "target")
    visits = walk_chains(with_page_id(seeds).drop(*site_cols, "url"), links)
    chains = lookup(visits, with_page_id(pages), ["page"], "inner")
    return chains.select(*seeds.columns, "page_no", *pages.drop(*seeds.columns).columns)


def chain_endings(chains: DataFrame, pages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each seed's chain length and stop reason: ``complete``, ``missing``, ``failed`` or ``cycle``.

    ``chains`` is the output of ``follow_chains`` for ``seeds`` and the rows of ``pages`` with ``status`` 200.
    """
    seed_keys = [name for name in seeds.columns if name != "url"]
    visits = chains.select(
        *seed_keys, "page_no", F.col("url").alias("last_url"), "next_url"
    )
    last_pages = keep_last(visits, seed_keys, ["page_no"])
    stop_url = F.when(F.col("last_url").isNull(), F.col("url")).otherwise(
        F.col("next_url")
    )
    stops = seeds.join(last_pages, seed_keys, "left").withColumn("url", stop_url)
    statuses = pages.select(
        *page_key(pages), "status", F.lit(True).alias("was_fetched")
    )
    stop_reason = (
        F.when(F.col("url").isNull(), "complete")
        .when(F.col("was_fetched").isNull(), "missing")
        .when(is_ok(), "cycle")
        .otherwise("failed")
    )
    return lookup(stops, statuses, page_key(pages)).select(
        *seed_keys,
        F.coalesce("page_no", F.lit(0)).alias("pages"),
        "last_url",
        stop_reason.alias("ending"),
        F.col("url").alias("stop_url"),
        F.when(~is_ok(), F.col("status")).alias("stop_status"),
    )


def build_chain_steps(pages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Combine chains and their stop reasons into one checkpoint, with a row per seed and ``page_no``.

    Pages in a chain have the ``outcome`` ``visited``. An extra terminal row has the stop reason as its outcome, the
    ``url`` and ``status`` that stopped the chain, and the previous page as ``last_url``.
    """
    seed_keys = [name for name in seeds.columns if name != "url"]
    chains = checkpoint(follow_chains(pages.filter(is_ok()), seeds))
    visited = chains.select(
        *seed_keys,
        "page_no",
        "url",
        "status",
        "next_url",
        F.lit("visited").alias("outcome"),
    )
    rename_map = {
        "pages": "page_no",
        "ending": "outcome",
        "stop_url": "url",
        "stop_status": "status",
    }
    terminal_steps = (
        chain_endings(chains, pages, seeds)
        .withColumn("pages", F.col("pages") + 1)
        .withColumnsRenamed(rename_map)
    )
    steps = checkpoint(visited.unionByName(terminal_steps, allowMissingColumns=True))
    release_checkpoints(chains)
    return steps
