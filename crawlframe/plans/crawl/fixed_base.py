"""Emulate a scraper that resolves every link against a fixed base URL instead of the page it appears on."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.html import Fields
from crawlframe.functions.urls import resolve_base_url, resolve_url
from crawlframe.operators import postings, quotes, shop_pages
from crawlframe.operators.base_links import follow_chains_from_bases
from crawlframe.operators.joins import lookup
from crawlframe.operators.pages import any_status, parse_current_pages, is_ok
from crawlframe.operators.pagination import CRAWL_ORDER, NEXT_LINK, follow_chains
from crawlframe.session import run_concurrently
from crawlframe.sources.checkpoints import checkpoint
from crawlframe.sources.files import save_and_reload
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.tables import read_fetches, read_table


class _SiteConfig(NamedTuple):
    """Parsing configuration for one kind of site, including the record fields that hold the label and raw link."""

    fields: Fields
    readable: Callable[[], Column]
    records: Callable[[DataFrame, str], DataFrame]
    columns: tuple[str, ...]
    label: str
    href: str


_SITE_CONFIGS = {
    "books": _SiteConfig(
        shop_pages.CARDS,
        is_ok,
        shop_pages.product_cards,
        shop_pages.CARD_COLUMNS,
        "title",
        "href",
    ),
    "jobs": _SiteConfig(
        postings.JOB_CARDS,
        is_ok,
        postings.raw_postings,
        postings.RAW_COLUMNS,
        "title",
        "apply_url",
    ),
    "quotes": _SiteConfig(
        quotes.QUOTE_BLOCKS,
        any_status,
        quotes.page_quotes,
        quotes.QUOTE_COLUMNS,
        "author_name",
        "author_url",
    ),
}


def base_url_crawl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    base_url: str | None = None
) -> DataFrame:
    """Crawl every site with links resolved against ``base_url`` (default: each start URL), and save the records.

    Full records are written to the tables ``books``, ``jobs`` and ``quotes``. The result has each record's label and
    link, and a ``differs`` flag for links that would resolve differently against their own page URL.
    """
    output = resolve_output_folder(spark, output_dir, "base_url_crawl")

    def parse_pages(kind: str) -> DataFrame:
        fields = {**_SITE_CONFIGS[kind].fields, "next_href": NEXT_LINK}
        return checkpoint(
            parse_current_pages(
                read_fetches(spark, data_dir, kind),
                fields,
                _SITE_CONFIGS[kind].readable(),
            )
        )

    pages = dict(
        zip(
            _SITE_CONFIGS,
            run_concurrently(
                spark, *(partial(parse_pages, kind) for kind in _SITE_CONFIGS)
            ),
        )
    )
    links = (
        df.select(F.lit(kind).alias("kind"), "url", "next_href")
        for kind, df in pages.items()
    )
    links = reduce(DataFrame.union, links)
    starts = read_table(spark, data_dir, "crawl_starts").withColumn(
        "base", resolve_base_url(base_url, "url")
    )
    if base_url:
        chains = follow_chains(
            links.withColumn("next_url", resolve_url(F.lit(base_url), "next_href")),
            starts,
        )
    else:
        chains = follow_chains_from_bases(links, starts)
    visits = checkpoint(chains.select(*starts.columns, "page_no"))

    def save_records(kind: str) -> DataFrame:
        config, (array_col,) = _SITE_CONFIGS[kind], _SITE_CONFIGS[kind].fields
        visited = lookup(
            visits.filter(F.col("kind") == kind), pages[kind], ["url"], "inner"
        )
        with_hrefs = visited.withColumn(
            array_col,
            F.transform(array_col, lambda x: x.withField("raw", x[config.href])),
        )
        link = resolve_url("base", "raw")
        differs = ~link.eqNullSafe(resolve_url("page_url", "raw"))
        columns = (
            *CRAWL_ORDER,
            "page_url",
            *config.columns,
            link.alias("link"),
            differs.alias("differs"),
        )
        records = save_and_reload(
            config.records(with_hrefs, "base").select(*columns), output, kind
        )
        label = F.col(config.label).alias("label")
        return records.select(
            *CRAWL_ORDER,
            F.lit(kind).alias("kind"),
            "page_url",
            label,
            "link",
            "differs"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(save_records, kind) for kind in _SITE_CONFIGS)
        ),
    )
