"""Catalogue of currently listed books, updated incrementally as listing and detail pages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.urls import extract_site_section
from crawlframe.operators import shop_pages
from crawlframe.operators.dedup import keep_last
from crawlframe.operators.joins import lookup
from crawlframe.operators.pages import is_ok, parse_latest_fetches
from crawlframe.sources.checkpoints import checkpoint, release_checkpoints
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.keyed_table import KeyedTable
from crawlframe.sources.tables import FETCH_ORDER, spread, stream_table
from crawlframe.streaming.runner import for_each_batch

_MENTION_KEY = ["detail_url", "page_url"]
_CARD_SCHEMA = "card struct<fetched_at: timestamp, fetch_id: bigint, title: string, price: double, rating: int, stock: bigint>"


class LiveCatalogue:
    """An incrementally maintained join of the current product cards with the latest book detail pages.

    A new fetch of a listing page replaces its previous cards, and a failed fetch retracts all data from that page.
    ``pages`` stores the latest parsed version of each page, ``mentions`` the cards aggregated per page and book, and
    ``books`` the result. All are partitioned by shop. A batch recomputes only the books it lists, retracts or fetches.

    Out-of-order, late and duplicate fetches are supported. ``books`` is updated atomically, so after a failure it
    reflects either all of the batch or none of it, and replaying the batch completes the update.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        def open_table(name: str, keys: list[str], columns_ddl: str) -> KeyedTable:
            schema = ", ".join([*(f"{key} string" for key in keys), columns_ddl])
            return KeyedTable(
                spark,
                f"{output_dir}/{name}",
                schema,
                keys,
                [extract_site_section(keys[0])],
            )

        detail_ddl = (
            "fetched_at timestamp, status int, main_category string, stock bigint"
        )
        self.pages = open_table(
            "parsed_pages",
            ["url"],
            f"fetch_id bigint, {detail_ddl}, cards {shop_pages.CARDS_TYPE}",
        )
        self.mentions = open_table(
            "book_mentions", _MENTION_KEY, f"cards bigint, {_CARD_SCHEMA}"
        )
        self.books = open_table(
            "live_catalogue",
            ["detail_url"],
            f"cards bigint, page_url string, {_CARD_SCHEMA}, {detail_ddl}",
        )

    def add(self, fetches: DataFrame) -> None:
        """Update the catalogue from a batch of shop fetches."""
        parsed = shop_pages.book_details(
            parse_latest_fetches(
                spread(fetches), shop_pages.CARDS | shop_pages.BOOK_PAGE
            )
        )
        new_pages = checkpoint(parsed.to(self.pages.schema))
        versions = checkpoint(
            new_pages.union(_read_matching_rows(self.pages, new_pages.select("url")))
        )
        affected_keys = _extract_cards(versions).select(*_MENTION_KEY).distinct()
        mentions = checkpoint(
            affected_keys.join(
                _aggregate_mentions(keep_last(versions, ["url"], FETCH_ORDER)),
                _MENTION_KEY,
                "left",
            )
        )
        self.mentions.upsert(mentions)
        affected_urls = checkpoint(
            mentions.select("detail_url").union(new_pages.select("url")).distinct()
        )
        self.books.upsert(self._books(affected_urls, new_pages))
        # Merge pages last: a replayed batch needs the previous versions to determine which cards to retract.
        self.pages.merge(new_pages, FETCH_ORDER, keep_latest=True)
        release_checkpoints(new_pages, versions, mentions, affected_urls)

    def read(self) -> DataFrame:
        """Return each currently listed book with its ``cards`` count and its first card on the latest listing page.

        Category and stock come from the detail page if ``last_status`` is 200; stock falls back to the card's value.
        For all other books, the detail page still needs to be fetched.
        """
        listed_books = self.books.read().filter(F.col("cards") > 0)
        return listed_books.select(
            "detail_url",
            "cards",
            "page_url",
            "card.title",
            "card.price",
            "card.rating",
            F.when(is_ok(), F.nullif("main_category", F.lit(""))).alias("category"),
            F.coalesce(F.when(is_ok(), F.col("stock")), "card.stock").alias("stock"),
            F.col("status").alias("last_status"),
            F.col("fetched_at").alias("last_fetched_at"),
        )

    def _books(self, affected_urls: DataFrame, new_pages: DataFrame) -> DataFrame:
        """Recompute the affected books. Partial aggregation avoids skew when a book is listed on every page."""
        mentions = _read_matching_rows(self.mentions, affected_urls)
        urls = affected_urls.toDF("url")
        offers = mentions.groupBy("detail_url").agg(
            F.sum("cards").alias("cards"),
            F.max_by("page_url", "card").alias("page_url"),
            F.max("card").alias("card"),
        )
        detail_pages = keep_last(
            new_pages.union(_read_matching_rows(self.pages, urls)).drop("cards"),
            ["url"],
            FETCH_ORDER,
        )
        return offers.join(
            detail_pages.withColumnRenamed("url", "detail_url"), "detail_url", "left"
        )


def stream_live_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of currently listed books with their latest price and their detail page's category and stock."""
    output_path = resolve_output_folder(spark, output_dir, "stream_live_catalogue")
    catalogue = LiveCatalogue(spark, output_path)
    for_each_batch(
        stream_table(spark, data_dir, "shop_pages"),
        catalogue.add,
        output_path,
        "live_catalogue",
    )
    return catalogue.read()


def _read_matching_rows(table: KeyedTable, lookup_keys: DataFrame) -> DataFrame:
    return lookup(
        table.read(touched_by=lookup_keys),
        lookup_keys,
        lookup_keys.columns,
        "left_semi",
    )


def _extract_cards(pages: DataFrame) -> DataFrame:
    return shop_pages.product_cards(pages.select("url", *FETCH_ORDER, "cards")).filter(
        F.col("detail_url").isNotNull()
    )


def _aggregate_mentions(pages: DataFrame) -> DataFrame:
    card = F.struct(*FETCH_ORDER, "title", "price", "rating", "stock")
    return (
        _extract_cards(pages)
        .groupBy(*_MENTION_KEY)
        .agg(F.count("*").alias("cards"), F.min_by(card, "pos").alias("card"))
    )
