"""Streaming jobs over the raw shop fetch log."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlframe.functions.times import utc_date, utc_hour
from crawlframe.operators import shop_pages
from crawlframe.operators.joins import grid_join
from crawlframe.operators.pages import is_ok, with_fields
from crawlframe.sources.checkpoints import checkpoint_measuring, release_checkpoints
from crawlframe.sources.daily_log import DailyLog
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.tables import spread, stream_table
from crawlframe.streaming.runner import SummarySpec, for_each_batch, maintain_summary

_TOO_MANY_REQUESTS = 429

# The ``micros`` and ``hour`` columns are both in epoch microseconds.
_MICROS_PER_HOUR = 3_600_000_000


def stream_product_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the product cards of every successful fetch to the ``product_cards`` table."""
    output_path = resolve_output_folder(spark, output_dir, "stream_product_cards")
    fetches = stream_table(spark, data_dir, "shop_pages")
    card_log = DailyLog(
        spark,
        f"{output_path}/product_cards",
        _extract_cards(fetches).schema,
        ["fetch_id", "pos"],
        "fetch_day",
    )
    # Deduplicate after parsing to shuffle cards rather than full pages.
    for_each_batch(
        fetches,
        lambda batch: card_log.add(_extract_cards(spread(batch))),
        output_path,
        "product_cards",
    )
    return card_log.read().drop("fetch_day")


class CardEnrichment:
    """Interval join of each card with its detail page's fetches in the following hour, stored in ``enriched_cards``.

    Either side may arrive first or arbitrarily late, so both are retained indefinitely. Instead of streaming state,
    they are stored in a table partitioned by day and sorted by hour. A batch reads only the hours it has fetches in
    and the adjacent ones, however far apart they are, and can split a hot key across tasks.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        def open_log(name: str, columns_ddl: str, *extra_keys: str) -> DailyLog:
            schema = StructType.fromDDL(
                f"fetch_id bigint, {columns_ddl}, hour bigint, day date"
            )
            return DailyLog(
                spark,
                f"{output_dir}/{name}",
                schema,
                ["fetch_id", *extra_keys],
                "day",
                "hour",
            )

        self.fetches = open_log(
            "parsed_fetches",
            f"micros bigint, url string, main_category string, stock bigint, cards {shop_pages.CARDS_TYPE}",
        )
        self.enriched = open_log(
            "enriched_cards",
            "pos int, detail_fetch_id bigint, detail_url string, title string, price double, main_category string, "
            "stock bigint",
            "pos",
            "detail_fetch_id",
        )

    def add(self, batch: DataFrame) -> None:
        """Store the join results that involve a fetch in this batch. Adding a fetch is idempotent."""
        pages = with_fields(
            spread(_filter_successful(batch)), shop_pages.CARDS | shop_pages.BOOK_PAGE
        )
        time_columns = {
            "micros": F.unix_micros("fetched_at"),
            "hour": F.unix_micros(utc_hour("fetched_at")),
        }
        parsed = shop_pages.book_details(pages).withColumns(
            {**time_columns, "day": utc_date("fetched_at")}
        )
        deduplicated = parsed.to(self.fetches.schema).dropDuplicates(["fetch_id"])
        incoming, hours = checkpoint_measuring(deduplicated, F.collect_set("hour"))
        if hours:
            existing = self.fetches_around(hours).join(
                incoming, "fetch_id", "left_anti"
            )
            self.enriched.add(
                _matches(incoming, incoming.union(existing)).union(
                    _matches(existing, incoming)
                )
            )
            self.fetches.add(incoming)
        release_checkpoints(incoming)

    def fetches_around(self, hours: Iterable[int]) -> DataFrame:
        """Read the stored fetches for ``hours`` (hour starts in epoch microseconds) and the adjacent hours."""
        scan_hours = sorted(
            {
                hour + offset
                for hour in hours
                for offset in (-_MICROS_PER_HOUR, 0, _MICROS_PER_HOUR)
            }
        )
        scan_days = sorted({hour // (24 * _MICROS_PER_HOUR) for hour in scan_hours})
        return self.fetches.read().filter(
            F.unix_date("day").isin(scan_days) & F.col("hour").isin(scan_hours)
        )


def stream_card_detail_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich product cards with book detail pages from the same fetch stream."""
    output_path = resolve_output_folder(spark, output_dir, "stream_card_detail_join")
    enrichment = CardEnrichment(spark, output_path)
    for_each_batch(
        stream_table(spark, data_dir, "shop_pages"),
        enrichment.add,
        output_path,
        "enriched_cards",
    )
    return enrichment.enriched.read().drop("hour", "day")


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the ``fetch_health`` table of fetch and failure counts per host and UTC hour."""
    conditions = {
        "fetches": F.lit(True),
        "failed": ~is_ok(),
        "throttled": F.col("status").eqNullSafe(_TOO_MANY_REQUESTS),
        "unanswered": F.col("status").isNull(),
    }
    summary = SummarySpec(
        groups=["host", "hour_start"],
        day=utc_date("hour_start"),
        totals=dict.fromkeys(conditions, F.sum),
        derived={"failure_rate": F.col("failed") / F.col("fetches")},
    )
    hour = utc_hour("fetched_at")
    flags = (
        condition.cast("int").alias(name) for name, condition in conditions.items()
    )
    fetches = stream_table(spark, data_dir, "shop_pages").select(
        "fetch_id", "host", hour.alias("hour_start"), *flags
    )
    output_path = resolve_output_folder(spark, output_dir, "stream_fetch_health")
    return maintain_summary(fetches, "fetch_id", summary, output_path, "fetch_health")


def _extract_cards(fetches: DataFrame) -> DataFrame:
    cards = shop_pages.product_cards(
        with_fields(_filter_successful(fetches), shop_pages.CARDS)
    )
    columns = ("fetch_id", "pos", "page_url", "fetched_at", *shop_pages.CARD_COLUMNS)
    return cards.select(*columns, utc_date("fetched_at").alias("fetch_day"))


def _filter_successful(fetches: DataFrame) -> DataFrame:
    return fetches.filter(is_ok()).select("fetch_id", "url", "fetched_at", "html")


def _matches(listing_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Join on URL and hour bucket, so that a card is only compared with fetches in the same or the next hour."""
    time_columns = ("micros", "hour", "day")
    cards = shop_pages.product_cards(
        listing_pages.select("fetch_id", *time_columns, "url", "cards")
    ).select(
        "fetch_id",
        "pos",
        "title",
        "price",
        *time_columns,
        F.struct("detail_url", "hour").alias("slot"),
    )
    details = detail_pages.withColumn(
        "hour", F.explode(F.array(F.col("hour") - _MICROS_PER_HOUR, "hour"))
    ).select(
        F.col("fetch_id").alias("detail_fetch_id"),
        F.col("micros").alias("detail_micros"),
        "main_category",
        "stock",
        F.struct(F.col("url").alias("detail_url"), "hour").alias("slot"),
    )
    is_in_window = (F.col("detail_micros") - F.col("micros")).between(
        0, _MICROS_PER_HOUR
    )
    return (
        grid_join(cards, details, "slot")
        .filter(is_in_window)
        .withColumn("detail_url", F.col("slot.detail_url"))
    )
