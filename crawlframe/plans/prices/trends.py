"""Prices over time and across shops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.text import is_non_empty
from crawlframe.functions.times import utc_date
from crawlframe.functions.urls import extract_site_section
from crawlframe.operators.batches import split_into_batches
from crawlframe.operators.dedup import keep_last
from crawlframe.operators.history import (
    compare_runs,
    continued_periods,
    find_resume_points,
)
from crawlframe.sources.checkpoints import checkpoint_measuring, release_checkpoints
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.keyed_table import KeyedTable
from crawlframe.sources.tables import LISTING_ORDER, read_listings


class PriceHistory:
    """SCD Type 2 history of book prices. Observations are stored too, since a late-arriving one may split a period."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.sightings = KeyedTable(
            spark,
            f"{output_dir}/price_sightings",
            "detail_url string, listing_id bigint, scraped_at timestamp, price double, day date",
            ["detail_url", "listing_id"],
            divided_by=[extract_site_section("detail_url")],
        )
        self.periods = KeyedTable(
            spark,
            f"{output_dir}/price_history",
            "detail_url string, version_no int, price double, previous_price double, "
            "valid_from timestamp, valid_to timestamp, sightings bigint, last_seen timestamp",
            ["detail_url", "version_no"],
            divided_by=[extract_site_section("detail_url")],
        )

    def merge(self, listings: DataFrame) -> None:
        """Merge a batch of listings into the history. Idempotent, even after a partial failure.

        Each book's history resumes from its last period that the batch can't split. An in-order batch therefore needs
        no earlier observations, and a late-arriving one only those from the period it falls in onwards. Only the
        partitions for the batch's shops are read, and their files for earlier days are skipped. Adding observations
        never reduces the number of periods, so no deletes are needed.
        """
        observations = (
            listings.withColumn("day", utc_date("scraped_at"))
            .select(*self.sightings.schema.names)
            .dropna()
        )
        resume_points = find_resume_points(
            self.periods.read(touched_by=observations), observations
        )
        books, first_day = checkpoint_measuring(
            resume_points, F.min(utc_date("reopened_at"))
        )
        if first_day:
            # Observations stored with a null day could be from any date, so include them.
            is_recent = (F.col("day") >= first_day) | F.col("day").isNull()
            self.sightings.insert_missing(observations.distinct(), among=is_recent)
            self.periods.upsert(
                continued_periods(
                    books, self.sightings.read(touched_by=books).filter(is_recent)
                )
            )
        release_checkpoints(books)

    def read(self) -> DataFrame:
        """Return one row per book and price validity period."""
        return self.periods.read().drop("last_seen")


def price_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Merge the runs into the ``price_history`` table, with one row per book and price validity period."""
    history = PriceHistory(
        spark, resolve_output_folder(spark, output_dir, "price_history")
    )
    for batch in split_into_batches(read_listings(spark, data_dir), "run_id", batches):
        history.merge(batch)
    return history.read()


def catalogue_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books added, removed, repriced, sold out and restocked between consecutive crawls of each shop."""
    keys = ["shop", "run_id", "detail_url"]
    listings = read_listings(spark, data_dir).filter(F.col("detail_url").isNotNull())
    books = keep_last(
        listings.select(*keys, "price", "stock", *LISTING_ORDER), keys, LISTING_ORDER
    )
    change_conditions = {
        "repriced": F.col("price") != F.col("before.price"),
        "sold_out": (F.col("before.stock") > 0) & (F.col("stock") == 0),
        "restocked": (F.col("before.stock") == 0) & (F.col("stock") > 0),
    }
    change_flags = {
        name: F.when(condition, 1).otherwise(0)
        for name, condition in change_conditions.items()
    }
    runs = compare_runs(
        books.drop(*LISTING_ORDER), "shop", "detail_url", {}, change_flags
    )
    return runs.filter(F.col("previous_run_id").isNotNull()).select(
        "shop",
        "run_id",
        "previous_run_id",
        (F.col("items") - F.col("kept")).alias("added"),
        (F.col("previous_items") - F.col("kept")).alias("removed"),
        "kept",
        *change_conditions,
    )


def category_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's prices between consecutive runs.

    ``price_ratio`` covers only books present in both runs, so a change in product mix doesn't look like inflation.
    """
    listings = read_listings(spark, data_dir).select(
        "run_id", "detail_url", "category", "price", *LISTING_ORDER
    )
    books = keep_last(listings.dropna(), ["run_id", "detail_url"], LISTING_ORDER).drop(
        *LISTING_ORDER
    )
    matched_prices = {
        "price_now": F.col("price"),
        "price_before": F.col("before.price"),
    }
    return compare_runs(
        books, "category", "detail_url", {"all_prices": F.col("price")}, matched_prices
    ).select(
        "category",
        "run_id",
        F.col("items").alias("books"),
        (F.col("all_prices") / F.col("items")).alias("mean_price"),
        "previous_run_id",
        F.col("kept").alias("matched"),
        F.try_divide("price_now", "price_before").alias("price_ratio"),
    )


def cross_shop_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest prices of each title listed by multiple shops, and identify the cheapest shop."""
    listings = read_listings(spark, data_dir).filter(
        is_non_empty("title") & F.col("price").isNotNull()
    )
    offers = keep_last(
        listings.select("title", "shop", "price", *LISTING_ORDER),
        ["title", "shop"],
        LISTING_ORDER,
    )
    title_stats = offers.groupBy("title").agg(
        F.count("*").alias("shops"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
        F.min_by("shop", F.struct("price", "shop")).alias("cheapest_shop"),
    )
    return title_stats.filter(F.col("shops") > 1)
