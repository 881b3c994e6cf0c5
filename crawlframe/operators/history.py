"""Compare consecutive crawl runs and maintain price history incrementally."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.operators.joins import lookup
from crawlframe.operators.ordering import number_consecutive_runs
from crawlframe.sources.tables import LISTING_ORDER


def compare_runs(
    items: DataFrame,
    group_col: str,
    item_col: str,
    totals: Mapping[str, Column],
    changes: Mapping[str, Column],
) -> DataFrame:
    """Compare each ``run_id`` of a group with the group's previous run.

    ``items`` has one row per group, run and item. The result has one row per group and run, with:

    - ``items``, the item count, and the sum of each of ``totals`` over those items;
    - ``previous_run_id`` and ``previous_items``, null for a group's first run;
    - ``kept``, the number of items in both runs, and the sum of each of ``changes`` over those. These expressions
      can read the item's previous row from the ``before`` struct.

    Items are partitioned by item, so a large group is spread over all tasks. The windows hold one row per run.
    """
    item_window = Window.partitionBy(group_col, item_col).orderBy("run_id")
    group_window = Window.partitionBy(group_col).orderBy("run_id")
    values = F.struct(
        *(name for name in items.columns if name not in (group_col, item_col))
    )
    by_last_seen = (
        items.withColumn("before", F.lag(values).over(item_window))
        .groupBy(group_col, "run_id", F.col("before.run_id").alias("last_seen"))
        .agg(
            F.count("*").alias("kept"),
            *(F.sum(expr).alias(name) for name, expr in {**totals, **changes}.items()),
        )
    )
    runs = by_last_seen.groupBy(group_col, "run_id").agg(
        F.sum("kept").alias("items"),
        *(F.sum(name).alias(name) for name in totals),
        F.max_by(F.struct("last_seen", "kept", *changes), "last_seen").alias("latest"),
    )
    in_previous_run = F.col("latest.last_seen") == F.col("previous_run_id")
    return (
        runs.withColumn("previous_run_id", F.lag("run_id").over(group_window))
        .withColumn("previous_items", F.lag("items").over(group_window))
        .withColumns(
            {
                name: F.when(in_previous_run, F.col("latest")[name]).otherwise(0)
                for name in ("kept", *changes)
            }
        )
        .drop("latest")
    )


def find_resume_points(periods: DataFrame, sightings: DataFrame) -> DataFrame:
    """Find where to start recomputing the history in ``periods`` for each book with new sightings.

    ``settled`` is the book's last period, if any, whose sightings all precede both the new ones and those of the next
    period, so only its end can change. Later periods must be recomputed from the sightings since ``reopened_at``.
    """
    books = sightings.groupBy("detail_url").agg(F.min("scraped_at").alias("since"))
    period = F.struct(
        "version_no",
        "price",
        "previous_price",
        "valid_from",
        "valid_to",
        "last_seen",
        "sightings",
    )
    affected_periods = lookup(periods, books, ["detail_url"], "inner")
    history_summary = affected_periods.groupBy("detail_url").agg(
        F.max(F.when(F.col("last_seen") < F.least("since", "valid_to"), period)).alias(
            "settled"
        ),
        F.min("valid_from").alias("first_seen"),
    )
    stale_from = F.when(F.col("settled").isNull(), F.col("first_seen")).otherwise(
        F.col("settled.valid_to")
    )
    reopened_at = F.least("since", stale_from).alias("reopened_at")
    return books.join(history_summary, "detail_url", "left").select(
        "detail_url", "settled", reopened_at
    )


def continued_periods(books: DataFrame, sightings: DataFrame) -> DataFrame:
    """Recompute price periods from the points given by ``find_resume_points``. Earlier sightings may be omitted."""
    resume_points = books.select("detail_url", "reopened_at")
    to_reprocess = lookup(sightings, resume_points, ["detail_url"], "inner").filter(
        F.col("scraped_at") >= F.col("reopened_at")
    )
    sighting_spans = to_reprocess.withColumns(
        {"last_seen": F.col("scraped_at"), "sightings": F.lit(1)}
    )
    settled_periods = books.filter(F.col("settled").isNotNull()).select(
        "detail_url", "settled.*"
    )
    settled_spans = settled_periods.withColumns(
        {"scraped_at": F.col("valid_from"), "listing_id": F.lit(0)}
    )
    columns = ("detail_url", *LISTING_ORDER, "price", "last_seen", "sightings")
    periods = _build_price_periods(
        sighting_spans.select(*columns).union(settled_spans.select(*columns))
    )
    updates = {
        "version_no": F.col("version_no")
        + F.zeroifnull(F.col("settled.version_no") - 1),
        "previous_price": F.coalesce("previous_price", "settled.previous_price"),
    }
    return (
        lookup(periods, books, ["detail_url"])
        .withColumns(updates)
        .select(*periods.columns)
    )


def _build_price_periods(spans: DataFrame) -> DataFrame:
    """Collapse a book's consecutive sightings at one price into a period with its validity range and previous price.

    Each row of ``spans`` represents a count of ``sightings`` from ``scraped_at`` to ``last_seen``. Adjacent periods are
    matched by version number, so even a book with a very long history is never sorted in a single task.
    """
    periods = (
        number_consecutive_runs(
            spans, ["detail_url"], LISTING_ORDER, "price", "version_no"
        )
        .groupBy("detail_url", F.col("version_no").cast("int").alias("version_no"))
        .agg(
            F.min("price").alias("price"),
            F.min("scraped_at").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
        )
    )
    # Replicate each period to its own version number and the two adjacent ones.
    replicated = periods.withColumn("distance", F.explode(F.lit([-1, 0, 1])))

    def get_at_offset(offset: int, name: str) -> Column:
        return F.max(F.when(F.col("distance") == offset, F.col(name)))

    return (
        replicated.groupBy(
            "detail_url", (F.col("version_no") - F.col("distance")).alias("version_no")
        )
        .agg(
            get_at_offset(0, "price").alias("price"),
            get_at_offset(-1, "price").alias("previous_price"),
            get_at_offset(0, "valid_from").alias("valid_from"),
            get_at_offset(1, "valid_from").alias("valid_to"),
            get_at_offset(0, "last_seen").alias("last_seen"),
            get_at_offset(0, "sightings").alias("sightings"),
        )
        .filter(F.col("sightings").isNotNull())
    )
