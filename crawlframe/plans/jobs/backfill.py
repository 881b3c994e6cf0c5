"""Resumable, day-by-day backfill of job cards from the full fetch history."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.times import utc_date
from crawlframe.operators.ordering import top_n_rows
from crawlframe.operators.pages import is_ok, with_fields
from crawlframe.operators.postings import JOB_CARDS, RAW_COLUMNS, raw_postings
from crawlframe.reporting import report
from crawlframe.sources.checkpoints import checkpoint
from crawlframe.sources.folders import create_folder, resolve_output_folder
from crawlframe.sources.keyed_table import KeyedTable
from crawlframe.sources.tables import read_table, spread

_CARD_SCHEMA = f"fetch_id bigint, pos int, {', '.join(f'{name} string' for name in RAW_COLUMNS)}, fetch_day date"


class CardBackfill:
    """Backfill the table ``job_cards``, partitioned by ``fetch_day``, tracking progress in ``complete_days``.

    A day is marked complete, with its fetch count, only after its cards are written. A day is pending if it is not
    marked or has since received late-arriving fetches; processing it overwrites its partition.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.cards_path = f"{output_dir}/job_cards"
        self.ledger = KeyedTable(
            spark,
            f"{output_dir}/complete_days",
            "fetch_day date, fetches bigint",
            ["fetch_day"],
        )
        create_folder(spark, self.cards_path)

    def pending_days(self, fetches: DataFrame) -> DataFrame:
        """Return the ``fetch_day`` and ``fetches`` count of each pending day, without reading any HTML."""
        daily_counts = (
            _filter_successful(fetches)
            .groupBy("fetch_day")
            .agg(F.count_distinct("fetch_id").alias("fetches"))
        )
        return daily_counts.join(
            self.ledger.read(), ["fetch_day", "fetches"], "left_anti"
        )

    def advance(self, fetches: DataFrame, max_days: int) -> list[date]:
        """Process up to ``max_days`` of the earliest pending days, and return their dates."""
        batch = checkpoint(
            top_n_rows(self.pending_days(fetches), ["fetch_day"], max_days)
        )
        days = sorted(row.fetch_day for row in batch.collect())
        if not days:
            return days
        # Unlike the filter on the list of days, this range predicate is pushed down to the scan.
        start, end = (
            datetime.combine(day, time(), UTC)
            for day in (days[0], days[-1] + timedelta(days=1))
        )
        in_range = fetches.filter(
            (F.col("fetched_at") >= start) & (F.col("fetched_at") < end)
        )
        pages = spread(
            _filter_successful(in_range).filter(F.col("fetch_day").isin(days))
        )
        parsed = with_fields(
            pages.select("fetch_id", "fetch_day", "url", "html"), JOB_CARDS
        )
        cards = raw_postings(parsed.dropDuplicates(["fetch_id"])).drop("page_url")
        writer = cards.hint("rebalance", "fetch_day").write.partitionBy("fetch_day")
        writer.option("partitionOverwriteMode", "DYNAMIC").mode("overwrite").parquet(
            self.cards_path
        )
        self.ledger.upsert(batch)
        return days

    def read(self) -> DataFrame:
        """Return the cards for the days marked complete."""
        cards = self.spark.read.schema(_CARD_SCHEMA).parquet(self.cards_path)
        committed_cards = cards.join(self.ledger.read(), "fetch_day", "left_semi")
        return committed_cards.select("fetch_id", "pos", "fetch_day", *RAW_COLUMNS)


def resumable_card_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days_per_step: int = 64,
) -> DataFrame:
    """Extract job cards from every successful fetch, including superseded ones, into a table partitioned by day.

    The first batch covers a single day so that the job fails fast. Each batch rereads the stored progress table,
    exactly as a restarted job does.
    """
    output = resolve_output_folder(spark, output_dir, "resumable_card_backfill")
    fetches = read_table(spark, data_dir, "board_pages")
    backfill = CardBackfill(spark, output)
    batch_size = 1
    while days := backfill.advance(fetches, batch_size):
        report(f"Completed {len(days)} days from {days[0]} to {days[-1]}.")
        if len(days) < batch_size:
            break
        batch_size = days_per_step
    return backfill.read()


def _filter_successful(fetches: DataFrame) -> DataFrame:
    return fetches.filter(is_ok()).withColumn("fetch_day", utc_date("fetched_at"))
