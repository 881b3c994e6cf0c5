"""Streaming ingestion of search API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators import responses
from crawlframe.operators.dedup import drop_redelivered
from crawlframe.session import run_concurrently
from crawlframe.sources.checkpoints import checkpoint, release_checkpoints
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.keyed_table import KeyedTable
from crawlframe.sources.tables import stream_table
from crawlframe.streaming.runner import for_each_batch

# Response IDs per range partition. IDs follow arrival order, so a batch touches only a few partitions.
_IDS_PER_RANGE = 1_000_000


class ResponseStore:
    """Output tables for ``records``, ``rejects`` and ``accepted`` responses, including those with no records.

    All are keyed by response ID, so redelivering or reprocessing a response is a no-op and no streaming state is
    needed.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        def open_table(name: str, columns_ddl: str, *extra_keys: str) -> KeyedTable:
            schema = f"response_id bigint, {columns_ddl}"
            id_range = F.floor(F.col("response_id") / _IDS_PER_RANGE)
            return KeyedTable(
                spark,
                f"{output_dir}/{name}",
                schema,
                ["response_id", *extra_keys],
                [id_range],
            )

        self.records = open_table(
            "records", "pos int, title string, record string", "pos"
        )
        self.rejects = open_table(
            "rejects", "search_term string, reason string, body string"
        )
        self.accepted = open_table(
            "accepted", "search_term string, received_at timestamp"
        )

    def add(self, batch: DataFrame, records_key: str) -> None:
        """Validate a batch of responses and route them to the output tables, parsing each body once."""
        validated = responses.validate_responses(
            drop_redelivered(batch, "response_id"), records_key
        )
        validated = checkpoint(
            validated.withColumn("body", F.when(responses.is_rejected(), F.col("body")))
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.records.insert_missing(
                responses.summarise_records(responses.records(validated))
            ),
            lambda: self.rejects.insert_missing(responses.rejects(validated)),
        )
        # Written last, so that a response is never marked as accepted before its records are committed.
        self.accepted.insert_missing(validated.filter(~responses.is_rejected()))
        release_checkpoints(validated)

    def account(self) -> DataFrame:
        """Return the ``outcome`` and ``records`` count of each stored response."""
        counts = (
            self.records.read([])
            .groupBy("response_id")
            .agg(F.count("*").alias("records"))
        )
        accepted, rejected = (
            table.read([]).withColumn("outcome", F.lit(outcome))
            for table, outcome in (
                (self.accepted, "accepted"),
                (self.rejects, "rejected"),
            )
        )
        return (
            accepted.union(rejected)
            .join(counts, "response_id", "left")
            .fillna({"records": 0})
        )


def stream_api_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    key: str = responses.RECORDS_KEY,
) -> DataFrame:
    """Route each incoming response to the records or rejects table exactly once, and return the outcomes."""
    output_path = resolve_output_folder(spark, output_dir, "stream_api_ingest")
    store = ResponseStore(spark, output_path)
    response_stream = stream_table(spark, data_dir, "api_responses")
    for_each_batch(
        response_stream, lambda batch: store.add(batch, key), output_path, "responses"
    )
    return store.account()
