"""Ingestion of stored search API responses into tables. Redelivered responses are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators import responses
from crawlframe.operators.dedup import drop_redelivered, keep_first
from crawlframe.operators.responses import RECORDS_KEY
from crawlframe.operators.search_ranks import compute_rank_movements
from crawlframe.reporting import report
from crawlframe.session import run_concurrently
from crawlframe.sources.checkpoints import (
    checkpoint,
    checkpoint_measuring,
    release_checkpoints,
)
from crawlframe.sources.files import write_csv, write_json, write_lines
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.tables import has_few_splits, read_table, spread

_RECORD_ORDER = ("received_at", "response_id", "pos")


def api_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    key: str = RECORDS_KEY,
) -> DataFrame:
    """Write the records under ``key`` from all responses, and return the first record for each title.

    All records are written to ``records_csv``, with one column per distinct key, and to ``records_json``. Responses
    that fail validation are written unchanged to ``rejects``.
    """
    output = resolve_output_folder(spark, output_dir, "api_ingest")
    parsed = checkpoint(
        responses.records(
            _read_validated_responses(spark, data_dir, key), with_rejects=True
        )
    )
    records = parsed.filter(~responses.is_rejected())
    saved_count, rejected_count, _ = run_concurrently(
        spark,
        lambda: write_lines(records.select("record"), output, "records_json"),
        lambda: write_json(responses.rejects(parsed), output, "rejects"),
        lambda: write_csv(responses.pivot_fields(records), output, "records_csv"),
    )
    report(f"{saved_count} records saved; {rejected_count} responses set aside.")
    return keep_first(
        responses.summarise_records(records), ["title"], _RECORD_ORDER
    ).drop("received_at")


def api_records(
    spark: SparkSession, data_dir: str, *, key: str = RECORDS_KEY
) -> DataFrame:
    """Return all records in long format, one row per field, so the schema doesn't have to be known in advance."""
    return responses.explode_fields(_records(spark, data_dir, key)).drop("received_at")


def api_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    key: str = RECORDS_KEY,
) -> DataFrame:
    """Return the rejected responses with their raw body and rejection reason, and write them as JSON."""
    validated = responses.validate_responses(
        read_table(spark, data_dir, "api_responses"), key
    )
    # Deduplicate after filtering, so only the few rejected bodies are shuffled.
    rejects = checkpoint(responses.rejects(validated).distinct())
    write_json(
        rejects, resolve_output_folder(spark, output_dir, "api_rejects"), "rejects"
    )
    return rejects


def api_field_profile(
    spark: SparkSession, data_dir: str, *, key: str = RECORDS_KEY
) -> DataFrame:
    """Profile each field and JSON type: record count, share of all records, and first and last time seen."""
    key_types = F.map_entries(
        F.transform_values("fields", lambda _, value: value["json_type"])
    )
    # Append a null sentinel to every record, including empty ones, to count records in the same pass.
    df = _records(spark, data_dir, key).select(
        "received_at", F.inline(F.concat(key_types, F.array(F.lit(None))))
    )
    counts = df.groupBy(
        F.col("key").alias("field"), F.col("value").alias("json_type")
    ).agg(
        F.count("*").alias("records"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    counts, total = checkpoint_measuring(
        counts, F.max(F.when(F.isnull("field"), F.col("records")))
    )
    share = F.col("records") / (total or 1)
    profile = counts.filter(F.isnotnull("field"))
    return profile.select(
        "field", "json_type", "records", share.alias("share"), "first_seen", "last_seen"
    )


def search_rank_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    key: str = RECORDS_KEY,
) -> DataFrame:
    """Report each title's rank per search term, and which titles entered, moved or dropped out.

    A response counts as a search if it has a term and an array under ``key``, even an empty one, so a failed request
    doesn't make every title drop out. The report is written as CSV to the ``search_ranks`` directory.
    """
    validated = _read_validated_responses(spark, data_dir, key).filter(
        F.col("search_term").isNotNull()
    )
    searches = checkpoint(
        validated.select(
            "search_term",
            "received_at",
            "response_id",
            responses.extract_titles().alias("titles"),
        )
    )
    movements = compute_rank_movements(searches.filter(F.col("titles").isNotNull()))
    counts = (
        F.count_if(F.col("movement").isin(*labels))
        for labels in (["entered"], ["up", "down"], ["dropped"])
    )
    ranks, (entered, moved, dropped) = checkpoint_measuring(
        movements, F.struct(*counts)
    )
    release_checkpoints(searches)
    sorted_ranks = ranks.orderBy(
        "search_term", F.asc_nulls_last("latest_rank"), "title"
    )
    write_csv(
        sorted_ranks,
        resolve_output_folder(spark, output_dir, "search_rank_report"),
        "search_ranks",
    )
    report(f"{entered} titles entered, {moved} moved and {dropped} dropped out.")
    return ranks


def _read_validated_responses(
    spark: SparkSession, data_dir: str, key: str
) -> DataFrame:
    raw_responses = read_table(spark, data_dir, "api_responses")
    if has_few_splits(raw_responses):
        # Small inputs are repartitioned anyway, so deduplicate in the same shuffle.
        return responses.validate_responses(
            spread(raw_responses, "response_id").dropDuplicates(["response_id"]), key
        )
    return responses.validate_responses(
        drop_redelivered(raw_responses, "response_id"), key
    )


def _records(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return responses.records(_read_validated_responses(spark, data_dir, key))
