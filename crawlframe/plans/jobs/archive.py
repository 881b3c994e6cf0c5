"""Persist job postings across runs."""

import re
from collections import defaultdict
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators.joins import lookup
from crawlframe.operators.postings import JOB_KEY, RAW_COLUMNS
from crawlframe.session import run_concurrently
from crawlframe.sources.files import read_json, write_json
from crawlframe.sources.folders import (
    list_folder,
    resolve_output_folder,
    format_run_stamp,
)
from crawlframe.sources.keyed_table import KeyedTable
from crawlframe.sources.tables import POSTING_ORDER, read_table

_FIRST_POSTING_COLUMNS = ("date_posted", "apply_url", "description")
_RUN_FOLDER = re.compile(r"jobs_(\d+_\d{6}|unknown)")


class JobRegistry:
    """Persistent table of all jobs seen so far, with each job's first posting and its posting count per run."""

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = (
            "title string, company string, location string, last_seen timestamp, per_run map<bigint, bigint>, "
            "first struct<scraped_at: timestamp, posting_id: bigint, "
            "date_posted: string, apply_url: string, description: string>"
        )
        self.table = KeyedTable(spark, f"{output_dir}/job_register", schema, JOB_KEY)

    def merge_run(self, postings: DataFrame, run_id: int) -> None:
        """Upsert the jobs from one run.

        Counts are stored per run, so the merge is idempotent and can be rerun to pick up late-arriving postings.
        """
        updates = (
            postings.filter(F.col("run_id") == run_id)
            .groupBy(*JOB_KEY)
            .agg(
                F.max("scraped_at").alias("last_seen"),
                F.create_map(
                    F.lit(run_id).cast("bigint"), F.count_distinct("posting_id")
                ).alias("per_run"),
                F.min(F.struct(*POSTING_ORDER, *_FIRST_POSTING_COLUMNS)).alias("first"),
            )
        )
        stored_state = F.struct("last_seen", "per_run", "first").alias("stored")
        existing = self.table.read(touched_by=updates).select(*JOB_KEY, stored_state)
        merged_counts = F.map_zip_with(
            "per_run", "stored.per_run", lambda _, new, old: F.greatest(new, old)
        )
        merged_columns = {
            "last_seen": F.greatest("last_seen", "stored.last_seen"),
            "per_run": F.coalesce(merged_counts, "per_run"),
            "first": F.least("first", "stored.first"),
        }
        self.table.upsert(
            lookup(updates, existing, JOB_KEY).withColumns(merged_columns)
        )

    def read(self) -> DataFrame:
        """Return each job's first posting, first-seen and last-seen timestamps, and posting and run counts."""
        posting_count = F.aggregate(
            F.map_values("per_run"),
            F.lit(0).cast("bigint"),
            lambda acc, count: acc + count,
        )
        return self.table.read().select(
            "first.posting_id",
            *JOB_KEY,
            *(f"first.{name}" for name in _FIRST_POSTING_COLUMNS),
            F.col("first.scraped_at").alias("first_seen"),
            "last_seen",
            posting_count.alias("sightings"),
            F.size("per_run").cast("bigint").alias("runs"),
        )


def job_posting_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert postings into the table ``job_register`` one run at a time, deduplicating jobs across runs."""
    postings = read_table(spark, data_dir, "job_postings")
    registry = JobRegistry(
        spark, resolve_output_folder(spark, output_dir, "job_posting_upsert")
    )
    for (run_id,) in sorted(postings.select("run_id").distinct().collect()):
        registry.merge_run(postings, run_id)
    return registry.read()


def archive_runs(postings: DataFrame, runs: DataFrame, output_dir: str) -> None:
    """Save each run's postings as JSON in ``jobs_<timestamp>``, or in ``jobs_unknown`` if the run is not in ``runs``.

    Only the folders for these runs are overwritten. Each write scans only its own runs.
    """
    run_starts = postings.select("run_id").distinct().join(runs, "run_id", "left")
    run_ids_by_stamp = defaultdict(list)
    for run_id, ts in run_starts.select(
        "run_id", F.unix_seconds("started_at")
    ).collect():
        run_ids_by_stamp[
            (
                "unknown"
                if ts is None
                else format_run_stamp(datetime.fromtimestamp(ts, UTC))
            )
        ].append(run_id)

    def save_postings(stamp: str) -> None:
        run_postings = postings.filter(
            F.col("run_id").isin(run_ids_by_stamp[stamp])
        ).select("posting_id", *RAW_COLUMNS)
        write_json(run_postings, output_dir, f"jobs_{stamp}")

    run_concurrently(
        postings.sparkSession,
        *(partial(save_postings, stamp) for stamp in run_ids_by_stamp),
    )


def read_archive(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the postings of all archived runs, adding the source folder name as ``folder``."""
    folders = filter(_RUN_FOLDER.fullmatch, list_folder(spark, output_dir))
    schema = ", ".join(
        ["posting_id bigint", *(f"{name} string" for name in RAW_COLUMNS)]
    )
    postings = read_json(
        spark, [f"{output_dir}/{folder}" for folder in folders], schema
    )
    return postings.select(
        F.element_at(F.split("_metadata.file_path", "/"), -2).alias("folder"), "*"
    )


def stamped_run_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each run's postings in a timestamped folder, and return all archived runs as one DataFrame."""
    output = resolve_output_folder(spark, output_dir, "stamped_run_archive")
    archive_runs(
        read_table(spark, data_dir, "job_postings"),
        read_table(spark, data_dir, "crawl_runs"),
        output,
    )
    return read_archive(spark, output)
