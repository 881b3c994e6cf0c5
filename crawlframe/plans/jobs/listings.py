"""Filter, clean, deduplicate and count job postings across all runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.postings import contract_type
from crawlframe.functions.text import (
    contains_keyword,
    is_non_empty,
    lower_case,
    null_to_empty,
    strip,
)
from crawlframe.operators import postings
from crawlframe.operators.dedup import keep_first
from crawlframe.operators.ordering import top_n_rows
from crawlframe.operators.postings import JOB_KEY
from crawlframe.reporting import preview
from crawlframe.sources.checkpoints import checkpoint_measuring
from crawlframe.sources.tables import POSTING_ORDER, read_table

_PREVIEW_ROWS = 10


def job_keyword_filter(
    spark: SparkSession, data_dir: str, *, keyword: str = postings.KEYWORD
) -> DataFrame:
    """Return the postings whose title or description mentions a keyword, with a match flag for each field."""
    matches = read_table(spark, data_dir, "job_postings").filter(
        postings.mentions(keyword)
    )
    match_flags = (
        contains_keyword(name, keyword).alias(f"in_{name}")
        for name in ("title", "description")
    )
    return matches.select("posting_id", *JOB_KEY, "description", *match_flags)


def job_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each posting's date, validate its application URL and extract its contract type."""
    cleaned = postings.clean_postings(read_table(spark, data_dir, "job_postings"))
    return cleaned.select("posting_id", *postings.CLEAN_COLUMNS)


def job_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate postings on exact title, company and location, keeping the first posting of each job."""
    return keep_first(
        read_table(spark, data_dir, "job_postings").drop("run_id"),
        JOB_KEY,
        POSTING_ORDER,
    )


def job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct jobs per location and per contract type, ranked by descending count."""
    # Classify first to avoid shuffling the descriptions.
    classified = read_table(spark, data_dir, "job_postings").select(
        *JOB_KEY, *POSTING_ORDER, contract_type("description").alias("contract_type")
    )
    jobs = keep_first(classified, JOB_KEY, POSTING_ORDER).withColumn(
        "location", postings.location_or_unknown()
    )
    return postings.count_jobs(jobs, POSTING_ORDER)


def search_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str | None = None,
    contract: str | None = None,
) -> DataFrame:
    """Return the distinct, cleaned jobs whose location and contract type match case-insensitive regular expressions.

    A missing or empty pattern disables that filter. The first ten matches are displayed and flagged ``in_preview``.
    """
    raw = read_table(spark, data_dir, "job_postings").withColumn(
        "job", F.struct(*JOB_KEY)
    )
    # Location is part of the deduplication key, so its filter can run before the shuffle. The contract filter can't.
    in_city = postings.clean_postings(raw).filter(postings.matches_search(city, None))
    jobs = keep_first(
        in_city.select("job", *POSTING_ORDER, *postings.PREVIEW_COLUMNS),
        ["job"],
        POSTING_ORDER,
    )
    matches, count = checkpoint_measuring(
        jobs.filter(postings.matches_search(None, contract)).drop("job"), F.count("*")
    )
    preview_rows = top_n_rows(matches, POSTING_ORDER, _PREVIEW_ROWS)
    preview(
        f"{count} jobs match the search",
        preview_rows.select(*postings.PREVIEW_COLUMNS),
        _PREVIEW_ROWS,
    )
    preview_flags = F.broadcast(
        preview_rows.select("posting_id", F.lit(True).alias("in_preview"))
    )
    return (
        matches.drop("scraped_at")
        .join(preview_flags, "posting_id", "left")
        .fillna({"in_preview": False})
    )


def job_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a saved search for full-time and part-time jobs that are remote or whose location contains "haven"."""
    return search_jobs(spark, data_dir, city="haven|^remote", contract="time")


def job_cross_board_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs posted on multiple boards, ignoring differences in case and surrounding whitespace."""
    normalised = (
        read_table(spark, data_dir, "job_postings")
        .select(*JOB_KEY, "board", *POSTING_ORDER)
        .distinct()
        .withColumn("spelling", F.struct(*JOB_KEY))
        .withColumns({name: lower_case(null_to_empty(strip(name))) for name in JOB_KEY})
    )
    jobs = normalised.groupBy(*JOB_KEY).agg(
        F.count_distinct("board").alias("boards"),
        F.count("*").alias("postings"),
        F.count_distinct("spelling").alias("spellings"),
        F.min(F.struct(*POSTING_ORDER))["posting_id"].alias("first_posting_id"),
    )
    return jobs.filter(
        is_non_empty("title") & is_non_empty("company") & (F.col("boards") > 1)
    )
