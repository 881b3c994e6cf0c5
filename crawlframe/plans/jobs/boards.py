"""Extract job postings from stored job board pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.urls import resolve_base_url
from crawlframe.operators import postings
from crawlframe.operators.dedup import keep_first
from crawlframe.operators.pages import parse_current_pages
from crawlframe.operators.pagination import CRAWL_ORDER, crawl
from crawlframe.reporting import preview, report
from crawlframe.session import run_concurrently
from crawlframe.sources.checkpoints import checkpoint
from crawlframe.sources.files import write_csv, write_json
from crawlframe.sources.folders import resolve_output_folder, format_run_stamp
from crawlframe.sources.tables import read_fetches, read_starts


def job_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a raw posting for every job card on the boards' current pages, without filtering or cleaning."""
    return postings.raw_postings(
        parse_current_pages(read_fetches(spark, data_dir, "jobs"), postings.JOB_CARDS)
    )


def job_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime | None = None,
    keyword: str = postings.KEYWORD,
    city: str | None = None,
    contract: str | None = None,
    base_url: str | None = None,
) -> DataFrame:
    """Crawl the job boards, then clean, deduplicate and count the postings that mention a keyword.

    Writes the matching cards as JSON (``jobs_raw``), and the first card per job (``jobs_clean``) and job counts by
    location and contract type (``job_counts``) as CSV, each suffixed with the run timestamp. The ``city`` and
    ``contract`` patterns only filter the preview. Links are resolved against ``base_url`` (default: the page URL).
    """
    output = resolve_output_folder(spark, output_dir, "job_report")
    stamp = format_run_stamp(run_time)
    fetches = read_fetches(spark, data_dir, "jobs")
    starts = read_starts(spark, data_dir, "jobs")
    pages = crawl(fetches, starts, postings.JOB_CARDS, base_url)
    cards = postings.raw_postings(pages, resolve_base_url(base_url, "page_url")).select(
        *CRAWL_ORDER, *postings.RAW_COLUMNS
    )
    matching_cards = checkpoint(cards.filter(postings.mentions(keyword)))
    jobs = checkpoint(
        keep_first(
            postings.clean_postings(matching_cards), postings.JOB_KEY, CRAWL_ORDER
        )
    )
    results = jobs.filter(postings.matches_search(city, contract))

    counts, card_count, job_count, result_count = run_concurrently(
        spark,
        lambda: postings.count_jobs(jobs, CRAWL_ORDER),
        lambda: write_json(
            matching_cards.drop(*CRAWL_ORDER), output, f"jobs_raw_{stamp}"
        ),
        lambda: write_csv(
            jobs.orderBy(*CRAWL_ORDER).drop(*CRAWL_ORDER), output, f"jobs_clean_{stamp}"
        ),
        results.count,
    )
    write_csv(counts.orderBy("dimension", "place"), output, f"job_counts_{stamp}")
    report(
        f"{card_count} postings mention {keyword!r}; they are for {job_count} different jobs."
    )
    for dimension in ("location", "contract_type"):
        preview(
            f"Jobs per {dimension}",
            counts.filter(F.col("dimension") == dimension).orderBy("place"),
        )
    preview(
        f"{result_count} jobs match the search",
        results.orderBy(*CRAWL_ORDER).select(*postings.PREVIEW_COLUMNS),
    )
    return jobs.select(*postings.CLEAN_COLUMNS)
