"""Pipelines for job postings from stored board pages and the weekly runs."""

from crawlframe.plans.jobs.archive import job_posting_upsert, stamped_run_archive
from crawlframe.plans.jobs.backfill import resumable_card_backfill
from crawlframe.plans.jobs.boards import job_cards, job_report
from crawlframe.plans.jobs.estimates import (
    approx_distinct_jobs,
    completed_contract_types,
    contract_type_model,
)
from crawlframe.plans.jobs.listings import (
    job_cleaning,
    job_counts,
    job_cross_board_duplicates,
    job_dedup,
    job_keyword_filter,
    job_search,
    search_jobs,
)

__all__ = [
    "approx_distinct_jobs",
    "completed_contract_types",
    "contract_type_model",
    "job_cards",
    "job_cleaning",
    "job_counts",
    "job_cross_board_duplicates",
    "job_dedup",
    "job_keyword_filter",
    "job_posting_upsert",
    "job_report",
    "job_search",
    "resumable_card_backfill",
    "search_jobs",
    "stamped_run_archive",
]
