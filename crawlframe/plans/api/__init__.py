"""Jobs that extract records from stored search API responses."""

from crawlframe.plans.api.ingest import (
    api_field_profile,
    api_ingest,
    api_records,
    api_rejects,
    search_rank_report,
)

__all__ = [
    "api_field_profile",
    "api_ingest",
    "api_records",
    "api_rejects",
    "search_rank_report",
]
