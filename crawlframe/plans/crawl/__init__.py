"""Jobs over the full fetch logs: links, pagination, status checks, audits and the page store."""

from crawlframe.plans.crawl.articles import selector_extraction
from crawlframe.plans.crawl.audits import crawl_strict_check, field_coverage_audit
from crawlframe.plans.crawl.fetches import fetch_status_check, page_store_upsert
from crawlframe.plans.crawl.fixed_base import base_url_crawl
from crawlframe.plans.crawl.links import (
    chain_endings,
    next_links,
    page_links,
    pagination_chains,
    root_based_chain_endings,
)

__all__ = [
    "base_url_crawl",
    "chain_endings",
    "crawl_strict_check",
    "fetch_status_check",
    "field_coverage_audit",
    "next_links",
    "page_links",
    "page_store_upsert",
    "pagination_chains",
    "root_based_chain_endings",
    "selector_extraction",
]
