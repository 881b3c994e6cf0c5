"""Streaming jobs.

Each call processes the input files that have arrived since the last call with the same ``output_dir``, and returns
the job's output table. An interrupted job resumes without losing or duplicating output.
"""

from crawlframe.streaming.catalogue import stream_live_catalogue
from crawlframe.streaming.chains import stream_pagination_chains
from crawlframe.streaming.fetches import (
    stream_card_detail_join,
    stream_fetch_health,
    stream_product_cards,
)
from crawlframe.streaming.records import (
    stream_category_ranking,
    stream_job_dedup,
    stream_price_alerts,
    stream_quote_enrichment,
)
from crawlframe.streaming.responses import stream_api_ingest

__all__ = [
    "stream_api_ingest",
    "stream_card_detail_join",
    "stream_category_ranking",
    "stream_fetch_health",
    "stream_job_dedup",
    "stream_live_catalogue",
    "stream_pagination_chains",
    "stream_price_alerts",
    "stream_product_cards",
    "stream_quote_enrichment",
]
