"""Expected output schemas for the queries that have no reference SQL."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

EXPECTED_SCHEMAS = {
    "api_field_profile": (
        "field string, json_type string, records bigint, share double, first_seen timestamp, last_seen timestamp"
    ),
    "api_ingest": "response_id bigint, pos int, title string, field_count int, record string",
    "api_records": (
        "response_id bigint, pos int, field string, json_type string, text_value string, number_value double, "
        "items int"
    ),
    "api_rejects": "response_id bigint, search_term string, reason string, body string",
    "approx_distinct_jobs": "scope string, label string, postings bigint, jobs bigint",
    "approx_frequent_authors": "author_name string, quotes bigint",
    "approx_price_quantiles": "category string, pct int, priced bigint, price double",
    "author_cache_merge": (
        "author_url string, cached_at timestamp, "
        "details struct<bio:string,born_date:string,born_location:string,death_date:string>"
    ),
    "author_clusters": "author_name string, cluster int, distance double",
    "author_profiles": "author_url string, bio string, born_date string, born_location string, death_date string",
    "base_url_crawl": (
        "start_id bigint, page_no int, pos int, kind string, page_url string, label string, link string, "
        "differs boolean"
    ),
    "book_catalogue": (
        "start_id bigint, pos int, title string, url string, price double, rating int, main_category string, "
        "sub_category string, description string, stock bigint, img_url string"
    ),
    "book_details": (
        "url string, main_category string, sub_category string, description string, stock bigint, img_url string"
    ),
    "book_prices": "page_url string, pos int, price double",
    "book_ratings": "page_url string, pos int, rating int",
    "book_titles": "page_url string, pos int, title string, url string",
    "card_validation": "page_url string, pos int, field string, problem string, found string",
    "catalogue_market_report": (
        "category string, books bigint, priced bigint, min_price double, max_price double, mean_price double, "
        "median_price double, out_of_stock bigint, alerts bigint"
    ),
    "catalogue_reconciliation": (
        "start_id bigint, detail_url string, listing_cards bigint, menu_cards bigint, listing_price double, "
        "menu_price double, menu_category string, page_category string, price_conflict boolean, "
        "category_conflict boolean"
    ),
    "category_books": "start_id bigint, category string, page_no int, pos int, title string, price double, rating int",
    "category_from_title": "title string, label string, held_out boolean, predicted string",
    "category_links": "start_id bigint, name string, url string, place int",
    "category_report": (
        "start_id bigint, category string, nb_livres bigint, prix_moyen double, prix_min double, prix_max double, "
        "prix_moyen_pondere double, place int"
    ),
    "chain_endings": (
        "start_id bigint, kind string, pages int, last_url string, ending string, stop_url string, stop_status int"
    ),
    "completed_categories": (
        "listing_id bigint, run_id bigint, shop string, price double, category string, origin string"
    ),
    "completed_contract_types": (
        "posting_id bigint, title string, company string, location string, contract_type string, origin string"
    ),
    "contract_type_model": "posting_id bigint, label string, held_out boolean, predicted string",
    "crawl_strict_check": (
        "job string, start_id bigint, records bigint, faulty bigint, passed boolean, fault string, page_url string, "
        "pos int"
    ),
    "detail_fetch_frontier": (
        "detail_url string, cards bigint, attempts bigint, last_status int, last_fetched_at timestamp"
    ),
    "full_catalogue": (
        "detail_url string, title string, price double, rating int, card_stock bigint, has_details boolean, "
        "category string, stock bigint, description string, img_url string"
    ),
    "gexf_export": "element string, src string, dst string, label string, attribute string, edge_id string",
    "graph_components": "id string, component string, nodes bigint",
    "graph_hops_from_top_author": "id string, hops int",
    "graph_pagerank": "id string, score double",
    "job_cards": (
        "page_url string, pos int, title string, company string, location string, date_posted string, "
        "apply_url string, description string"
    ),
    "job_report": (
        "title string, company string, location string, date_posted string, apply_url string, description string, "
        "contract_type string"
    ),
    "listing_books_by_position": "page_url string, pos int, title string, url string, price double, rating int",
    "market_report": "section string, item int, figure double",
    "misaligned_listings": "page_url string, titles int, prices int, ratings int",
    "next_links": "kind string, url string, next_url string",
    "page_links": "kind string, page_url string, pos int, href string, url string, root_url string, is_valid boolean",
    "pagination_chains": "start_id bigint, page_no int, kind string, page_url string, fetch_id bigint",
    "product_cards": (
        "page_url string, pos int, title string, price double, rating int, stock bigint, detail_url string"
    ),
    "quote_blocks": "page_url string, pos int, text string, author_name string, author_url string, tags array<string>",
    "quote_corpus": (
        "start_id bigint, page_no int, pos int, text string, author_name string, author_url string, "
        "tags array<string>, "
        "author_details struct<bio:string,born_date:string,born_location:string,death_date:string>"
    ),
    "quote_graph": "src string, dst string, relation string, src_type string, dst_type string",
    "resumable_card_backfill": (
        "fetch_id bigint, pos int, fetch_day date, title string, company string, location string, date_posted string, "
        "apply_url string, description string"
    ),
    "root_based_chain_endings": (
        "start_id bigint, kind string, pages int, last_url string, ending string, stop_url string, stop_status int"
    ),
    "scatter_sample": "listing_id bigint, rating int, price double, category string, title string, weight double",
    "search_jobs": (
        "posting_id bigint, title string, company string, location string, contract_type string, date_posted string, "
        "in_preview boolean"
    ),
    "search_rank_report": (
        "search_term string, title string, appearances bigint, share double, best_rank int, mean_rank double, "
        "latest_rank int, previous_rank int, movement string"
    ),
    "selector_extraction": (
        "page_id bigint, pos int, heading string, advert string, first_href string, menu array<string>, "
        "first_paragraph string"
    ),
    "stream_api_ingest": "response_id bigint, outcome string, records bigint",
    "stream_card_detail_join": (
        "fetch_id bigint, pos int, detail_fetch_id bigint, detail_url string, title string, price double, "
        "main_category string, stock bigint"
    ),
    "stream_live_catalogue": (
        "detail_url string, cards bigint, page_url string, title string, price double, rating int, category string, "
        "stock bigint, last_status int, last_fetched_at timestamp"
    ),
    "stream_pagination_chains": "start_id bigint, page_no int, kind string, page_url string, fetch_id bigint",
    "stream_product_cards": (
        "fetch_id bigint, pos int, page_url string, fetched_at timestamp, title string, price double, rating int, "
        "stock bigint, detail_url string"
    ),
    "tag_communities": "tag string, community string, community_size bigint, quotes bigint",
    "tag_suggestions": "quote_id bigint, labels array<string>, held_out boolean, suggested array<string>",
}


def assert_schema(query: str, result: DataFrame) -> DataFrame:
    assert (
        result.schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[query]).simpleString()
    )
    return result
