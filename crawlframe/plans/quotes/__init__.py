"""Quotes, their authors and their tags, from stored pages and from the weekly runs."""

from crawlframe.plans.quotes.authors import (
    ambiguous_author_names,
    approx_frequent_authors,
    author_cache_merge,
    author_directory,
    pending_author_lookups,
    quotes_json_export,
    quotes_with_authors_by_name,
    quotes_with_authors_by_url,
    top_authors,
)
from crawlframe.plans.quotes.models import author_clusters, tag_suggestions
from crawlframe.plans.quotes.network import (
    gexf_export,
    graph_components,
    graph_edges,
    graph_hops_from_top_author,
    graph_pagerank,
    graph_vertices,
    graphml_export,
)
from crawlframe.plans.quotes.sites import (
    author_profiles,
    quote_blocks,
    quote_corpus,
    quote_graph,
)
from crawlframe.plans.quotes.tags import (
    author_top_tags,
    similar_authors,
    tag_communities,
    tag_cooccurrence,
)

__all__ = [
    "ambiguous_author_names",
    "approx_frequent_authors",
    "author_cache_merge",
    "author_clusters",
    "author_directory",
    "author_profiles",
    "author_top_tags",
    "gexf_export",
    "graph_components",
    "graph_edges",
    "graph_hops_from_top_author",
    "graph_pagerank",
    "graph_vertices",
    "graphml_export",
    "pending_author_lookups",
    "quote_blocks",
    "quote_corpus",
    "quote_graph",
    "quotes_json_export",
    "quotes_with_authors_by_name",
    "quotes_with_authors_by_url",
    "similar_authors",
    "tag_communities",
    "tag_cooccurrence",
    "tag_suggestions",
    "top_authors",
]
