"""Tables, exports and analytics for the graph of quote records, authors and tags."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.text import is_non_empty
from crawlframe.operators.graph import (
    Graph,
    connected_components,
    shortest_path_lengths,
    pagerank,
    build_undirected_graph,
)
from crawlframe.operators.quote_graph import (
    build_edges,
    build_graph,
    build_vertices,
    extract_edge_updates,
    is_exportable,
)
from crawlframe.operators.quotes import rank_most_quoted_authors
from crawlframe.reporting import report
from crawlframe.session import run_concurrently
from crawlframe.sources.files import write_json
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.graph_files import read_graph, write_gexf, write_graphml
from crawlframe.sources.tables import QUOTE_ORDER, read_table


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directed edges: ``wrote`` from author to quote, and ``has_tag`` from quote to tag."""
    return build_edges(read_table(spark, data_dir, "quote_records"), QUOTE_ORDER).drop(
        "set_at"
    )


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vertices, each with its type, in-degree and out-degree."""
    return build_vertices(
        build_edges(read_table(spark, data_dir, "quote_records"), QUOTE_ORDER)
    )


def graphml_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the graph as a GraphML document, then read back and return its vertices and edges."""
    elements = _export_graph(spark, data_dir, output_dir, write_graphml, "graphml")
    return elements.select("element", "src", "dst", F.col("attribute").alias("label"))


def gexf_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the graph as a GEXF 1.2 document, then read back and return its vertices and edges."""
    return _export_graph(spark, data_dir, output_dir, write_gexf, "gexf")


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's connected component, labelled by its minimum vertex ID, and the component size."""
    return connected_components(_load_graph(spark, data_dir))


def graph_pagerank(
    spark: SparkSession,
    data_dir: str,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute the PageRank of each author, quote and tag, treating edges as undirected."""
    return pagerank(_load_graph(spark, data_dir), damping, tolerance)


def graph_hops_from_top_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest path lengths from the most quoted author; empty if no quote has a named author."""
    quotes = read_table(spark, data_dir, "quote_records").filter(
        is_non_empty("author_name") & F.isnotnull("text")
    )
    source = rank_most_quoted_authors(quotes, QUOTE_ORDER, 1).select(
        F.col("author_name").alias("id")
    )
    return shortest_path_lengths(_load_graph(spark, data_dir), source).filter(
        F.lit(not quotes.isEmpty())
    )


def _load_graph(spark: SparkSession, data_dir: str) -> Graph:
    return build_undirected_graph(
        extract_edge_updates(read_table(spark, data_dir, "quote_records")).select(
            "src", "dst"
        )
    )


def _export_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    writer: Callable,
    name: str,
) -> DataFrame:
    """Write the graph document ``name``. Quotes with invalid XML characters are quarantined beside it as JSON."""
    output_path = resolve_output_folder(spark, output_dir, f"{name}_export")
    quotes = read_table(spark, data_dir, "quote_records")
    quarantined_count, _ = run_concurrently(
        spark,
        lambda: write_json(
            quotes.filter(~is_exportable()), output_path, f"{name}_set_aside"
        ),
        lambda: writer(
            *build_graph(quotes.filter(is_exportable()), QUOTE_ORDER), output_path, name
        ),
    )
    report(
        f"{quarantined_count} quotes set aside because they hold characters that XML forbids."
    )
    return read_graph(spark, f"{output_path}/{name}")
