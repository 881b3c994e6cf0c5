"""Build the directed graph of authors, quotes and tags.

Node IDs are exact strings in one namespace, so a tag that equals an author's name shares that author's node. Each
quote upserts its author, quote and tag nodes, in that order, and the edges between them. Conflicts are last-write-wins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.text import null_to_empty
from crawlframe.functions.xml import fits_xml
from crawlframe.operators.dedup import keep_last
from crawlframe.sources.checkpoints import checkpoint, checkpoint_measuring

# Relation types for author-to-quote and quote-to-tag edges.
WROTE, HAS_TAG = "wrote", "has_tag"


def extract_edge_updates(quotes: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Return ``src``, ``dst``, ``relation`` and ``set_at`` for each edge update. Quotes with null text are skipped."""
    targets = F.concat(
        F.array("text"), F.coalesce("tags", F.array().cast("array<string>"))
    )
    is_authorship = F.col("step") == 0
    return (
        quotes.filter(F.col("text").isNotNull())
        .select(
            *order_by, "author_name", "text", F.posexplode(targets).alias("step", "dst")
        )
        .filter(F.col("dst").isNotNull())
        .select(
            F.when(is_authorship, null_to_empty("author_name"))
            .otherwise(F.col("text"))
            .alias("src"),
            "dst",
            F.when(is_authorship, WROTE).otherwise(HAS_TAG).alias("relation"),
            F.struct(*order_by, "step").alias("set_at"),
        )
    )


def build_edges(quotes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest update for each (``src``, ``dst``) pair, with quotes ordered by ``order_by``."""
    return keep_last(extract_edge_updates(quotes, order_by), ["src", "dst"], ["set_at"])


def build_vertices(edges: DataFrame) -> DataFrame:
    """Return ``id``, ``node_type``, ``in_degree`` and ``out_degree`` for each node in the output of ``build_edges``.

    A node is always updated together with an edge, so its latest update survives edge deduplication.
    """
    is_authorship = F.col("relation") == WROTE

    def build_endpoint(id_col: str, node_type: Column) -> Column:
        return F.struct(
            F.col(id_col).alias("id"),
            node_type.alias("node_type"),
            F.lit(id_col == "dst").alias("enters"),
        )

    source = build_endpoint("src", F.when(is_authorship, "author"))
    target = build_endpoint("dst", F.when(is_authorship, "quote").otherwise("tag"))
    type_update_order = F.when(
        F.col("node_type").isNotNull(), F.struct("set_at", "enters")
    )
    return (
        edges.select("set_at", F.inline(F.array(source, target)))
        .groupBy("id")
        .agg(
            F.max_by("node_type", type_update_order).alias("node_type"),
            F.count_if("enters").alias("in_degree"),
            F.count_if(~F.col("enters")).alias("out_degree"),
        )
    )


def build_graph(
    quotes: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the vertices and edges, checkpointed for jobs that read them several times."""
    edges = checkpoint(build_edges(quotes, order_by))
    return checkpoint(build_vertices(edges)), edges


def build_full_and_exportable_graphs(
    quotes: DataFrame, order_by: Sequence[str]
) -> tuple[tuple[DataFrame, DataFrame], ...]:
    """Build the graphs of all quotes and of those matching ``is_exportable``, sharing a single edge shuffle."""
    # The sort key is already unique, so appending the flag doesn't change the order.
    updates = extract_edge_updates(
        quotes.withColumn("fits", is_exportable()), [*order_by, "fits"]
    )
    update = F.struct("set_at", "relation")
    latest_updates = updates.groupBy("src", "dst").agg(
        F.max(update).alias("last"),
        F.max(F.when(F.col("set_at.fits"), update)).alias("exported"),
    )
    latest_updates, num_unexportable = checkpoint_measuring(
        latest_updates, F.count_if(~F.col("last.set_at.fits"))
    )

    def extract_graph(update_col: str) -> tuple[DataFrame, DataFrame]:
        edges = latest_updates.filter(F.col(update_col).isNotNull()).select(
            "src", "dst", f"{update_col}.*"
        )
        return checkpoint(build_vertices(edges)), edges

    full_graph = extract_graph("last")
    return full_graph, extract_graph("exported") if num_unexportable else full_graph


def is_exportable() -> Column:
    """Return whether a quote's text, author and tags can be represented in XML."""
    return fits_xml("text", "author_name", "tags")
