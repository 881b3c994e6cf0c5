"""Tag analytics for quotes and authors. Quotes are deduplicated by text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.text import is_non_empty
from crawlframe.operators.communities import louvain
from crawlframe.operators.graph import build_undirected_graph
from crawlframe.operators.joins import lookup
from crawlframe.operators.similarity import cooccurrence, jaccard, similar_sets
from crawlframe.operators.tags import (
    distinct_tags,
    quote_authors,
    extract_quote_tags,
    build_tag_edges,
    top_tags,
)
from crawlframe.sources.checkpoints import checkpoint
from crawlframe.sources.tables import read_table


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring tag pairs with their shared quote count and Jaccard index."""
    quote_tags = checkpoint(
        extract_quote_tags(read_table(spark, data_dir, "quote_records"))
    )
    pairs = cooccurrence(quote_tags.toDF("owner", "member"))
    tag_counts = quote_tags.groupBy("tag").count()
    for side in ("a", "b"):
        pairs = lookup(pairs, tag_counts.toDF(side, f"size_{side}"), [side])
    similarity = jaccard(F.col("shared"), F.col("size_a"), F.col("size_b"))
    return pairs.select("a", "b", "shared", similarity).toDF(
        "tag_a", "tag_b", "quotes", "jaccard"
    )


def tag_communities(
    spark: SparkSession, data_dir: str, *, resolution: float = 1.0
) -> DataFrame:
    """Detect communities in the tag co-occurrence graph with the Louvain algorithm.

    Returns one row per ``tag``, with its number of ``quotes``. Its ``community`` is labelled by the most frequent tag
    in it, and has ``community_size`` tags. A higher resolution gives smaller communities.
    """
    quotes = read_table(spark, data_dir, "quote_records")
    quote_tags = checkpoint(extract_quote_tags(quotes))
    assignments = louvain(
        build_undirected_graph(checkpoint(build_tag_edges(quote_tags))), resolution
    ).toDF("tag", "number")
    null_text_tags = quotes.filter(F.isnull("text")).select(
        F.explode(distinct_tags()).alias("tag")
    )
    all_tags = quote_tags.unionByName(null_text_tags, allowMissingColumns=True)
    tag_counts = all_tags.groupBy("tag").agg(F.count("quote").alias("quotes"))
    # A tag that never co-occurs with another forms a singleton community.
    community_key = F.struct(
        "number", F.when(F.col("number").isNull(), F.col("tag")).alias("alone")
    )
    tags = checkpoint(
        tag_counts.join(assignments, "tag", "left").withColumn("theme", community_key)
    )
    communities = tags.groupBy("theme").agg(
        F.min_by("tag", F.struct(-F.col("quotes"), "tag")).alias("community"),
        F.count("*").alias("community_size"),
    )
    return lookup(tags, communities, ["theme"]).select(
        "tag", "community", "community_size", "quotes"
    )


def author_top_tags(spark: SparkSession, data_dir: str, *, top: int = 3) -> DataFrame:
    """Return each author's top tags by quote count."""
    quotes = read_table(spark, data_dir, "quote_records")
    ranked_tags = top_tags(
        quote_authors(quotes), checkpoint(extract_quote_tags(quotes)), top
    )
    return ranked_tags.select("author_name", "place", "tag", "quotes")


def similar_authors(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5, min_tags: int = 5
) -> DataFrame:
    """Find all pairs of authors whose tag sets have a Jaccard similarity of at least ``threshold``.

    Authors with fewer than ``min_tags`` distinct tags are excluded.
    """
    attributed_quotes = read_table(spark, data_dir, "quote_records").filter(
        is_non_empty("author_name")
    )
    tag_sets = (
        attributed_quotes.select("author_name", F.explode(distinct_tags()))
        .toDF("owner", "member")
        .distinct()
    )
    return similar_sets(tag_sets, threshold, min_tags).toDF(
        "author_a", "author_b", "shared_tags", "jaccard"
    )
