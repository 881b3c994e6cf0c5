"""Quote tag operators. A quote is identified by its text and has the union of the tags of all rows with that text.

A widely duplicated text can have very many tags and authors, so these operators avoid their full cross product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.text import digest, is_non_empty
from crawlframe.operators.dedup import keep_first, keep_last
from crawlframe.operators.joins import grid_join, lookup
from crawlframe.operators.ordering import top_per_group
from crawlframe.sources.checkpoints import checkpoint, checkpoint_measuring

# A quote with more tags than this is "wide" and isn't expanded for each of its authors.
WIDE_QUOTE_TAGS = 100


def distinct_tags() -> Column:
    """Return a row's distinct tags, excluding nulls and empty strings."""
    return F.array_except("tags", F.array(F.lit(""), F.lit(None).cast("string")))


def extract_quote_tags(quotes: DataFrame) -> DataFrame:
    """Return distinct (``quote``, ``tag``) pairs, where ``quote`` is the digest of the text."""
    return (
        _with_quote_digest(quotes)
        .select("quote", F.explode(distinct_tags()).alias("tag"))
        .distinct()
    )


def quote_authors(quotes: DataFrame) -> DataFrame:
    """Return distinct (``quote``, ``author_name``) pairs."""
    return (
        _with_quote_digest(quotes)
        .filter(is_non_empty("author_name"))
        .select("quote", "author_name")
        .distinct()
    )


def build_tag_edges(quote_tags: DataFrame) -> DataFrame:
    """Build (``src``, ``dst``, ``weight``) edges from ``extract_quote_tags``, merging each quote into its rarest tag.

    The rarest tag is the most informative, and is where modularity-based community detection would assign the quote.
    """
    tag_counts = quote_tags.groupBy("tag").count()
    anchors = keep_first(
        lookup(quote_tags, tag_counts, ["tag"]), ["quote"], ["count", "tag"]
    )
    edges = lookup(
        quote_tags, anchors.select("quote", F.col("tag").alias("anchor")), ["quote"]
    )
    endpoints = F.least("tag", "anchor").alias("src"), F.greatest(
        "tag", "anchor"
    ).alias("dst")
    return (
        edges.filter(F.col("tag") != F.col("anchor"))
        .groupBy(*endpoints)
        .agg(F.count("*").alias("weight"))
    )


def top_tags(
    quote_authors: DataFrame,
    quote_tags: DataFrame,
    n: int,
    wide_cutoff: int = WIDE_QUOTE_TAGS,
) -> DataFrame:
    """Return each author's top ``n`` tags by number of ``quotes``, ranked as ``place`` with ties in code point order.

    The inputs come from ``quote_authors`` and ``extract_quote_tags``; both are read several times. A tag that
    occurs only on an author's widest quote has a count of 1, so it can't outrank that quote's first ``n`` tags. Only
    those are added as candidates, and the quote's other tags are used just to complete the counts of existing
    candidates. The result is exact.
    """
    wide_quotes, wide_count = checkpoint_measuring(
        quote_tags.groupBy("quote").count().filter(F.col("count") > wide_cutoff),
        F.count("*"),
    )
    if wide_count == 0:
        counts = _count_author_tags(quote_authors, quote_tags)
    else:
        widest = keep_last(
            lookup(quote_authors, wide_quotes, ["quote"], "inner"),
            ["author_name"],
            ["count", "quote"],
        )
        widest = checkpoint(widest.drop("count"))
        other_counts = _count_author_tags(
            quote_authors.join(widest, ["quote", "author_name"], "left_anti"),
            quote_tags,
        )
        first_tags = top_per_group(
            lookup(quote_tags, wide_quotes, ["quote"], "left_semi"),
            ["quote"],
            ["tag"],
            n,
        )
        widest_tags = lookup(
            widest,
            first_tags.groupBy("quote").agg(F.collect_list("tag").alias("tags")),
            ["quote"],
        )
        candidates = (
            other_counts.union(
                widest_tags.select("author_name", F.explode("tags"), F.lit(0))
            )
            .groupBy("author_name", "tag")
            .agg(F.sum("quotes").alias("quotes"))
        )
        with_widest = lookup(candidates, widest, ["author_name"])
        flagged = lookup(
            with_widest, quote_tags.withColumn("has", F.lit(1)), ["quote", "tag"]
        )
        counts = flagged.select(
            "author_name",
            "tag",
            (F.col("quotes") + F.coalesce("has", F.lit(0))).alias("quotes"),
        )
    return top_per_group(counts, ["author_name"], [F.desc("quotes"), "tag"], n)


def _count_author_tags(authors: DataFrame, tags: DataFrame) -> DataFrame:
    return (
        grid_join(authors, tags, "quote")
        .groupBy("author_name", "tag")
        .agg(F.count("*").alias("quotes"))
    )


def _with_quote_digest(quotes: DataFrame) -> DataFrame:
    return quotes.filter(F.isnotnull("text")).withColumn("quote", digest("text"))
