"""Clustering and classification models trained on quote tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.text import is_non_empty, words
from crawlframe.operators.classifier import WordClassifier
from crawlframe.operators.learning import (
    cluster_vectors,
    euclidean_length,
    is_held_out,
    report_held_out,
)
from crawlframe.operators.statistics import collect_top_values
from crawlframe.operators.tags import distinct_tags, extract_quote_tags
from crawlframe.sources.checkpoints import checkpoint
from crawlframe.sources.files import save_and_reload, write_parquet
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.tables import read_table


def author_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = 8,
    features: int = 100
) -> DataFrame:
    """Cluster authors by their use of the most frequent tags, and return each author's distance to the centroid.

    An author's feature vector holds their quote count per tag, L2-normalised. The ``cluster_centres`` table stores
    each centroid with the tag for each dimension, and ``author_vectors`` stores the authors' feature vectors.
    """
    attributed_quotes = read_table(spark, data_dir, "quote_records").filter(
        is_non_empty("author_name")
    )
    author_tags = attributed_quotes.select(
        "author_name", F.explode(distinct_tags()).alias("tag")
    )
    vocabulary = collect_top_values(author_tags, "tag", features)
    feature_names = F.lit(vocabulary).cast("array<string>")
    # An author has at most one entry per feature, so the collected map is small.
    tag_counts = (
        author_tags.filter(F.col("tag").isin(vocabulary))
        .groupBy("author_name", "tag")
        .count()
        .groupBy("author_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("tag", "count"))).alias("counts")
        )
        .withColumn("length", euclidean_length(F.map_values("counts")))
    )
    vector = F.transform(
        feature_names,
        lambda tag: F.zeroifnull(F.try_element_at("counts", tag)) / F.col("length"),
    )
    author_vectors = checkpoint(
        tag_counts.select("author_name", vector.alias("vector"))
    )
    assignments, centroids = cluster_vectors(author_vectors, clusters)

    output_path = resolve_output_folder(spark, output_dir, "author_clusters")
    write_parquet(
        centroids.withColumn("features", feature_names), output_path, "cluster_centres"
    )
    return save_and_reload(assignments, output_path, "author_vectors").drop("vector")


def tag_suggestions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count: int = 3,
    vocabulary_size: int = 100
) -> DataFrame:
    """Train a classifier on tagged quotes and suggest ``count`` tags for each quote from its words and author.

    Labels are limited to the most frequent tags. Saves the model and reports its hit rate (how often a suggestion
    matches one of the quote's actual tags) on a 20% holdout of the tagged quotes.
    """
    quotes = read_table(spark, data_dir, "quote_records").filter(F.isnotnull("text"))
    vocabulary = F.lit(
        collect_top_values(extract_quote_tags(quotes), "tag", vocabulary_size)
    ).cast("array<string>")
    # Only tags in the vocabulary are collected, so each text's label set is small.
    texts = (
        quotes.withColumn(
            "label", F.explode_outer(F.array_intersect("tags", vocabulary))
        )
        .groupBy("text")
        .agg(
            F.min("quote_id").alias("quote_id"),
            F.sort_array(F.collect_set("label")).alias("labels"),
            F.min_by("author_name", "quote_id").alias("author_name"),
        )
    )
    features = F.array_append(
        words("text"), F.concat_ws(" ", F.lit("by"), "author_name")
    )
    held_out = (F.size("labels") > 0) & is_held_out("text")
    examples = checkpoint(
        texts.select(
            "quote_id", "labels", held_out.alias("held_out"), features.alias("words")
        )
    )

    training = examples.filter(~F.col("held_out")).select(
        "words", F.explode("labels").alias("label")
    )
    model = WordClassifier.fit(training).saved_and_reloaded(
        resolve_output_folder(spark, output_dir, "tag_suggestions")
    )
    # Pad with the most frequent tags if the training set has too few labels.
    padded_tags = F.slice(
        F.array_union("suggested", F.slice(vocabulary, 1, count)), 1, count
    )
    suggestions = model.suggest(examples, count).withColumn("suggested", padded_tags)
    report_held_out(suggestions, F.arrays_overlap("suggested", "labels"), "Hit rate")
    return suggestions
