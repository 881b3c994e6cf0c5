"""Approximate quantiles, sampling and models for book listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.text import lower_case, strip, words
from crawlframe.operators.gap_filling import (
    MIN_PRECISION,
    impute_missing,
    flag_trusted_predictions,
)
from crawlframe.operators.joins import lookup
from crawlframe.operators.learning import fit_fixed_effects, is_held_out, predict_labels
from crawlframe.operators.statistics import approximate_quantiles, sample_per_group
from crawlframe.sources.checkpoints import checkpoint
from crawlframe.sources.files import save_and_reload, write_parquet
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.tables import read_listings

PERCENTILES = (5, 25, 50, 75, 95, 99)


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and five other price quantiles per category, using bounded-size sketches."""
    listings = read_listings(spark, data_dir).filter(
        F.col("category").isNotNull() & F.col("price").isNotNull()
    )
    quantiles = approximate_quantiles(
        listings, ["category"], "price", PERCENTILES, rank_error
    )
    return quantiles.select("category", "pct", F.col("count").alias("priced"), "price")


def scatter_sample(
    spark: SparkSession, data_dir: str, *, size: int = 200, seed: int = 0
) -> DataFrame:
    """Return a reproducible, weighted sample of listings stratified by rating, small enough for an interactive plot."""
    eligible = read_listings(spark, data_dir).filter(
        F.col("rating").isNotNull() & F.col("price").isNotNull()
    )
    listings = eligible.select("listing_id", "rating", "price", "category", "title")
    return sample_per_group(listings, ["rating"], "listing_id", size, seed)


def price_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    markup: float = 1.5
) -> DataFrame:
    """Fit the expected price by category and rating, and flag listings that cost over ``markup`` times that price.

    The fixed-effects model (one intercept per category, a shared rating slope) is saved as the table ``price_model``.
    """
    eligible = read_listings(spark, data_dir).filter(
        F.col("rating").between(1, 5) & F.col("price").isNotNull()
    )
    listings = eligible.select("listing_id", "category", "rating", "price").distinct()
    coefficients = fit_fixed_effects(listings, ["category"], "rating", "price")
    model = save_and_reload(
        coefficients,
        resolve_output_folder(spark, output_dir, "price_model"),
        "price_model",
    )
    expected = F.col("level") + F.col("slope") * F.col("rating")
    return lookup(listings, model, ["category"]).select(
        *listings.columns,
        expected.alias("expected_price"),
        (F.col("price") > markup * expected).alias("overpriced")
    )


def category_from_title(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on title words, to predict categories for shops that don't provide them.

    A title's label is the most frequent category among its listings, ignoring case and surrounding whitespace. The
    model is saved, and its accuracy is reported on a 20% holdout of the labelled titles.
    """
    category_counts = (
        read_listings(spark, data_dir)
        .filter(F.col("title").isNotNull())
        .groupBy("title", "category")
        .agg(F.count_distinct("listing_id").alias("listings"))
    )
    label_counts = (
        category_counts.withColumn("label", _normalised_category())
        .groupBy("title", "label")
        .agg(F.sum("listings").alias("listings"))
    )
    most_frequent_label = F.min_by(
        "label", F.struct(F.col("label").isNull(), -F.col("listings"), "label")
    )
    labelled = label_counts.groupBy("title").agg(most_frequent_label.alias("label"))
    titles = checkpoint(
        labelled.withColumns(
            {
                "held_out": F.col("label").isNotNull() & is_held_out("title"),
                "words": words("title"),
            }
        )
    )
    return predict_labels(
        titles, resolve_output_folder(spark, output_dir, "category_from_title")
    )


def completed_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_precision: float = MIN_PRECISION
) -> DataFrame:
    """Impute missing categories, so that prices can be reported by category for shops that don't provide them.

    A listing keeps its own category, trimmed and lowercased. A missing one falls back to the most frequent category
    for the title, then to the title-based prediction if it is trusted; ``origin`` records the source. The table
    ``category_prices`` holds the book count, imputed count and mean price per run, shop and category.
    """
    output = resolve_output_folder(spark, output_dir, "completed_categories")
    predictions = flag_trusted_predictions(
        category_from_title(spark, data_dir, output), output, min_precision
    )
    columns = (
        "listing_id",
        "run_id",
        "shop",
        "title",
        "price",
        _normalised_category().alias("category"),
    )
    imputed = impute_missing(
        read_listings(spark, data_dir).select(*columns),
        predictions,
        "title",
        "category",
    )
    listings = save_and_reload(
        imputed.drop("title").distinct(), output, "completed_listings"
    )
    category_stats = (
        listings.filter(F.isnotnull("category"))
        .groupBy("run_id", "shop", "category")
        .agg(
            F.count("*").alias("books"),
            F.count_if(F.col("origin") != "own").alias("filled"),
            F.avg("price").alias("mean_price"),
        )
    )
    write_parquet(category_stats, output, "category_prices")
    return listings


def _normalised_category() -> Column:
    return F.nullif(lower_case(strip("category")), F.lit(""))
