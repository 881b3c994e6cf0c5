"""Approximate distinct counts and contract type models for job postings."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.postings import (
    CONTRACT_PHRASES,
    UNKNOWN,
    extract_contract_type,
)
from crawlframe.functions.text import digest, is_non_empty, words
from crawlframe.operators.dedup import keep_first
from crawlframe.operators.gap_filling import (
    MIN_PRECISION,
    impute_missing,
    flag_trusted_predictions,
)
from crawlframe.operators.learning import is_held_out, predict_labels
from crawlframe.operators.postings import JOB_KEY
from crawlframe.sources.checkpoints import checkpoint
from crawlframe.sources.files import save_and_reload, write_parquet
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.tables import POSTING_ORDER, read_table


def approx_distinct_jobs(
    spark: SparkSession, data_dir: str, *, precision: int = 13
) -> DataFrame:
    """Estimate the distinct job count per board, per run and overall, in one pass over the postings.

    Builds a theta sketch per board and run, retaining the 2 ** ``precision`` smallest job hashes, and merges them for
    each of the three scopes. The default error is about 1%. Duplicates and row order do not affect the estimate.
    """
    # xxhash64 skips nulls, so the null flags distinguish a missing title from a missing company.
    job_hash = F.xxhash64(*JOB_KEY, *map(F.isnull, JOB_KEY))
    sketches = (
        read_table(spark, data_dir, "job_postings")
        .groupBy("board", "run_id")
        .agg(
            F.count("*").alias("postings"),
            F.theta_sketch_agg(job_hash, precision).alias("sketch"),
        )
    )
    labels = F.array("board", F.col("run_id").cast("string"), F.lit(""))
    scopes = F.map_from_arrays(F.lit(["board", "run", "all"]), labels)
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", precision))
    return (
        sketches.select(F.explode(scopes).alias("scope", "label"), "postings", "sketch")
        .groupBy("scope", "label")
        .agg(F.sum("postings").alias("postings"), estimate.alias("jobs"))
    )


def contract_type_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on descriptions that state a contract type, to predict it for those that only imply one.

    Explicit contract phrases are removed first to prevent label leakage. The model is saved, and its accuracy is
    reported on a 20% holdout of the labelled descriptions.
    """
    output = resolve_output_folder(spark, output_dir, "contract_type_model")
    return _predict_contract_types(
        read_table(spark, data_dir, "job_postings"), output
    ).drop("wording")


def completed_contract_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_precision: float = MIN_PRECISION
) -> DataFrame:
    """Impute missing contract types, so that jobs whose description only implies one aren't counted as unknown.

    Each job takes the type stated in its first posting's description, falling back to the prediction if it is trusted;
    ``origin`` records the source. The table ``contract_counts`` holds job counts by type and origin.
    """
    output = resolve_output_folder(spark, output_dir, "completed_contract_types")
    postings = read_table(spark, data_dir, "job_postings")
    predictions = flag_trusted_predictions(
        _predict_contract_types(postings, output), output, min_precision
    )
    stated_type = extract_contract_type("description").alias("contract_type")
    deduped = keep_first(
        postings.select(*JOB_KEY, *POSTING_ORDER, _description_digest(), stated_type),
        JOB_KEY,
        POSTING_ORDER,
    )
    imputed = impute_missing(
        checkpoint(deduped), predictions, "wording", "contract_type"
    ).fillna(UNKNOWN, "contract_type")
    jobs = save_and_reload(
        imputed.select("posting_id", *JOB_KEY, "contract_type", "origin"),
        output,
        "completed_jobs",
    )
    write_parquet(
        jobs.groupBy("contract_type", "origin").agg(F.count("*").alias("jobs")),
        output,
        "contract_counts",
    )
    return jobs


def _predict_contract_types(postings: DataFrame, output_dir: str) -> DataFrame:
    """Return the stated and predicted type of each distinct description, with its digest and minimum ``posting_id``."""
    phrase_pattern = "(?i)" + "|".join(map(re.escape, CONTRACT_PHRASES))
    descriptions = (
        postings.filter(is_non_empty("description"))
        .groupBy("description")
        .agg(_description_digest(), F.min("posting_id").alias("posting_id"))
        .withColumn("label", extract_contract_type("description"))
        .withColumn("held_out", F.col("label").isNotNull() & is_held_out("description"))
        .withColumn("words", words(F.regexp_replace("description", phrase_pattern, "")))
    )
    return predict_labels(checkpoint(descriptions.drop("description")), output_dir)


def _description_digest() -> Column:
    return digest("description").alias("wording")
