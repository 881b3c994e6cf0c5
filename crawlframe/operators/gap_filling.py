"""Impute missing scraped labels using only the model predictions that proved reliable on held-out rows.

Overall accuracy hides that a model predicts some labels well and others poorly, so each label is evaluated separately.
A label with too few predictions to evaluate is treated as unreliable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.joins import lookup
from crawlframe.sources.files import save_and_reload

MIN_PRECISION = 0.5

# Standard normal critical value for a one-sided 95% confidence interval.
_Z_SCORE = 1.645


def compute_label_metrics(predictions: DataFrame) -> DataFrame:
    """Compute metrics for each label that occurs as the ``label`` or ``predicted`` value of a ``held_out`` row.

    ``actual``, ``predicted`` and ``correct`` are row counts. ``precision`` and ``recall`` are null if their denominator
    is zero. ``assured_precision`` is the one-sided 95% Wilson lower bound, or 0 for a label with no predictions.
    """
    is_correct = F.col("predicted").eqNullSafe(F.col("label")).alias("is_correct")
    exploded_labels = F.posexplode(F.array("label", "predicted")).alias("role", "label")
    occurrences = (
        predictions.filter("held_out")
        .select(exploded_labels, is_correct)
        .filter(F.isnotnull("label"))
    )
    is_prediction = F.col("role") == 1
    correct = F.col("correct")
    counts = occurrences.groupBy("label").agg(
        F.count_if(~is_prediction).alias("actual"),
        F.count_if(is_prediction).alias("predicted"),
        F.count_if(is_prediction & F.col("is_correct")).alias("correct"),
    )
    return counts.select(
        "*",
        F.try_divide(correct, "predicted").alias("precision"),
        F.try_divide(correct, "actual").alias("recall"),
        _wilson_lower_bound(correct, F.col("predicted")).alias("assured_precision"),
    )


def flag_trusted_predictions(
    predictions: DataFrame, output_dir: str, min_precision: float = MIN_PRECISION
) -> DataFrame:
    """Add ``is_trusted``: whether the ``predicted`` label's precision lower bound is at least ``min_precision``.

    A threshold of 0 trusts every prediction. Saves the result as ``predictions`` and the metrics as ``label_scores``.
    """
    if not 0 <= min_precision <= 1:
        raise ValueError("A precision lies between 0 and 1.")
    metrics = save_and_reload(
        compute_label_metrics(predictions), output_dir, "label_scores"
    )
    joined = lookup(
        predictions,
        metrics.select(F.col("label").alias("predicted"), "assured_precision"),
        ["predicted"],
    )
    is_trusted = F.isnotnull("predicted") & (
        F.zeroifnull("assured_precision") >= min_precision
    )
    flagged = joined.select(*predictions.columns, is_trusted.alias("is_trusted"))
    return save_and_reload(flagged, output_dir, "predictions")


def impute_missing(
    df: DataFrame, flagged_predictions: DataFrame, key: str, column: str
) -> DataFrame:
    """Fill nulls in ``column`` from the output of ``flag_trusted_predictions`` (one row per ``key``) and add ``origin``.

    ``origin`` is ``own`` for an existing value, ``peers`` for a label the key has elsewhere, ``model`` for a trusted
    prediction, and ``none`` if the value stays null. Only rows with a null are joined; they may include hot keys.
    """
    populated = df.filter(F.isnotnull(column)).withColumn("origin", F.lit("own"))
    fill_values = flagged_predictions.filter(
        F.isnotnull("label") | F.col("is_trusted")
    ).select(
        key,
        F.coalesce("label", "predicted").alias(column),
        F.when(F.isnotnull("label"), "peers").otherwise("model").alias("origin"),
    )
    imputed = lookup(df.filter(F.isnull(column)).drop(column), fill_values, [key])
    return populated.unionByName(imputed.fillna("none", "origin"))


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    z_squared = _Z_SCORE**2
    margin = _Z_SCORE * F.sqrt(
        F.try_divide(successes, trials) * (trials - successes) + z_squared / 4
    )
    return F.when(
        successes > 0, (successes + z_squared / 2 - margin) / (trials + z_squared)
    ).otherwise(0.0)
